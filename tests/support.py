"""Test helpers for comparing results regardless of row order and building input datasets."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulary.sources.layouts import TableSchema

Rows = Sequence[Mapping]


def get_sample_folder(scale_factor: str) -> str:
    """Return the path to the generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def collect_dicts(table: pa.Table | DataFrame) -> list[dict]:
    """Collect the rows of a Spark DataFrame or Arrow table as dictionaries."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows of a small DataFrame as tuples, sorted with nulls first."""
    return sorted((tuple(row) for row in df.collect()), key=_sort_key)


def read_input_rows(folder: str, table_schema: TableSchema) -> list[dict]:
    """Read the rows of an input table without using Spark."""
    return pq.read_table(f"{folder}/{table_schema.name}.parquet").to_pylist()


def make_arrow_table(table_schema: TableSchema, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table_schema.schema))
    )


def make_input_df(
    spark: SparkSession, table_schema: TableSchema, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the given schema using `make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(table_schema, rows), table_schema.schema
    )


def write_input(
    folder: Path, table_schema: TableSchema, rows: Iterable[Mapping]
) -> None:
    """Write rows as a Parquet input table in the data folder."""
    pq.write_table(
        make_arrow_table(table_schema, rows), folder / f"{table_schema.name}.parquet"
    )


def query_duckdb(folder: str, sql: str) -> list[dict]:
    """Register the folder's Parquet tables as DuckDB views and return the query result."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.execute(sql)
        columns = [description[0] for description in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, Mapping):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(
    actual: Rows | DataFrame, expected: Rows, tolerance: float = 1e-9
) -> None:
    """Assert that both inputs have the same columns and rows, ignoring row order."""
    actual = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
