"""Select, rename, filter and fill operators that support special characters in column names."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tabulary.functions.columns import all_not_null, column, quoted, require_columns
from tabulary.functions.numbers import null_if_nan, round_half_even
from tabulary.functions.text import MISSING_MARKERS, null_if_marker


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of columns with any of the given types, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in types]


def select_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order. Raise if a column does not exist."""
    require_columns(df, fields)
    return df.selectExpr(*map(quoted, fields))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike `DataFrame.drop`, raise if a column does not exist."""
    require_columns(df, names)
    return select_fields(df, [name for name in df.columns if name not in names])


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns by `mapping`, or by default replace spaces with underscores in all names."""
    if mapping is None:
        mapping = {name: name.replace(" ", "_") for name in df.columns}
    require_columns(df, mapping)
    names = [mapping.get(name, name) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Renaming would repeat a column name: {names}")
    return df.toDF(*names)


def filter_rows(df: DataFrame, predicate: Column | str, **params: Any) -> DataFrame:
    """Filter rows by a column expression or a Spark SQL condition.

    `:name` markers in a condition are bound to `params`, which are never parsed as SQL. NaN is
    replaced with null first, so that missing numbers fail every comparison.
    """
    df = replace_nan_with_null(df)
    if isinstance(predicate, Column) or not params:
        return df.where(predicate)
    condition = predicate.replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(
        f"SELECT * FROM {{rows}} WHERE {condition}", args=params, rows=df
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    names = columns_of_type(df, "float", "double")
    return df.withColumns({name: null_if_nan(name) for name in names})


def replace_markers_with_null(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers such as N/A with null in every string column."""
    names = columns_of_type(df, "string")
    return df.withColumns({name: null_if_marker(name, markers) for name in names})


def fill_nulls(
    df: DataFrame, value: float | str = 0, names: Sequence[str] | None = None
) -> DataFrame:
    """Replace null and NaN with `value` in columns matching its type (numeric or string)."""
    names = df.columns if names is None else names
    require_columns(df, names)
    return df.fillna(value, [quoted(name) for name in names])


def drop_incomplete(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any of the named columns (all columns by default)."""
    names = df.columns if names is None else names
    require_columns(df, names)
    float_cols = columns_of_type(df, "float", "double")
    return df.where(
        all_not_null(
            null_if_nan(name) if name in float_cols else name for name in names
        )
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Nested values cast to string are serialised as JSON."""
    require_columns(df, types)

    def cast_column(name: str, dtype: str) -> Column:
        is_nested = isinstance(
            df.schema[name].dataType, ArrayType | MapType | StructType
        )
        if is_nested and dtype == "string":
            return F.to_json(column(name))
        return column(name).cast(dtype)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in types.items()}
    )


def round_measures(df: DataFrame, scale: int = 2) -> DataFrame:
    """Apply half-to-even rounding to every floating-point column."""
    names = columns_of_type(df, "float", "double")
    return df.withColumns({name: round_half_even(name, scale) for name in names})


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    With a plain projection, Spark would inline the expression into every later filter on a field.
    """
    struct_df = df.withColumn("_record", struct_expr)
    return struct_df.selectExpr("* EXCEPT (_record)", "inline(array(_record))")
