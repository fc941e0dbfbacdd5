"""Batch and streaming readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tabulary.sources.delimited import read_delimited
from tabulary.sources.files import HadoopDirectory
from tabulary.sources.layouts import TableSchema

DELIMITED_SUFFIXES = (".csv", ".tsv")
MULTI_LINE_CONFIG_KEY = "spark.tabulary.csv.multiLine"


def locate(spark: SparkSession, data_dir: str, table_schema: TableSchema) -> str:
    """Return a table's path in `data_dir`: `<name>.parquet`, `<name>.csv` or `<name>.tsv`."""
    directory = HadoopDirectory(spark, data_dir)
    for suffix in (".parquet", *DELIMITED_SUFFIXES):
        if directory.exists(table_schema.name + suffix):
            return f"{directory.path}/{table_schema.name}{suffix}"
    raise FileNotFoundError(
        f"{directory.path} has no {table_schema.name}.parquet, .csv or .tsv"
    )


def read_input(
    spark: SparkSession,
    path: str,
    table_schema: TableSchema,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a file or directory with the given schema: CSV/TSV by extension, otherwise Parquet.

    With `multi_line=False`, large delimited files can be split across tasks, but fields must not
    contain line breaks. Defaults to the session's `spark.tabulary.csv.multiLine`, or true if unset.
    """
    if path.rstrip("/").endswith(DELIMITED_SUFFIXES):
        if multi_line is None:
            multi_line = (
                spark.conf.get(MULTI_LINE_CONFIG_KEY, "true").lower() != "false"
            )
        return read_delimited(spark, path, table_schema, multi_line)
    return spark.read.schema(table_schema.schema).parquet(path)


def load(
    spark: SparkSession,
    data_dir: str,
    table_schema: TableSchema,
    multi_line: bool | None = None,
) -> DataFrame:
    """Locate a table in `data_dir` and read it with its declared schema. See `read_input`."""
    return read_input(
        spark, locate(spark, data_dir, table_schema), table_schema, multi_line
    )


def load_stream(
    spark: SparkSession,
    path: str,
    table_schema: TableSchema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, oldest file first."""
    reader = spark.readStream.schema(table_schema.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
