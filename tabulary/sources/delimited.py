"""Read and write comma-, semicolon- and tab-separated files, preserving string values exactly."""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabulary.functions.columns import column
from tabulary.functions.text import null_if_marker
from tabulary.operators.ranking import with_row_number
from tabulary.sources.layouts import TableSchema

# Spark reads both an empty field and "" as null unless `nullValue` is overridden. Using a Unicode
# noncharacter as the null sentinel lets "" be read as an empty string.
_SENTINEL_TEXT = "\uffff"

ROWS_PER_FILE = 100_000


def csv_reader(
    spark: SparkSession, separator: str = ",", multi_line: bool = True
) -> DataFrameReader:
    """Return a reader that validates each file's header and fails on a field count mismatch.

    Quoted fields may span lines by default, so each file is read by a single task. Pass
    `multi_line=False` for very large files without such fields, so that Spark can split them.
    """
    return spark.read.format("csv").options(
        sep=separator,
        header=True,
        escape='"',
        multiLine=multi_line,
        nullValue=_SENTINEL_TEXT,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", header: bool = True
) -> None:
    """Write `df` to a new directory of delimited files, failing if the path already exists.

    Files with multiline fields are not splittable, so each file is capped at
    `ROWS_PER_FILE` rows.
    """
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
        path,
        sep=separator,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_header(spark: SparkSession, path: str, separator: str = ",") -> list[str]:
    """Return the column names from the first file's header."""
    return csv_reader(spark, separator).load(path).columns


def read_text_fields(
    spark: SparkSession, path: str, separator: str = ",", multi_line: bool = True
) -> DataFrame:
    """Read all fields as strings, taking the column names from the header.

    Files larger than one partition are split if a scan confirms that every record is single-line.
    Pass `multi_line=False` to assume single-line records and skip that scan.
    """
    schema = StructType(
        [StructField(h, StringType()) for h in read_header(spark, path, separator)]
    )
    if multi_line and _has_file_exceeding_partition_size(spark, path):
        multi_line = not _has_single_line_records(spark, path, separator)
    return csv_reader(spark, separator, multi_line).schema(schema).load(path)


def _has_file_exceeding_partition_size(spark: SparkSession, path: str) -> bool:
    """Return whether any file is larger than `spark.sql.files.maxPartitionBytes`."""
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.search(r"(\d+)([kmgtp]?)", setting).groups()
    max_partition_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return (
        not spark.read.text(path)
        .where(F.col("_metadata.file_size") > max_partition_bytes)
        .isEmpty()
    )


def _has_single_line_records(spark: SparkSession, path: str, separator: str) -> bool:
    """Scan all lines in parallel to check that single-line mode would return the same rows.

    No line may have an unclosed quote. Single-line mode also skips whitespace-only lines and
    strips a byte order mark from the first line of each split, so those fail the check too.
    """
    separator = re.escape(separator)
    line = F.col("value")
    field_pattern = f'(?:"(?:[^"]++|"")*+"|(?!")[^{separator}]*+)'
    has_unclosed_quote = line.contains('"') & ~line.rlike(
        rf"\A{field_pattern}(?:{separator}{field_pattern})*+\z"
    )
    is_blank_or_has_bom = line.rlike(r"\A(?:[\x00-\x20]++\z|\ufeff)")
    return (
        spark.read.text(path).where(has_unclosed_quote | is_blank_or_has_bom).isEmpty()
    )


def read_delimited(
    spark: SparkSession, path: str, schema: TableSchema, multi_line: bool = True
) -> DataFrame:
    """Read delimited files and cast their columns to the types in `schema`.

    Headers are matched by name, ignoring case and punctuation, so "Place of Publication" maps to
    place_of_publication. Extra columns are ignored. A missing required column raises ValueError.
    """
    raw_df = read_text_fields(spark, path, schema.separator, multi_line)
    header_by_column = _map_columns_to_headers(raw_df.columns, schema)
    missing_columns = [
        name
        for name in schema.columns
        if name not in header_by_column
        and name not in (*schema.optional, schema.row_key)
    ]
    if missing_columns:
        raise ValueError(f"The header of {path} lacks the columns {missing_columns}")

    def cast_column(name: str, data_type: str) -> Column:
        if name not in header_by_column:
            return F.lit(None).cast(data_type)
        if data_type == "string" and not schema.marked_text:
            return column(header_by_column[name])
        return null_if_marker(header_by_column[name]).cast(data_type)

    columns = [
        cast_column(name, data_type).alias(name)
        for name, data_type in schema.columns.items()
    ]
    if schema.row_key is None or schema.row_key in header_by_column:
        return raw_df.select(*columns)
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    typed_df = raw_df.select(*columns, position.alias("_position"))
    non_key_columns = [name for name in schema.columns if name != schema.row_key]
    numbered_df = with_row_number(
        typed_df, ["_position"], name=schema.row_key, keep=non_key_columns
    )
    return numbered_df.select(*schema.columns)


def _map_columns_to_headers(headers: list[str], schema: TableSchema) -> dict[str, str]:
    """Map each schema column present in the files to its header name."""

    def normalise(text: str) -> str:
        return re.sub(r"[\W_]", "", text).lower()

    header_lookup = {normalise(header): header for header in headers}
    return {
        name: header_lookup[candidate]
        for name in schema.columns
        for candidate in (normalise(schema.header(name)), normalise(name))
        if candidate in header_lookup
    }
