"""Read JSON arrays of objects into DataFrames, preserving each record's array index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.documents import parse_json_column


def explode_records(df: DataFrame, json_column: str, record_type: str) -> DataFrame:
    """Explode the array in `json_column` into one row per record, with its `entry_no` and fields.

    Values that aren't valid JSON arrays produce no rows.
    """
    other_columns = [name for name in df.columns if name != json_column]
    entries = F.posexplode(
        parse_json_column(json_column, f"array<{record_type}>")
    ).alias("entry_no", "_entry")
    return df.select(*other_columns, entries).select(
        *other_columns, "entry_no", "_entry.*"
    )


def read_json_records(spark: SparkSession, path: str, record_type: str) -> DataFrame:
    """Read the JSON array in each file under `path` as one row per record, with its `file_path`.

    Files are read whole because Spark's JSON source doesn't expose a record's array index.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return explode_records(
        files_df.select("_metadata.file_path", "value"), "value", record_type
    )
