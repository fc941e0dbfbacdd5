"""Schema inference and profiling for delimited files with no predefined layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.columns import array_literal
from tabulary.operators.profiling import null_profile
from tabulary.sources.inference import read_with_inferred_schema
from tabulary.sources.store import write_table


def ingest_inferred(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    separator: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Ingest delimited files with a schema inferred from all rows, and profile each column."""
    table = write_table(
        read_with_inferred_schema(spark, path, separator, multi_line),
        output,
        "inferred",
    )
    column_names, data_types = zip(*table.dtypes)
    column_no = F.array_position(
        array_literal(column_names, "string"), F.col("column_name")
    ).cast("int")
    return null_profile(table).select(
        column_no.alias("column_no"),
        "column_name",
        F.element_at(array_literal(data_types, "string"), column_no).alias(
            "inferred_type"
        ),
        "missing_rows",
        "missing_percent",
    )
