"""Separator and schema inference for delimited files."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.columns import column, quoted
from tabulary.functions.dates import ISO_DATE_PATTERN
from tabulary.operators.projections import cast_columns, replace_markers_with_null
from tabulary.sources.delimited import read_text_fields

SEPARATORS = (",", ";", "\t")

# Regex for the values of each type. Order matters: the first match determines the type.
_TYPE_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\z",
    "boolean": r"\A(?i:true|false)\z",
    "date": ISO_DATE_PATTERN,
    "timestamp_ntz": r"\A[0-9]{4}(?:-[0-9]{2}){2}[T ][0-9]{2}(?::[0-9]{2}){1,2}(?:\.[0-9]{1,6})?\z",
}
_TYPES = (*_TYPE_PATTERNS, "string")
_COMMON_TYPES = {
    ("bigint", "double"): "double",
    ("date", "timestamp_ntz"): "timestamp_ntz",
}


def detect_separator(spark: SparkSession, path: str) -> str:
    """Return the separator that occurs most often outside quotes in the header line."""
    header_row = spark.read.text(path).first()
    if header_row is None:
        raise ValueError(f"{path} has no header line")
    return max(SEPARATORS, key=re.sub(r'"[^"]*"', "", header_row.value).count)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type for each string column in a single pass over all rows.

    A column remains a string if it has no non-null values, mixes incompatible types or contains a
    value that cannot be cast, such as an integer that overflows bigint.
    """
    values_df = df.select(
        F.posexplode(F.array(*map(quoted, df.columns))).alias("place", "value")
    )
    type_masks = dict(
        values_df.groupBy("place")
        .agg(F.bit_or(_get_type_flag(F.col("value"))))
        .collect()
    )
    return {
        name: _resolve_common_type(type_masks.get(index, 0))
        for index, name in enumerate(df.columns)
    }


def find_numeric_columns(df: DataFrame) -> list[str]:
    """Return the string columns whose non-null values are all numeric, even if they overflow bigint."""
    checks = [
        F.bool_or(~column(name).rlike(_TYPE_PATTERNS["double"])) for name in df.columns
    ]
    return [
        name
        for name, has_non_numeric in zip(df.columns, df.agg(*checks).first())
        if not has_non_numeric
    ]


def read_with_inferred_schema(
    spark: SparkSession,
    path: str,
    separator: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read delimited files using their headers as column names, inferring the separator and types.

    Unlike Spark's built-in inference, this handles every null marker, so a single N/A doesn't
    cause a numeric column to be inferred as a string.
    """
    separator = separator or detect_separator(spark, path)
    string_df = replace_markers_with_null(
        read_text_fields(spark, path, separator, multi_line)
    )
    return cast_columns(string_df, infer_types(string_df))


def _get_type_flag(value: Column) -> Column:
    string_flag = 1 << _TYPES.index("string")
    flag = F.when(value.isNull(), 0)
    for index, (data_type, pattern) in enumerate(_TYPE_PATTERNS.items()):
        matched_flag = F.when(
            value.try_cast(data_type).isNotNull(), 1 << index
        ).otherwise(string_flag)
        flag = flag.when(value.rlike(pattern), matched_flag)
    return flag.otherwise(string_flag)


def _resolve_common_type(type_mask: int) -> str:
    data_types = tuple(
        data_type for index, data_type in enumerate(_TYPES) if type_mask >> index & 1
    )
    return (
        data_types[0]
        if len(data_types) == 1
        else _COMMON_TYPES.get(data_types, "string")
    )
