"""Column profiling operators, each computed in a single table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import column, array_literal
from tabulary.functions.numbers import safe_divide
from tabulary.operators.projections import replace_nan_with_null, select_fields

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14
# A frequent-items sketch of this size estimates each value's share to within 0.002.
MAX_TRACKED_VALUES = 2_000


def _aggregate_per_column(
    df: DataFrame, aggregates: dict[str, Sequence[Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per column, with `total_rows`."""
    records = [
        F.struct(F.lit(name).alias("column_name"), *exprs)
        for name, exprs in aggregates.items()
    ]
    summary = df.agg(
        F.array(*records).alias("records"), F.count("*").alias("total_rows")
    )
    return summary.select(F.inline("records"), "total_rows")


def _null_count(name: str) -> Column:
    return F.count_if(column(name).isNull()).alias("missing_rows")


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's missing-value count and percentage (null for an empty table)."""
    counts = _aggregate_per_column(
        replace_nan_with_null(df), {name: [_null_count(name)] for name in df.columns}
    )
    percent = F.try_divide(100.0 * F.col("missing_rows"), "total_rows")
    return counts.select(
        "column_name", "missing_rows", percent.alias("missing_percent")
    )


def value_profile(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count and most frequent value.

    `top_value` is a string; ties resolve to the lexicographically smallest value. `dominant_share`
    is `top_count` divided by the total row count, including rows with a missing value.
    """
    df = replace_nan_with_null(select_fields(df, names))
    unpivoted = df.select(
        F.posexplode(F.array(*(column(name).cast("string") for name in names))).alias(
            "position", "value"
        )
    )
    # Zero-count placeholder rows keep every column in the result when the table is empty.
    placeholders = df.sparkSession.range(len(names), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(None).alias("value"), F.lit(0)
    )
    counts = unpivoted.groupBy("position", "value").count().union(placeholders)
    frequency, value = F.col("count"), F.col("value")
    top_count = F.max(F.when(value.isNotNull(), frequency).otherwise(0))
    return counts.groupBy(
        F.get(array_literal(names, "string"), F.col("position")).alias("column_name")
    ).agg(
        F.count(value).alias("distinct_values"),
        F.min_by(value, F.when(value.isNotNull(), F.struct(-frequency, value))).alias(
            "top_value"
        ),
        top_count.alias("top_count"),
        safe_divide(top_count, F.sum(frequency)).alias("dominant_share"),
    )


def dominant_share(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the count and share of all rows for each column's most frequent value."""
    return value_profile(df, names).select("column_name", "top_count", "dominant_share")


def approx_profile(df: DataFrame) -> DataFrame:
    """Return exact missing counts and sketch estimates of distinct count and dominant share.

    Each task shuffles a fixed number of bytes per column, regardless of input size.
    """

    def build_aggregates(name: str) -> list[Column]:
        is_not_null = column(name).isNotNull()
        value_hash = F.when(is_not_null, F.xxhash64(column(name)))
        distinct_count = F.hll_sketch_estimate(
            F.hll_sketch_agg(value_hash, SKETCH_PRECISION)
        )
        # The sketch counts null as a value, so take the top two to get the top non-null value.
        top_items = F.call_function(
            "approx_top_k", value_hash, F.lit(2), F.lit(MAX_TRACKED_VALUES)
        )
        top_count = F.array_max(
            F.filter(top_items, lambda x: x["item"].isNotNull())["count"]
        )
        return [
            _null_count(name),
            distinct_count.alias("estimated_distinct"),
            top_count.alias("top"),
        ]

    return _aggregate_per_column(
        replace_nan_with_null(df), {name: build_aggregates(name) for name in df.columns}
    ).select(
        "column_name",
        "missing_rows",
        "estimated_distinct",
        F.least(safe_divide("top", "total_rows"), F.lit(1.0)).alias(
            "estimated_dominant_share"
        ),
    )
