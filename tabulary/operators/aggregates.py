"""Grouped counts, means and pivots. Rows with a missing key are dropped unless noted otherwise."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import column, quoted, struct_of, require_columns
from tabulary.operators.projections import (
    drop_incomplete,
    replace_nan_with_null,
    select_fields,
)

MAX_PIVOT_COLUMNS = 10_000


def count_by(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str = "count"
) -> DataFrame:
    """Count the non-missing values of `value_col` in each group."""
    grouped = drop_incomplete(replace_nan_with_null(df), keys).groupBy(
        *map(quoted, keys)
    )
    return grouped.agg(F.count(column(value_col)).alias(output_col))


def count_distinct(
    df: DataFrame, value_col: str, output_col: str = "distinct_values"
) -> DataFrame:
    """Return a single row with the number of distinct non-missing values of `value_col`."""
    return drop_incomplete(df, [value_col]).agg(
        F.count_distinct(column(value_col)).alias(output_col)
    )


def deduplicate_with_counts(
    df: DataFrame, cols: Sequence[str] | None = None
) -> DataFrame:
    """Return distinct combinations of `cols` with row counts in `copies`. Nulls compare equal."""
    cols = df.columns if cols is None else cols
    require_columns(df, cols)
    return df.groupBy(*map(quoted, cols)).agg(F.count("*").alias("copies"))


def mean_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Average `value_col` per group, with the number of values averaged in `value_count`."""
    grouped = drop_incomplete(replace_nan_with_null(df), keys).groupBy(
        *map(quoted, keys)
    )
    return grouped.agg(
        F.count(column(value_col)).alias("value_count"),
        F.avg(column(value_col)).alias(value_col),
    )


def mean_of_means(
    df: DataFrame, levels: Sequence[Sequence[str]], value_col: str
) -> DataFrame:
    """Compute the unweighted mean of means over successively coarser grouping keys.

    With months and then years as `levels`, every month has equal weight regardless of row count.
    """
    for keys in levels:
        df = mean_by(df, keys, value_col).drop("value_count")
    return df


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    pivot_values: Sequence | None = None,
    max_columns: int = MAX_PIVOT_COLUMNS,
) -> DataFrame:
    """Count the values per group, with one zero-filled column for each value of `pivot_col`.

    If `pivot_values` is omitted, all distinct values of `pivot_col` are used in ascending order,
    and a `ValueError` is raised if there are more than `max_columns`.
    """
    rows = drop_incomplete(df, [*keys, pivot_col])
    if pivot_values is None:
        distinct_rows = (
            rows.select(quoted(pivot_col)).distinct().limit(max_columns + 1).collect()
        )
        if len(distinct_rows) > max_columns:
            raise ValueError(
                f"{pivot_col} has over {max_columns} values; use count_by instead"
            )
        pivot_values = sorted(value for (value,) in distinct_rows)
    if not pivot_values:
        return rows.select(*map(quoted, keys)).distinct()
    pivoted = rows.groupBy(*map(quoted, keys)).pivot(
        quoted(pivot_col), list(pivot_values)
    )
    return pivoted.agg(F.count(column(value_col))).fillna(0)


def unpivot_counts(
    wide_df: DataFrame, keys: Sequence[str], pivot_col: str, count_col: str
) -> DataFrame:
    """Unpivot the output of `pivot_counts` to long format, with pivot values as strings."""
    id_cols = [quoted(key) for key in keys]
    if len(wide_df.columns) > len(keys):
        return wide_df.unpivot(id_cols, None, pivot_col, count_col)
    null_cols = {
        pivot_col: F.lit(None).cast("string"),
        count_col: F.lit(None).cast("bigint"),
    }
    return wide_df.limit(0).withColumns(null_cols)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by` with nulls first. Null keys are kept."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by` with nulls first. Null keys are kept."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    # Use an aggregate, not a window: partial aggregation reduces hot keys before the shuffle.
    value_cols = [name for name in df.columns if name not in keys]
    deduped = df.groupBy(*map(quoted, keys)).agg(
        agg_func(struct_of(value_cols), struct_of(order_by)).alias("_row")
    )
    return select_fields(deduped.selectExpr("*", "_row.*"), df.columns)


def get_rows_to_upsert(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest incoming row per key, if the key is new or its existing row is older.

    Upserting these rows is idempotent and gives the same table however the input is batched.
    Keys must not be null.
    """
    sort_key = struct_of(order_by)
    existing_sort_keys = existing.select(
        *map(quoted, keys), sort_key.alias("_stored_rank")
    )
    return (
        last_per_key(incoming, keys, order_by)
        .join(existing_sort_keys, list(keys), "left")
        .where(F.col("_stored_rank").isNull() | (sort_key > F.col("_stored_rank")))
        .drop("_stored_rank")
    )
