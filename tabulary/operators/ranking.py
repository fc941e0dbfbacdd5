"""Distributed row numbering, running totals, forward fill and lag/lead.

A window function sorts each of its groups in one task. These operators instead range-partition
by the group and sort keys, which spreads a large group, or the whole table, over many sorted
partitions (runs). The runs are then combined using one summary row per group and run. The sort
order must be total: end it with a unique key.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import (
    ColumnOrName,
    all_of,
    column,
    array_literal,
    quoted,
)
from tabulary.functions.numbers import integer_divide
from tabulary.operators.joins import null_safe_join
from tabulary.scratch import materialise

BLOCK_ROWS = 65_536

# monotonically_increasing_id stores the row offset within a partition in its low 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def _sorted_runs(
    df: DataFrame, order: Sequence[ColumnOrName], keep: Sequence[str]
) -> DataFrame:
    """Sort into runs, returning `keep` with the partition ID `_run` and 0-based offset `_place`.

    Each job resamples the range boundaries, so the runs are checkpointed. Downstream operations
    then see consistent partitions, even after executor loss.
    """
    keys = [column(key) for key in order]
    return materialise(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select(
            *map(quoted, keep),
            F.spark_partition_id().alias("_run"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_OFFSET_MASK)
            .alias("_place"),
        )
    )


def _run_row_offset(runs: DataFrame) -> Column:
    """Return the number of rows in preceding runs, computed from per-partition counts."""
    sizes = dict(runs.groupBy("_run").count().collect())
    ordered_sizes = (sizes.get(run, 0) for run in range(max(sizes, default=0)))
    return F.get(
        array_literal(accumulate(ordered_sizes, initial=0), "bigint"), F.col("_run")
    )


def _sum_of_previous_runs(amount: str, within: Sequence[str]) -> Column:
    """Sum `amount` over the group's preceding runs. Expects one row per group and run."""
    group_window = Window.partitionBy(*map(quoted, within)).orderBy("_run")
    return F.sum(amount).over(group_window) - F.col(amount)


def with_row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    within: Sequence[str] = (),
    name: str = "row_no",
    size_name: str | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a 1-based row number by `order`, globally or `within` each group.

    `size_name` adds the group's row count. `keep` limits the other columns returned, so that
    those needed only for sorting aren't checkpointed.
    """
    keep = df.columns if keep is None else keep
    runs = _sorted_runs(df, [*within, *order], keep)
    if not within and not size_name:
        row_number = _run_row_offset(runs) + F.col("_place") + 1
        return runs.select(*map(quoted, keep), row_number.alias(name))

    group_keys = [quoted(key) for key in within]
    run_stats = runs.groupBy(*group_keys, "_run").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    summary_cols = {
        "_shift": _sum_of_previous_runs("_rows", within) - F.col("_first") + 1
    }
    if size_name:
        summary_cols[size_name] = F.sum("_rows").over(Window.partitionBy(*group_keys))
    return (
        null_safe_join(
            runs, run_stats.withColumns(summary_cols), [*within, "_run"], "inner"
        )
        .withColumn(name, F.col("_place") + F.col("_shift"))
        .drop("_run", "_place", "_first", "_rows", "_shift")
    )


def with_running_total(
    df: DataFrame,
    amount: Column,
    order: Sequence[ColumnOrName],
    within: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the cumulative sum of `amount` within each group, including the current row."""
    runs = _sorted_runs(df, [*within, *order], df.columns)
    amount = F.coalesce(amount, F.lit(0))
    run_keys = [*map(quoted, within), "_run"]
    run_offsets = (
        runs.groupBy(*run_keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(*run_keys, _sum_of_previous_runs("_amount", within).alias("_carried"))
    )
    local_total = F.sum(amount).over(Window.partitionBy(*run_keys).orderBy("_place"))
    return (
        null_safe_join(runs, run_offsets, [*within, "_run"], "inner")
        .withColumn(name, F.col("_carried") + local_total)
        .drop("_run", "_place", "_carried")
    )


def running_totals_at(
    df: DataFrame,
    predicate: Column,
    amounts: Sequence[Column],
    order: Sequence[ColumnOrName],
    within: Sequence[str],
    name: str,
) -> DataFrame:
    """Add an array of running totals, one for each of `amounts`, then filter by `predicate`.

    The totals match `with_running_total`. The amounts are evaluated after the last shuffle and
    sort, so adding more does not widen the shuffled or sorted rows.
    """
    runs = _sorted_runs(df, [*within, *order], df.columns)
    run_keys = [*map(quoted, within), "_run"]
    sums = [F.sum(F.coalesce(amount, F.lit(0))) for amount in amounts]
    group_window = Window.partitionBy(*run_keys[:-1]).orderBy("_run")
    preceding_runs = group_window.rowsBetween(Window.unboundedPreceding, -1)
    run_window = (
        Window.partitionBy(*run_keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_offsets = (
        runs.groupBy(*run_keys)
        .agg(
            F.array(*(F.sum(total).over(preceding_runs) for total in sums)).alias(
                "_carried"
            )
        )
        .where(F.col("_carried")[0].isNotNull())
    )
    local_totals = (
        runs.repartition(*run_keys)
        .sortWithinPartitions(*run_keys, "_place")
        .withColumn(name, F.array(*(total.over(run_window) for total in sums)))
        .where(predicate)
    )
    return (
        null_safe_join(local_totals, run_offsets, [*within, "_run"])
        .withColumn(
            name, F.coalesce(F.zip_with(name, "_carried", lambda a, b: a + b), name)
        )
        .drop("_run", "_place", "_carried")
    )


def forward_fill(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    within: Sequence[str],
    fill_cols: Sequence[str],
    ahead: Sequence[str] = (),
) -> DataFrame:
    """Replace nulls in `fill_cols` with the last preceding non-null value in the group.

    The same pass adds a `next_<name>` lead value within the group for each column in `ahead`.
    """
    runs = _sorted_runs(df, [*within, *order], df.columns)
    run_keys = [*map(quoted, within), "_run"]
    row_offset = F.col("_place")
    group_window = Window.partitionBy(*run_keys[:-1]).orderBy("_run")
    preceding_runs = group_window.rowsBetween(Window.unboundedPreceding, -1)
    run_window = Window.partitionBy(*run_keys).orderBy(row_offset)
    boundary_values, output_cols = [], {}
    for name in fill_cols:
        last_in_run = F.max_by(
            column(name), F.when(column(name).isNotNull(), row_offset)
        )
        boundary_values.append(
            F.last(last_in_run, ignorenulls=True).over(preceding_runs).alias(name)
        )
        last_non_null = F.last(column(name), ignorenulls=True).over(run_window)
        output_cols[name] = F.coalesce(last_non_null, F.col("_carried")[name])
    for name in ahead:
        lead_name = f"next_{name}"
        is_run_end = F.lead(row_offset).over(run_window).isNull()
        boundary_values.append(
            F.lead(F.min_by(column(name), row_offset))
            .over(group_window)
            .alias(lead_name)
        )
        lead_value = F.lead(column(name)).over(run_window)
        output_cols[lead_name] = F.when(
            is_run_end, F.col("_carried")[lead_name]
        ).otherwise(lead_value)
    summaries = runs.groupBy(*run_keys).agg(
        F.struct(*boundary_values).alias("_carried")
    )
    return (
        null_safe_join(runs, summaries, [*within, "_run"], "inner")
        .withColumns(output_cols)
        .drop("_run", "_place", "_carried")
    )


def with_lag_and_lead(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    values: Sequence[str],
    within: Sequence[str] = (),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `previous_<value>` (lag) and `next_<value>` (lead) columns within each group.

    Rows are numbered and split into blocks that overlap by one row on each side, so a window
    partitioned by block can compute lag and lead across block boundaries.
    """
    row_number = F.col("_number")
    block_ids = [
        integer_divide(row_number + offset, block_rows) for offset in (-1, 0, 1)
    ]
    block_window = Window.partitionBy("_block").orderBy(row_number)
    lag_lead_cols = {}
    for prefix, shift_fn in (("previous", F.lag), ("next", F.lead)):
        same_group = all_of(
            shift_fn(column(key)).over(block_window).eqNullSafe(column(key))
            for key in within
        )
        for value in values:
            adjacent_value = shift_fn(column(value)).over(block_window)
            lag_lead_cols[f"{prefix}_{value}"] = F.when(same_group, adjacent_value)
    return (
        with_row_number(df, [*within, *order], name="_number")
        .withColumn("_block", F.explode(F.array_distinct(F.array(*block_ids))))
        .withColumns(lag_lead_cols)
        .where(F.col("_block") == block_ids[1])
        .drop("_number", "_block")
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, name: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Emit a row per integer from `first` to `last` inclusive, splitting long ranges across tasks."""
    # Block rows are tiny until exploded, so set the partition count to prevent AQE coalescing.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = first.cast("bigint")
    last = last.cast("bigint")
    start = F.col("_block_start")
    return (
        df.where(first <= last)
        .withColumn(
            "_block_start", F.explode(F.sequence(first, last, F.lit(block_rows)))
        )
        .repartition(num_partitions, *map(quoted, df.columns), start)
        .withColumn(
            name, F.explode(F.sequence(start, F.least(last, start + (block_rows - 1))))
        )
        .drop("_block_start")
    )
