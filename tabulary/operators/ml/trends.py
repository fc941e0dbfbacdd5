"""Per-group linear regression with bootstrap confidence bands."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import column, quoted
from tabulary.operators.joins import null_safe_join
from tabulary.operators.projections import drop_incomplete
from tabulary.scratch import materialise

BUCKET_ROWS = 32_768
_RESAMPLES_PER_BLOCK = 50
_MOMENTS = ("n", "x", "y", "xx", "xy")


def grouped_trend(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Fit a least squares regression of `y` on `x` per group.

    The coefficients are null where `x` is constant. Rows missing `group`, `x` or `y` are dropped.
    """
    x_col, y_col = column(x), column(y)
    has_variance = F.min(x_col) < F.max(x_col)
    return (
        drop_incomplete(df, [group, x, y])
        .groupBy(quoted(group))
        .agg(
            F.count("*").alias("row_count"),
            F.when(has_variance, F.regr_slope(y_col, x_col)).alias("slope"),
            F.when(has_variance, F.regr_intercept(y_col, x_col)).alias("intercept"),
            F.min(x_col).alias(f"min_{x}"),
            F.max(x_col).alias(f"max_{x}"),
        )
    )


def trend_confidence_band(
    df: DataFrame,
    group: str,
    x: str,
    y: str,
    key: str,
    confidence: float = 0.95,
    resamples: int = 1_000,
    seed: int = 42,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return the `fitted` value and bootstrap confidence limits at each `x` of each fitted group.

    Each resample draws n individual rows with replacement from a group of n rows, however large.
    Rows are hashed by their unique key into buckets of about `bucket_rows`. A multinomial draw sets
    each bucket's sample size, and the buckets are then sampled in parallel. A fit depends on only
    five sums, which Spark aggregates across buckets.
    """
    complete_df = drop_incomplete(df, [group, x, y]).select(
        column(group).alias("group"),
        column(key).alias("key"),
        column(x).alias("x"),
        column(y).alias("y"),
    )
    fits = materialise(
        grouped_trend(complete_df, "group", "x", "y").where(F.col("slope").isNotNull())
    )

    x_offset = F.col("x").cast("double") - F.col("min_x")
    fitted = F.col("intercept") + F.col("slope") * F.col("x")
    bucket = F.pmod(F.xxhash64("key"), F.ceil(F.col("row_count") / bucket_rows))
    residuals = null_safe_join(complete_df, fits, ["group"], "inner").select(
        "group",
        bucket.alias("bucket"),
        "key",
        x_offset.alias("x"),
        (F.col("y") - fitted).alias("y"),
    )
    bootstrap_fits = _fit_bootstrap_lines(residuals, resamples, seed)
    deviations = F.sort_array(
        F.zip_with(
            "shifts", "tilts", lambda intercept, slope: intercept + slope * x_offset
        )
    )
    tail_prob = (1 - confidence) / 2
    x_values = complete_df.select("group", "x").distinct()
    return (
        null_safe_join(x_values, fits.join(bootstrap_fits, "group"), ["group"], "inner")
        .withColumn("spread", deviations)
        .select(
            F.col("group").alias(group),
            F.col("x").alias(x),
            fitted.alias("fitted"),
            (fitted + _percentile(F.col("spread"), tail_prob)).alias("lower_limit"),
            (fitted + _percentile(F.col("spread"), 1 - tail_prob)).alias("upper_limit"),
        )
    )


def _fit_bootstrap_lines(points: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return the intercepts (`shifts`) and slopes (`tilts`) of each group's valid resample fits."""
    group_ddl = f"group {dict(points.dtypes)['group']}"
    block_starts = F.sequence(
        F.lit(0), F.lit(resamples - 1), F.lit(_RESAMPLES_PER_BLOCK)
    )
    sample_sizes = (
        points.groupBy("group", "bucket")
        .count()
        .withColumn("first", F.explode(block_starts))
        .withColumn("seed", F.xxhash64(F.lit(seed), "group", "first"))
        .groupBy("group", "first")
        .applyInArrow(
            lambda buckets: _sample_bucket_counts(buckets, resamples),
            f"{group_ddl}, bucket long, first int, seed long, quotas array<long>",
        )
    )
    stats_ddl = ", ".join(f"{name} double" for name in (*_MOMENTS, "low", "high"))
    cogrouped = points.groupBy("group", "bucket").cogroup(
        sample_sizes.groupBy("group", "bucket")
    )
    n, x, y, xx, xy = (F.sum(name) for name in _MOMENTS)
    slope = F.when(
        F.min("low") < F.max("high"), F.try_divide(xy - x * y / n, xx - x * x / n)
    )
    return (
        cogrouped.applyInArrow(
            _resample_bucket, f"{group_ddl}, resample long, {stats_ddl}"
        )
        .groupBy("group", "resample")
        .agg(((y - slope * x) / n).alias("shift"), slope.alias("tilt"))
        .dropna()
        .groupBy("group")
        .agg(F.collect_list(F.struct("shift", "tilt")).alias("lines"))
        .select(
            "group",
            F.col("lines.shift").alias("shifts"),
            F.col("lines.tilt").alias("tilts"),
        )
    )


def _sample_bucket_counts(buckets: pa.Table, resamples: int) -> pa.Table:
    """Draw the per-bucket sample sizes for one block of a group's resamples."""
    buckets = buckets.sort_by("bucket")
    bucket_sizes = buckets["count"].to_numpy()
    block_start = buckets["first"][0].as_py()
    rng = np.random.default_rng(abs(buckets["seed"][0].as_py()))
    block_size = min(_RESAMPLES_PER_BLOCK, resamples - block_start)
    sample_sizes = rng.multinomial(
        bucket_sizes.sum(), bucket_sizes / bucket_sizes.sum(), size=block_size
    )
    return buckets.drop_columns("count").append_column(
        "quotas", pa.array(sample_sizes.T.tolist())
    )


def _resample_bucket(points: pa.Table, blocks: pa.Table) -> pa.Table:
    """Sample a bucket with replacement and return each resample's moment sums and x range."""
    points = points.sort_by("key")
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    moments = np.column_stack([np.ones_like(x), x, y, x * x, x * y])
    resample_ids, stats = [], []
    for block in blocks.to_pylist():
        rng = np.random.default_rng([block["bucket"] + 1, abs(block["seed"])])
        for resample_id, sample_size in enumerate(block["quotas"], block["first"]):
            indices = rng.integers(len(x), size=sample_size)
            x_range = x[indices].min(initial=np.inf), x[indices].max(initial=-np.inf)
            resample_ids.append(resample_id)
            stats.append([*np.bincount(indices, minlength=len(x)) @ moments, *x_range])
    columns = [
        pa.repeat(points["group"][0], len(resample_ids)),
        resample_ids,
        *zip(*stats),
    ]
    return pa.table(columns, ["group", "resample", *_MOMENTS, "low", "high"])


def _percentile(sorted_values: Column, fraction: float) -> Column:
    """Return a percentile of an ascending array using linear interpolation."""
    index = (F.size(sorted_values) - 1) * fraction
    lower, upper = (
        F.get(sorted_values, round_fn(index).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (index - F.floor(index))
