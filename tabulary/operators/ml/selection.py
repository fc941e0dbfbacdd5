"""Feature selection by near-constant filtering and chi-squared ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import column, array_literal
from tabulary.operators.profiling import dominant_share
from tabulary.operators.projections import drop_columns
from tabulary.operators.sorting import top_k

MAX_DOMINANT_SHARE = 0.9
_SUMMARIES_SCHEMA = "array<struct<position:int,observed:double,lowest:double>>"


def near_constant_report(
    train: DataFrame, features: Sequence[str], threshold: float = MAX_DOMINANT_SHARE
) -> DataFrame:
    """Report the count and share of each feature's mode, flagging shares above `threshold`."""
    shares = dominant_share(train, features).withColumnRenamed("column_name", "feature")
    return shares.withColumn("dropped", F.col("dominant_share") > threshold)


def flagged_features(report: DataFrame, flag_col: str) -> set[str]:
    """Return the features for which `flag_col` is true in a report with one row per feature."""
    return {
        row.feature
        for row in report.select("feature", flag_col).collect()
        if row[flag_col]
    }


def select_varying_features(
    train: DataFrame, features: Sequence[str], threshold: float = MAX_DOMINANT_SHARE
) -> list[str]:
    """Return the features that aren't near-constant, preserving input order."""
    dropped = flagged_features(
        near_constant_report(train, features, threshold), "dropped"
    )
    return [name for name in features if name not in dropped]


def drop_near_constant(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    threshold: float = MAX_DOMINANT_SHARE,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return both tables without the features that are near-constant in `train`, and the report."""
    report = near_constant_report(train, features, threshold)
    dropped = list(flagged_features(report, "dropped"))
    return drop_columns(train, dropped), drop_columns(test, dropped), report


def chi2_select(
    train: DataFrame, features: Sequence[str], label: str, k: int = 8
) -> DataFrame:
    """Rank features by chi-squared score and flag the top `k` as `selected`.

    The score compares per-class feature sums with those expected from the class frequencies, unlike
    MLlib, which uses a contingency table of distinct values. Features with negative values or a
    zero total get a null score and rank last. Ties are broken in favour of the later feature. The
    result is empty if `features` is empty.
    """

    def summarise_feature(position: int, name: str) -> Column:
        value = column(name).cast("double")
        return F.struct(
            F.lit(position).alias("position"),
            F.sum(value).alias("observed"),
            F.min(value).alias("lowest"),
        )

    summaries = F.array(*(summarise_feature(*item) for item in enumerate(features)))
    class_stats = train.groupBy(column(label).alias("label")).agg(
        F.count("*").alias("rows"),
        summaries.cast(_SUMMARIES_SCHEMA).alias("features"),
    )
    # Sum in label order so that identical features get exactly equal floating-point scores.
    feature_window = (
        Window.partitionBy("position")
        .orderBy("label")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    class_share = F.col("rows") / F.sum("rows").over(feature_window)
    chi2_term = F.try_divide((F.col("observed") - F.col("expected")) ** 2, "expected")
    scores = (
        class_stats.select("label", "rows", F.inline("features"))
        .withColumn("expected", F.sum("observed").over(feature_window) * class_share)
        .withColumn("score", F.sum(chi2_term).over(feature_window))
        .groupBy("position")
        .agg(F.when(F.min("lowest") >= 0, F.first("score")).alias("score"))
    )
    return top_k(scores, "-score,-position", len(features)).select(
        F.get(array_literal(features, "string"), F.col("position")).alias("feature"),
        "score",
        F.col("row_no").cast("int").alias("rank_no"),
        (F.col("row_no") <= k).alias("selected"),
    )


def select_k_best_features(
    train: DataFrame, features: Sequence[str], label: str, k: int = 8
) -> list[str]:
    """Return the features selected by `chi2_select`, preserving input order."""
    if len(features) <= k:
        return list(features)
    selected = flagged_features(chi2_select(train, features, label, k), "selected")
    return [name for name in features if name in selected]
