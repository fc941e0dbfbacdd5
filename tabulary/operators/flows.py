"""Aggregations of passenger, freight and mail traffic between home and foreign ports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import column, quoted
from tabulary.functions.numbers import total
from tabulary.operators.aggregates import count_by, count_distinct
from tabulary.operators.profiling import SKETCH_PRECISION
from tabulary.operators.projections import (
    drop_incomplete,
    replace_nan_with_null,
    round_measures,
)
from tabulary.operators.ranking import with_row_number
from tabulary.operators.sorting import top_k

# Maps each flow type to its inbound and outbound columns.
FLOW_COLUMNS = {
    "passenger": ("passengers_in", "passengers_out"),
    "freight": ("freight_in_tonnes", "freight_out_tonnes"),
    "mail": ("mail_in_tonnes", "mail_out_tonnes"),
}
# Maps each measure to the name of its monthly average column.
AVERAGE_COLUMNS = {
    measure: f"{measure.removesuffix('_tonnes')}_average"
    for pair in FLOW_COLUMNS.values()
    for measure in pair
}

Flows = Mapping[str, tuple[str, str]]


def flow_direction(traffic: DataFrame, flows: Flows = FLOW_COLUMNS) -> DataFrame:
    """Add `<flow>_in_out`: IN or OUT for the larger direction, SAME if equal or either is missing."""
    directions = {
        f"{flow}_in_out": F.when(column(inbound) < column(outbound), "OUT")
        .when(column(inbound) > column(outbound), "IN")
        .otherwise("SAME")
        for flow, (inbound, outbound) in flows.items()
    }
    return replace_nan_with_null(traffic).withColumns(directions)


def direction_counts(
    traffic: DataFrame, key: str = "home_port", flows: Flows = FLOW_COLUMNS
) -> DataFrame:
    """Count each flow's net inbound and net outbound rows per key, ranked by the first count.

    Keys whose flows are always balanced are omitted.
    """
    counts = {
        f"{flow}_{direction.lower()}_count": F.count_if(
            column(f"{flow}_in_out") == direction
        )
        for flow in flows
        for direction in ("IN", "OUT")
    }
    counts_by_key = (
        flow_direction(drop_incomplete(traffic, [key]), flows)
        .groupBy(quoted(key))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .where(F.greatest(*map(column, counts)) > 0)
    )
    return with_row_number(counts_by_key, [column(next(iter(counts))).desc(), key])


def period_totals(
    traffic: DataFrame,
    key: str = "country",
    period: str = "report_month",
    measures: Mapping[str, str] = AVERAGE_COLUMNS,
) -> DataFrame:
    """Sum the measures per key and add `period_count`, the table's number of distinct periods."""
    sums = (
        replace_nan_with_null(drop_incomplete(traffic, [key]))
        .groupBy(quoted(key))
        .agg(*(total(measure).alias(measure) for measure in measures))
    )
    return sums.withColumn("period_count", count_distinct(traffic, period).scalar())


def average_per_period(
    totals: DataFrame, measures: Mapping[str, str] = AVERAGE_COLUMNS
) -> DataFrame:
    """Replace the sums from `period_totals` with unrounded per-period averages."""
    averages = {
        name: F.try_divide(column(measure), "period_count")
        for measure, name in measures.items()
    }
    return totals.withColumns(averages).drop(*measures)


def period_average(
    traffic: DataFrame,
    key: str = "country",
    period: str = "report_month",
    measures: Mapping[str, str] = AVERAGE_COLUMNS,
) -> DataFrame:
    """Average the measures per key over all periods, including those where the key has no rows.

    Averages are rounded to two decimals. `row_no` ranks the keys by the unrounded sum of the first
    measure, ascending.
    """
    totals = period_totals(traffic, key, period, measures)
    ranked = with_row_number(totals, [next(iter(measures)), key])
    averages = round_measures(average_per_period(ranked, measures))
    return averages.select(*map(quoted, [key, *measures.values(), "row_no"]))


def top_outbound_countries(traffic: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` countries by distinct (home port, month) pairs with outbound passengers.

    The count keeps its established name, `unique_foreign_port_count`, although it does not count
    foreign ports; use `reach_summaries` for that.
    """
    departures = (
        traffic.where(F.col("passengers_out") > 0)
        .select("country", "home_port", "report_month")
        .distinct()
    )
    counts = count_by(departures, ["country"], "home_port", "unique_foreign_port_count")
    return top_k(counts, "-unique_foreign_port_count,+country", k)


def reach_summaries(traffic: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of destination ports and route months per country and year.

    Each sketch has a bounded size and can be merged with others without double counting.
    """
    departures = drop_incomplete(
        traffic.where(F.col("passengers_out") > 0),
        ["country", "home_port", "foreign_port"],
    )
    sketch_inputs = {
        "foreign_ports": F.xxhash64("foreign_port"),
        "route_months": F.xxhash64("home_port", "foreign_port", "report_month"),
    }
    return departures.groupBy("country", "report_year").agg(
        *(
            F.hll_sketch_agg(expr, SKETCH_PRECISION).alias(name)
            for name, expr in sketch_inputs.items()
        )
    )


def estimate_reach(summaries: DataFrame) -> DataFrame:
    """Merge `reach_summaries` into approximate distinct counts per country and overall (null country)."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"estimated_{name}")
        for name in ("foreign_ports", "route_months")
    ]
    per_country = summaries.groupBy("country").agg(*estimates)
    return per_country.unionByName(summaries.agg(*estimates), allowMissingColumns=True)
