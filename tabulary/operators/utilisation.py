"""Seat utilisation metrics from traffic and seat reports.

Both inputs are pre-aggregated to a few rows per route and month before the join. The metrics are
defined over pairs of traffic and seat rows, but the pairs are counted by multiplying row counts
instead of materialising the many-to-many join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import ColumnOrName, column
from tabulary.functions.numbers import total
from tabulary.operators.aggregates import deduplicate_with_counts, mean_of_means
from tabulary.operators.joins import align_on_key, null_safe_join, inner_join
from tabulary.operators.projections import drop_incomplete, rename_columns
from tabulary.operators.services import OUTBOUND

MONTH_KEY = ("report_year", "report_month")
ROUTE_MONTH_KEY = (*MONTH_KEY, "home_port", "foreign_port", "country")
SEAT_ROUTE_MONTH_KEY = (*MONTH_KEY, "home_city", "international_city", "port_country")
PASSENGER_COLUMNS = ("passengers_in", "passengers_out")
SERIES_KEY = ("port_region", "in_out")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_PORT_PAIR_MONTH_KEY = ROUTE_MONTH_KEY[:-1]


def directional_ratio(
    flag: ColumnOrName,
    outbound: ColumnOrName,
    inbound: ColumnOrName,
    capacity: ColumnOrName,
) -> Column:
    """Divide the load in the flag's direction by capacity; null if capacity is zero or null."""
    load = F.when(column(flag) == OUTBOUND, column(outbound)).otherwise(column(inbound))
    return F.try_divide(load, column(capacity))


def _rename_to_traffic_keys(seats: DataFrame) -> DataFrame:
    return rename_columns(seats, dict(zip(SEAT_ROUTE_MONTH_KEY, ROUTE_MONTH_KEY)))


def services_with_traffic(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    """Inner join traffic rows to airline services on route and month (many-to-many)."""
    return inner_join(
        traffic.select(*ROUTE_MONTH_KEY, *PASSENGER_COLUMNS),
        seats.select(
            *SEAT_ROUTE_MONTH_KEY,
            "in_out",
            "airline",
            "route",
            "port_region",
            "max_seats",
        ),
        ROUTE_MONTH_KEY,
        SEAT_ROUTE_MONTH_KEY,
    )


def passenger_demand(traffic: DataFrame) -> DataFrame:
    """Deduplicate passenger figures per route and month, counting occurrences as `copies`."""
    complete_df = drop_incomplete(traffic, [*_PORT_PAIR_MONTH_KEY, *PASSENGER_COLUMNS])
    return deduplicate_with_counts(complete_df, [*ROUTE_MONTH_KEY, *PASSENGER_COLUMNS])


def seat_supply(seats: DataFrame) -> DataFrame:
    """Aggregate services and seats by route, month, region and direction."""
    complete_df = drop_incomplete(
        _rename_to_traffic_keys(seats), [*_PORT_PAIR_MONTH_KEY, *SERIES_KEY]
    )
    return complete_df.groupBy(*ROUTE_MONTH_KEY, *SERIES_KEY).agg(
        F.count("*").alias("services"),
        F.count("max_seats").alias("services_with_seats"),
        F.sum(F.col("max_seats").cast("double")).alias("seats"),
    )


def compute_utilisation(demand: DataFrame, supply: DataFrame) -> DataFrame:
    """Compute utilisation from `passenger_demand` and `seat_supply`, or unioned batches of each."""
    copies = F.col("copies")
    total_seats = F.sum(copies * F.col("seats"))
    mean_seats = F.try_divide(
        total_seats, F.sum(copies.cast("double") * F.col("services_with_seats"))
    )

    def compute_load_factor(capacity: Column) -> Column:
        return directional_ratio("in_out", "passengers_out", "passengers_in", capacity)

    return (
        null_safe_join(demand, supply, ROUTE_MONTH_KEY, "inner")
        .groupBy(*_PORT_PAIR_MONTH_KEY, "port_region", *PASSENGER_COLUMNS, "in_out")
        .agg(
            F.sum(copies * F.col("services")).alias("pair_count"),
            mean_seats.alias("mean_seats"),
            compute_load_factor(mean_seats).alias("seat_utilisation"),
            compute_load_factor(total_seats).alias("market_utilisation"),
        )
    )


def route_month_utilisation(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    """Divide passengers by the airlines' mean and total seats per route, month and direction.

    A route-month restated with different passenger figures has one row per version.
    """
    return compute_utilisation(passenger_demand(traffic), seat_supply(seats))


def monthly_utilisation(route_months: DataFrame) -> DataFrame:
    """Compute the unweighted mean route utilisation per month, region and direction."""
    return route_months.groupBy(*MONTH_KEY, *SERIES_KEY).agg(
        F.count("*").alias("group_count"),
        F.avg("seat_utilisation").alias("seat_utilisation"),
    )


def seat_utilisation(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    """Compute yearly utilisation per region and direction as the mean of monthly route means.

    The ratio can exceed 1 because a route's total passengers are divided by mean seats per airline.
    """
    levels = [[*MONTH_KEY, *SERIES_KEY], ["report_year", *SERIES_KEY]]
    return mean_of_means(
        route_month_utilisation(traffic, seats), levels, "seat_utilisation"
    )


def utilisation_quantiles(
    route_months: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate route utilisation quantiles per region and direction using mergeable sketches."""
    estimates = F.percentile_approx(
        "seat_utilisation", list(quantiles.values()), accuracy=int(1 / rank_error)
    )
    return (
        route_months.groupBy(*SERIES_KEY)
        .agg(
            F.count("seat_utilisation").alias("ratio_count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .where(F.col("ratio_count") > 0)
    )


def unmatched_route_months(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    """Return route-months found in only one report, with unmatched passenger or seat totals."""

    def select_amounts(
        report: DataFrame, source: str, measures: tuple[str, ...]
    ) -> DataFrame:
        amount = sum(F.coalesce(measure, F.lit(0)) for measure in measures)
        is_traffic = F.lit(source == "traffic")
        return report.select(
            *ROUTE_MONTH_KEY, is_traffic.alias("traffic"), amount.alias("amount")
        )

    combined_df = select_amounts(traffic, "traffic", PASSENGER_COLUMNS).unionByName(
        select_amounts(_rename_to_traffic_keys(seats), "seats", ("max_seats",))
    )
    found_in = F.when(F.bool_and("traffic"), "traffic").when(
        ~F.bool_or("traffic"), "seats"
    )
    return (
        combined_df.groupBy(*ROUTE_MONTH_KEY)
        .agg(
            found_in.alias("found_in"),
            F.count("*").alias("row_count"),
            F.sum("amount").alias("lost_amount"),
        )
        .where(F.col("found_in").isNotNull())
    )


def country_year_totals(traffic: DataFrame, seats: DataFrame) -> DataFrame:
    """Sum passengers and seats per country and year. Totals with no input rows are null."""
    keys = ["country", "report_year"]
    grouped_traffic = drop_incomplete(traffic, keys).groupBy(*keys)
    grouped_seats = drop_incomplete(_rename_to_traffic_keys(seats), keys).groupBy(*keys)
    is_outbound = F.col("in_out").eqNullSafe(OUTBOUND)
    seat_count = F.coalesce("max_seats", F.lit(0))
    return align_on_key(
        [
            grouped_traffic.agg(
                *(total(measure).alias(measure) for measure in PASSENGER_COLUMNS)
            ),
            grouped_seats.agg(
                F.sum(F.when(~is_outbound, seat_count)).alias("seats_in"),
                F.sum(F.when(is_outbound, seat_count)).alias("seats_out"),
            ),
        ],
        keys,
    )
