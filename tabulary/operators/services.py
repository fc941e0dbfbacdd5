"""Airline service counts and year-over-year trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import column
from tabulary.operators.aggregates import count_by, pivot_counts

OUTBOUND = "O"
CITY_PAIR = ("source_city", "destination_city")
AIRLINE_ROUTE = ("airline", *CITY_PAIR)


def orient_endpoints(
    seats: DataFrame,
    flag: str = "in_out",
    home: str = "home_city",
    foreign: str = "international_city",
) -> DataFrame:
    """Add `source_city` and `destination_city`. Any flag other than "O" is treated as inbound."""
    is_outbound = column(flag) == OUTBOUND
    return seats.withColumns(
        {
            "source_city": F.when(is_outbound, column(home)).otherwise(column(foreign)),
            "destination_city": F.when(is_outbound, column(foreign)).otherwise(
                column(home)
            ),
        }
    )


def services_by_year(seats: DataFrame) -> DataFrame:
    """Count services per airline and city pair, pivoted by year."""
    return pivot_counts(orient_endpoints(seats), AIRLINE_ROUTE, "report_year", "route")


def route_service_trend(seats: DataFrame) -> DataFrame:
    """Count the airlines with year-over-year service growth or decline per directed route and year.

    A route also gets a row for the year after its last service, up to the latest year reported.
    """
    services_df = orient_endpoints(seats.where(F.col("route").isNotNull()))
    yearly_counts = count_by(
        services_df, [*AIRLINE_ROUTE, "report_year"], "route", "services"
    )
    year = F.col("report_year")
    services = F.col("services")
    previous = F.col("previous_services")
    max_year = yearly_counts.agg(F.max(year)).scalar()

    # Emit each count twice: for its own year, and as the next year's `previous_services`.
    year_offset = F.col("years_later")
    year_over_year = (
        yearly_counts.withColumn("years_later", F.explode(F.array(F.lit(0), F.lit(1))))
        .where((year_offset == 0) | (year < max_year))
        .groupBy(*AIRLINE_ROUTE, (year + year_offset).alias("report_year"))
        .agg(
            F.sum(F.when(year_offset == 0, services).otherwise(0)).alias("services"),
            F.sum(F.when(year_offset == 1, services).otherwise(0)).alias(
                "previous_services"
            ),
        )
    )
    return year_over_year.groupBy(*CITY_PAIR, year).agg(
        F.sum(services).alias("services"),
        F.sum(previous).alias("previous_services"),
        F.count_if(services > 0).alias("airlines"),
        F.count_if(services > previous).alias("growing_airlines"),
        F.count_if(services < previous).alias("declining_airlines"),
    )


def service_distribution(seats: DataFrame) -> DataFrame:
    """Count services per airline, year and region.

    Includes each count's share of the airline's annual total and its year-over-year change.
    """
    services_df = seats.where(F.col("route").isNotNull())
    counts = count_by(
        services_df, ["airline", "report_year", "port_region"], "route", "services"
    )
    # Both windows stay small: after aggregation, an airline has one row per year and region.
    year_window = Window.partitionBy("airline", "report_year")
    year = F.col("report_year").cast("bigint")
    prior_year_window = (
        Window.partitionBy("airline", "port_region").orderBy(year).rangeBetween(-1, -1)
    )
    services = F.col("services")
    return counts.withColumns(
        {
            "service_share": services / F.sum(services).over(year_window),
            "services_change": services
            - F.coalesce(F.sum(services).over(prior_year_window), F.lit(0)),
        }
    )
