"""Jobs that process the monthly air traffic and airline seat reports."""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.functions.columns import all_not_null
from tabulary.operators import aggregates, flows, profiling, services, utilisation
from tabulary.operators.projections import replace_nan_with_null
from tabulary.operators.utilisation import ROUTE_MONTH_KEY
from tabulary.sources.delimited import read_delimited
from tabulary.sources.files import compute_fingerprint
from tabulary.sources.layouts import AIRLINE_SEATS, ROUTE_TRAFFIC
from tabulary.sources.store import TableStore, write_table
from tabulary.sources.tables import load


def _load_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, ROUTE_TRAFFIC).drop("loaded_at")


def _load_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, AIRLINE_SEATS).drop("loaded_at")


def traffic_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and percentage of null or NaN values in each traffic column."""
    return profiling.null_profile(_load_traffic(spark, data_dir))


def flow_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row's net passenger, freight and mail flow as inbound, outbound or balanced."""
    return flows.flow_direction(_load_traffic(spark, data_dir))


def direction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the net inbound and outbound rows per home port for passengers, freight and mail."""
    return flows.direction_counts(_load_traffic(spark, data_dir))


def period_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each country's passengers, freight and mail over all months in the table."""
    return flows.period_average(_load_traffic(spark, data_dir))


def top_outbound_countries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` countries by distinct (home port, month) pairs with outbound passengers."""
    return flows.top_outbound_countries(_load_traffic(spark, data_dir), k)


def approx_outbound_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly sketches and use them to estimate distinct ports and route months per country."""
    sketches = flows.reach_summaries(_load_traffic(spark, data_dir))
    return flows.estimate_reach(write_table(sketches, output, "reach_summaries"))


def orient_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add source and destination city columns to each airline service."""
    return services.orient_endpoints(_load_seats(spark, data_dir))


def pivot_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write service counts per airline route pivoted by year, and return them in long format."""
    pivoted = write_table(
        services.services_by_year(_load_seats(spark, data_dir)), output, "pivot_counts"
    )
    unpivoted = aggregates.unpivot_counts(
        pivoted, services.AIRLINE_ROUTE, "report_year", "route_count"
    )
    return unpivoted.withColumn("report_year", F.col("report_year").cast("int"))


def route_service_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airlines with more or fewer services than the year before, per directed route and year."""
    return services.route_service_trend(_load_seats(spark, data_dir))


def airline_service_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly distribution of each airline's services across world regions."""
    return services.service_distribution(_load_seats(spark, data_dir))


def distinct_seat_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the seat reports and count the occurrences of each row."""
    return aggregates.deduplicate_with_counts(_load_seats(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the seat reports in a single scan, using sketches."""
    return profiling.approx_profile(_load_seats(spark, data_dir))


def services_with_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join airline services to passenger counts on route and month."""
    return utilisation.services_with_traffic(
        _load_traffic(spark, data_dir), _load_seats(spark, data_dir)
    )


def country_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total passengers and seats per country and year."""
    return utilisation.country_year_totals(
        _load_traffic(spark, data_dir), _load_seats(spark, data_dir)
    )


def traffic_seats_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route months that appear in only one of the traffic and seat reports."""
    return utilisation.unmatched_route_months(
        _load_traffic(spark, data_dir), _load_seats(spark, data_dir)
    )


def route_month_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seat utilisation of every route, month and direction."""
    return utilisation.route_month_utilisation(
        _load_traffic(spark, data_dir), _load_seats(spark, data_dir)
    )


def monthly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the routes' seat utilisation per month, region and direction."""
    return utilisation.monthly_utilisation(route_month_utilisation(spark, data_dir))


def approx_utilisation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of route utilisation per region and direction."""
    return utilisation.utilisation_quantiles(route_month_utilisation(spark, data_dir))


def seat_utilisation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the yearly seat utilisation per world region and direction, ready for charting."""
    series = utilisation.seat_utilisation(
        _load_traffic(spark, data_dir), _load_seats(spark, data_dir)
    )
    return write_table(series, output, "seat_utilisation")


def air_traffic_report(
    spark: SparkSession,
    traffic_path: str,
    seats_path: str,
    output: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Build the seven air traffic output tables from CSV files, and return their row counts.

    Each table is committed separately and tagged with a fingerprint of the input files, so a
    rerun on the same files skips the tables that are already committed.
    """
    traffic = read_delimited(spark, traffic_path, ROUTE_TRAFFIC, multi_line).drop(
        "loaded_at"
    )
    seats = read_delimited(spark, seats_path, AIRLINE_SEATS, multi_line).drop(
        "loaded_at"
    )
    input_fingerprint = compute_fingerprint(spark, [traffic_path, seats_path])
    store = TableStore(spark, output)
    snapshot = store.snapshot()
    row_counts = []

    def write_if_stale(
        name: str, transform: Callable[..., DataFrame], *sources: DataFrame
    ) -> DataFrame:
        version = snapshot
        if snapshot.marks.get(name) != input_fingerprint:
            with store.commit() as version:
                version.replace(name, transform(*sources))
                version.marks[name] = input_fingerprint
        df = version.read(name)
        row_counts.append(
            df.agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        )
        return df

    # These two keep every input column, so the other five read them instead of parsing CSV again.
    traffic = write_if_stale("flow_direction", flows.flow_direction, traffic)
    seats = write_if_stale("orient_endpoints", services.orient_endpoints, seats)
    write_if_stale("direction_counts", flows.direction_counts, traffic)
    write_if_stale("period_average", flows.period_average, traffic)
    write_if_stale("top_outbound_countries", flows.top_outbound_countries, traffic)
    write_if_stale("pivot_counts", services.services_by_year, seats)
    write_if_stale("seat_utilisation", utilisation.seat_utilisation, traffic, seats)
    return reduce(DataFrame.union, row_counts)


def upsert_traffic(store: TableStore, updates: DataFrame) -> None:
    """Upsert rows into the `traffic` table, keeping the latest row for each route month.

    Rows with a null in any key column go to the `quarantine` table. The upsert is idempotent, and
    batches may arrive out of order.
    """
    updates = replace_nan_with_null(updates)
    has_key = all_not_null(ROUTE_MONTH_KEY)
    order_by = ["loaded_at", *flows.AVERAGE_COLUMNS]
    with store.commit() as version:
        valid, quarantined = updates.where(has_key), updates.where(~has_key)
        if version.has("traffic"):
            existing = version.read("traffic")
            upserts = aggregates.get_rows_to_upsert(
                existing, valid, ROUTE_MONTH_KEY, order_by
            )
            quarantined = quarantined.exceptAll(version.read("quarantine"))
        else:
            upserts = aggregates.last_per_key(valid, ROUTE_MONTH_KEY, order_by)
        version.upsert("traffic", upserts, ROUTE_MONTH_KEY)
        version.append("quarantine", quarantined)


def traffic_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cuts: Sequence[dt.date] = (dt.date(2020, 1, 1), dt.date(2021, 7, 1)),
) -> DataFrame:
    """Upsert traffic by route month, in batches split on `loaded_at` at the dates in `cuts`."""
    updates = load(spark, data_dir, ROUTE_TRAFFIC)
    store = TableStore(spark, output)
    loaded_at = F.col("loaded_at")
    for start, end in pairwise([None, *sorted(cuts), None]):
        batch = updates.where(loaded_at >= start) if start else updates
        upsert_traffic(store, batch.where(loaded_at < end) if end else batch)
    return store.read("traffic")
