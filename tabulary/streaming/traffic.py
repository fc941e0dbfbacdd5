"""Streaming jobs for traffic and seat reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulary.functions.numbers import total
from tabulary.operators import flows, utilisation
from tabulary.operators.joins import null_safe_join, broadcast_if_small
from tabulary.operators.projections import replace_nan_with_null
from tabulary.operators.utilisation import MONTH_KEY, SERIES_KEY
from tabulary.scratch import materialise
from tabulary.sources.store import Transaction, TableStore
from tabulary.streaming.sink import write_stream_to_store


def track_period_averages(
    traffic_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Write unrounded monthly averages per country to `period_averages` after each batch.

    The aggregation state is one row of sums per country and month. A new month changes the
    denominator for every country, so each batch replaces the whole table.
    """
    monthly_totals_df = (
        replace_nan_with_null(traffic_df)
        .groupBy("country", "report_month")
        .agg(*(total(measure).alias(measure) for measure in flows.AVERAGE_COLUMNS))
    )

    def write_batch(txn: Transaction, totals_df: DataFrame) -> None:
        averages_df = flows.average_per_period(
            flows.period_totals(materialise(totals_df))
        )
        averages_df = averages_df.withColumnRenamed("period_count", "month_count")
        txn.replace("period_averages", averages_df)

    return write_stream_to_store(
        monthly_totals_df, store, "period_averages", write_batch, "complete", interval
    )


def track_seat_utilisation(
    traffic_df: DataFrame,
    seats_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Update `monthly_utilisation` per region and direction from the traffic and seat streams.

    Matching rows can arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, each batch is aggregated and appended to the `demand` and `supply` tables, and the
    affected months are recomputed from those tables.
    """
    combined_df = traffic_df.select(F.struct("*").alias("traffic")).unionByName(
        seats_df.select(F.struct("*").alias("seats")), allowMissingColumns=True
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append("demand", utilisation.passenger_demand(batch_df.select("traffic.*")))
        txn.append("supply", utilisation.seat_supply(batch_df.select("seats.*")))
        month_columns = (
            F.coalesce(f"traffic.{name}", f"seats.{name}").alias(name)
            for name in MONTH_KEY
        )
        months_df = materialise(batch_df.select(*month_columns).dropna().distinct())
        year = F.col("report_year")
        min_year, max_year, month_count = months_df.agg(
            F.min(year), F.max(year), F.count("*")
        ).first()

        def read_affected_months(table_name: str) -> DataFrame:
            filtered_df = txn.read(table_name).where(year.between(min_year, max_year))
            return null_safe_join(
                filtered_df,
                broadcast_if_small(months_df, month_count),
                MONTH_KEY,
                "left_semi",
            )

        route_months_df = utilisation.compute_utilisation(
            read_affected_months("demand"), read_affected_months("supply")
        )
        updates_df = utilisation.monthly_utilisation(route_months_df)
        txn.upsert("monthly_utilisation", updates_df, [*MONTH_KEY, *SERIES_KEY])

    return write_stream_to_store(
        combined_df, store, "utilisation", write_batch, interval=interval
    )
