"""Streaming ingestion of weather forecast documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulary.operators.aggregates import get_rows_to_upsert
from tabulary.operators.forecasts import (
    FETCH_ORDER,
    FORECAST_KEY,
    parse_forecast_steps,
    get_latest_documents,
)
from tabulary.sources.store import Transaction, TableStore
from tabulary.streaming.sink import write_stream_to_store


def track_latest_forecasts(
    documents_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest document for each product and location into `latest_forecasts`.

    A late-arriving older document never overwrites a newer one. Each row includes `step_count` and
    `first_weather` as quick data quality indicators. The table is the query's only state, and each
    batch reads only its key and fetch time columns.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        latest_df = get_latest_documents(batch_df)
        if txn.has("latest_forecasts"):
            existing_df = txn.read("latest_forecasts")
            latest_df = get_rows_to_upsert(
                existing_df, batch_df, FORECAST_KEY, FETCH_ORDER
            )
        steps = F.col("steps")
        summary_columns = {
            "step_count": F.coalesce(F.array_size(steps), F.lit(0)),
            "first_weather": F.get(steps, 0)["weather"],
        }
        parsed_df = latest_df.withColumn(
            "steps", parse_forecast_steps("struct<weather:string>")
        )
        updates_df = parsed_df.withColumns(summary_columns).drop("steps")
        txn.upsert("latest_forecasts", updates_df, FORECAST_KEY)

    return write_stream_to_store(
        documents_df, store, "forecasts", write_batch, interval=interval
    )
