"""Score a stream of ATM sites with a saved model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabulary.operators.ml.models import LinearPredictor
from tabulary.plans.models import KEY, REVENUE_FEATURES
from tabulary.sources.store import Transaction, TableStore
from tabulary.streaming.sink import write_stream_to_store

MODEL_NAME = "revenue_model"


def score_revenue(
    sites_df: DataFrame,
    train_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each site's predicted revenue to `predictions`.

    The model is fitted on `train_df` and saved only if the store has none, so a resumed query
    scores with the same category encodings and coefficients as before.
    """
    if MODEL_NAME not in store.snapshot().marks:
        with store.commit() as txn:
            LinearPredictor.fit(train_df, REVENUE_FEATURES, "revenue").save(
                txn, MODEL_NAME
            )
    predictor = LinearPredictor.load(store.snapshot(), MODEL_NAME)

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        predictions_df = predictor.predict(batch_df, "predicted_revenue")
        txn.append("predictions", predictions_df.select(KEY, "predicted_revenue"))

    return write_stream_to_store(
        sites_df, store, "scoring", write_batch, interval=interval
    )
