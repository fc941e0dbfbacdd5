"""Linear and k-NN predictors. Encoding, feature selection and fitting use only training data."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from tabulary.operators.ml.encoding import OrdinalEncoder
from tabulary.operators.ml.neighbours import accuracy_by_k, knn_classify
from tabulary.operators.ml.regression import LinearModel, fit_linear
from tabulary.operators.ml.selection import (
    select_k_best_features,
    select_varying_features,
)
from tabulary.operators.projections import select_fields
from tabulary.scratch import stage
from tabulary.sources.store import Transaction, Snapshot


def _prepare_training_data(
    train: DataFrame, features: Sequence[str], label: str, *passthrough_cols: str
) -> tuple[OrdinalEncoder, DataFrame, list[str]]:
    """Return the fitted encoder, the encoded data and the features that aren't near-constant.

    Fitting makes several passes, so the data is staged to avoid re-reading and re-encoding it.
    """
    if train.isEmpty():
        raise ValueError("There are no training rows")
    encoder = OrdinalEncoder.fit(train, features)
    encoded = encoder.transform(train, [*features, label])
    encoded = stage(
        select_fields(encoded, [*passthrough_cols, *features, label]), "training"
    )
    return encoder, encoded, select_varying_features(encoded, features)


@dataclass(frozen=True)
class LinearPredictor:
    """Least-squares regression on encoded features, excluding near-constant ones."""

    encoder: OrdinalEncoder
    model: LinearModel

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], label: str
    ) -> "LinearPredictor":
        """Fit to raw training data, treating missing features and labels as 0."""
        encoder, encoded, varying_features = _prepare_training_data(
            train, features, label
        )
        return cls(encoder, fit_linear(encoded, varying_features, label))

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Replace the model's raw features with encoded values and add a prediction column."""
        encoded = self.encoder.transform(df, list(self.model.slopes))
        return encoded.withColumn(name, self.model.prediction())

    def save(self, transaction: Transaction, name: str) -> None:
        """Write the encoder, features and coefficients to a store transaction."""
        encoder = self.encoder
        transaction.marks[name] = {
            "inline": encoder.inline,
            "joined": encoder.joined,
            "model": asdict(self.model),
        }
        if encoder.joined:
            transaction.replace(f"{name}_codes", encoder.codes)

    @classmethod
    def load(cls, snapshot: Snapshot, name: str) -> "LinearPredictor":
        """Load a predictor written by `save` from a store snapshot."""
        metadata = snapshot.marks[name]
        codes = snapshot.read(f"{name}_codes") if metadata["joined"] else None
        encoder = OrdinalEncoder(metadata["inline"], metadata["joined"], codes)
        return cls(encoder, LinearModel(**metadata["model"]))


@dataclass(frozen=True)
class NeighbourPredictor:
    """A k-NN classifier on the encoded features with the highest chi-squared scores."""

    encoder: OrdinalEncoder
    train: DataFrame
    features: list[str]
    key: str
    label: str

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        key: str,
        label: str,
        max_features: int = 8,
    ) -> "NeighbourPredictor":
        """Fit to raw training data, treating missing features and labels as 0."""
        encoder, encoded, varying_features = _prepare_training_data(
            train, features, label, key
        )
        selected_features = select_k_best_features(
            encoded, varying_features, label, max_features
        )
        return cls(encoder, encoded, selected_features, key, label)

    def predict(
        self, df: DataFrame, k: int = 20, name: str = "prediction"
    ) -> DataFrame:
        """Return the key and predicted label for each raw input row."""
        encoded = self.encoder.transform(df, self.features)
        predictions = knn_classify(
            self.train, encoded, self.features, self.key, self.label, k
        )
        return predictions.withColumnRenamed("prediction", name)

    def accuracy_by_k(self, test: DataFrame, max_k: int) -> DataFrame:
        """Compute accuracy on raw labelled test data for every k up to `max_k`."""
        encoded = self.encoder.transform(test, [*self.features, self.label])
        return accuracy_by_k(
            self.train, encoded, self.features, self.key, self.label, max_k
        )
