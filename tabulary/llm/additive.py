"""A generalised additive classifier with pairwise interactions, fitted by cyclic boosting.

See Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions"
(2013). Each shallow tree splits on a single feature or feature pair, so a term's trees can be
summed into a lookup table indexed by bin.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for cyclic boosting.

    Attributes:
        bins: Quantile bins per feature. As many equal-width edges are added to resolve the tails.
        cycles: Number of boosting rounds per term.
        pairs: Number of top-ranked pairwise interactions to include.
        learning_rate: Shrinkage factor applied to each tree.
        ridge: L2 penalty on leaf values.
    """

    bins: int = 24
    cycles: int = 50
    pairs: int = 8
    learning_rate: float = 0.05
    ridge: float = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are an intercept plus one table lookup per term.

    Attributes:
        cuts: Ascending, left-inclusive bin edges for each feature.
        intercept: Baseline log-odds.
        tables: Per-bin log-odds contributions, keyed by term (one or two feature indices).
    """

    cuts: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin indices for a matrix of shape (n_features, n_samples)."""
        return [
            np.searchsorted(edges, row, side="right")
            for edges, row in zip(self.cuts, features)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities for a matrix of shape (n_features, n_samples)."""
        bin_indices = self.bins(features)
        logits = np.full(features.shape[1], self.intercept)
        for term, table in self.tables.items():
            logits += table[tuple(bin_indices[feature] for feature in term)]
        return _sigmoid(logits)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> AdditiveModel:
    """Fit main effects, rank feature pairs by gain on the residuals, then fit the top pairs.

    If either class is absent, return an intercept-only model that predicts the smoothed positive
    rate (0.5 for empty input).
    """
    num_positives = labels.sum()
    intercept = float(
        np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    )
    if num_positives in (0, len(labels)):
        return AdditiveModel([], intercept, {})
    model = AdditiveModel(
        [_compute_bin_edges(row, settings.bins) for row in features], intercept, {}
    )
    bin_indices = model.bins(features)
    logits = np.full(len(labels), intercept)

    def build_grid(term: Term) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(len(model.cuts[feature]) + 1 for feature in term)
        return (
            np.ravel_multi_index([bin_indices[feature] for feature in term], shape),
            shape,
        )

    def build_histograms(
        flat_indices: np.ndarray, shape: tuple[int, ...]
    ) -> np.ndarray:
        probs = _sigmoid(logits)
        grad_hess = labels - probs, probs * (1 - probs)
        return np.stack(
            [
                np.bincount(flat_indices, w, np.prod(shape)).reshape(shape)
                for w in grad_hess
            ]
        )

    def boost_terms(terms: list[Term], fit_tree) -> None:
        grids = {term: build_grid(term) for term in terms}
        for _ in range(settings.cycles):
            for term, (flat_indices, shape) in grids.items():
                step = settings.learning_rate * fit_tree(
                    build_histograms(flat_indices, shape)
                )
                model.tables[term] = model.tables.get(term, 0) + step
                np.add(logits, step.ravel()[flat_indices], out=logits)

    nonconstant = [feature for feature, edges in enumerate(model.cuts) if len(edges)]
    boost_terms(
        [(feature,) for feature in nonconstant],
        lambda hist: _fit_single_feature_tree(hist, settings.ridge, 2),
    )
    ranked_pairs = sorted(
        combinations(nonconstant, 2),
        key=lambda pair: -_fit_pair_tree(
            build_histograms(*build_grid(pair)), settings.ridge
        )[0],
    )
    boost_terms(
        ranked_pairs[: settings.pairs],
        lambda hist: _fit_pair_tree(hist, settings.ridge)[1],
    )
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute quantile and equal-width bin edges, snapped to midpoints between observed values."""
    levels = np.arange(num_bins) / num_bins
    unique_values = np.unique(values)
    candidates = np.concatenate(
        [np.quantile(values, levels), unique_values[0] + levels * np.ptp(unique_values)]
    )
    upper_indices = np.unique(np.searchsorted(unique_values, candidates, side="right"))
    upper_indices = upper_indices[upper_indices < len(unique_values)]
    return (unique_values[upper_indices - 1] + unique_values[upper_indices]) / 2


def _leaf_value(hist: np.ndarray, ridge: float) -> np.ndarray:
    """Compute the Newton step shared by a leaf's bins; `hist` stacks gradient and Hessian sums."""
    return np.full(hist.shape[1:], hist[0].sum() / (hist[1].sum() + ridge))


def _split_gains(hist: np.ndarray, ridge: float) -> np.ndarray:
    """Compute the combined score of both leaves for each candidate split along the last axis."""
    cumulative = np.cumsum(hist, axis=-1)
    left = cumulative[..., :-1]
    right = cumulative[..., -1:] - cumulative[..., :-1]
    return left[0] ** 2 / (left[1] + ridge) + right[0] ** 2 / (right[1] + ridge)


def _fit_single_feature_tree(hist: np.ndarray, ridge: float, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if depth == 0 or hist.shape[1] == 1:
        return _leaf_value(hist, ridge)
    split = _split_gains(hist, ridge).argmax() + 1
    return np.concatenate(
        [
            _fit_single_feature_tree(child, ridge, depth - 1)
            for child in np.hsplit(hist, [split])
        ]
    )


def _fit_pair_tree(hist: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """Return the gain and per-bin values of the best tree that splits on each feature in turn."""
    gain, values = _fit_rows_first_tree(hist, ridge)
    transposed_gain, transposed_values = _fit_rows_first_tree(
        hist.transpose(0, 2, 1), ridge
    )
    return (
        (gain, values)
        if gain >= transposed_gain
        else (transposed_gain, transposed_values.T)
    )


def _fit_rows_first_tree(hist: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    cumulative = np.cumsum(hist, axis=1)
    children = cumulative[:, :-1], cumulative[:, -1:] - cumulative[:, :-1]
    gains = sum(_split_gains(child, ridge).max(axis=-1) for child in children)
    split = gains.argmax()
    left, right = (
        _fit_single_feature_tree(child[:, split], ridge, 1) for child in children
    )
    return gains[split], np.where(
        np.arange(hist.shape[1])[:, None] <= split, left, right
    )
