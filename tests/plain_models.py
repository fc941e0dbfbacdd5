"""Brute-force NumPy reference implementations of the models, used to verify jobs."""

import math
from collections import Counter

import numpy as np

from tabulary.sources.layouts import ATM_RECORDS
from tests.support import read_input_rows

FEATURES = list(ATM_RECORDS.columns)[2:-2]


class ReferenceSiteDataset:
    """Label-encoded training and test sites from a data folder, ordered by row ID.

    Strings in `null_markers` are treated as missing values.
    """

    def __init__(self, folder, null_markers=()):
        rows = sorted(
            read_input_rows(folder, ATM_RECORDS), key=lambda row: row["row_id"]
        )
        rows = [
            {name: None if v in null_markers else v for name, v in row.items()}
            for row in rows
        ]
        self.train = [row for row in rows if row["source_file"] == "train"]
        self.test = [row for row in rows if row["source_file"] == "test"]
        for name in [*FEATURES, "rating", "revenue"]:
            categories = sorted(
                {row[name] for row in self.train if isinstance(row[name], str)}
            )
            for row in rows:
                value = row[name]
                if isinstance(value, str):
                    row[name] = (
                        categories.index(value)
                        if value in categories
                        else len(categories)
                    )
                elif value is None or math.isnan(value):
                    row[name] = 0

    def varying(self, features):
        def get_mode_count(name):
            return max(Counter(row[name] for row in self.train).values())

        return [
            name
            for name in features
            if 10 * get_mode_count(name) <= 9 * len(self.train)
        ]

    def revenue_features(self):
        return self.varying(
            [f for f in FEATURES if f not in ("average_wait_time", "day_type")]
        )

    def revenues(self):
        return predict_least_squares(
            self.train, self.test, self.revenue_features(), "revenue"
        )

    def rating_features(self):
        ratings = to_matrix(self.train, ["rating"])[:, 0]

        def compute_chi_squared(name):
            values = to_matrix(self.train, [name])[:, 0]
            if values.min() < 0 or values.sum() == 0:
                return -1
            class_masks = [ratings == rating for rating in set(ratings)]
            sums = [
                (values[mask].sum(), values.sum() * mask.mean()) for mask in class_masks
            ]
            return sum(
                (observed - expected) ** 2 / expected for observed, expected in sums
            )

        return sorted(
            self.varying(FEATURES),
            key=lambda f: (compute_chi_squared(f), FEATURES.index(f)),
        )[-8:]

    def neighbours(self, features, k):
        """Return the k nearest (Manhattan distance, training row) pairs for each test site."""
        train_matrix = to_matrix(self.train, features)
        results = []
        for query in to_matrix(self.test, features):
            distances = np.abs(train_matrix - query).sum(axis=1)
            nearest_indices = np.argsort(distances, kind="stable")[:k]
            results.append(
                [(distances[index], self.train[index]) for index in nearest_indices]
            )
        return results

    def ratings(self):
        return [
            vote(neighbours)
            for neighbours in self.neighbours(self.rating_features(), 20)
        ]


def to_matrix(rows, columns):
    return np.array([[row[name] for name in columns] for row in rows], dtype=float)


def vote(neighbours):
    votes = Counter(row["rating"] for _, row in neighbours)
    return min(votes, key=lambda rating: (-votes[rating], rating))


def predict_least_squares(train, test, features, label):
    x = to_matrix(train, features)
    y = to_matrix(train, [label])[:, 0]
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-12)[0]
    return (
        (to_matrix(test, features) - x.mean(axis=0)) @ coefficients + y.mean()
    ).tolist()
