"""Tests that compare the model jobs with brute-force NumPy reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from tabulary.plans import models
from tabulary.sources.delimited import write_delimited
from tabulary.sources.layouts import ATM_RECORDS, DIET_TRIALS
from tabulary.sources.store import read_table
from tabulary.sources.tables import load
from tests.plain_models import (
    ReferenceSiteDataset,
    predict_least_squares,
    to_matrix,
    vote,
)
from tests.support import (
    assert_same_rows,
    read_input_rows,
    get_sample_folder,
    collect_dicts,
    write_input,
)

TOLERANCE = 1e-8


def build_test_site_rows(sites, **columns):
    return [
        {"row_id": row["row_id"], **dict(zip(columns, values))}
        for row, *values in zip(sites.test, *columns.values())
    ]


def count_rating_pairs(sites):
    return Counter(zip((row["rating"] for row in sites.test), sites.ratings()))


def test_revenue_predictions(spark, data_dir):
    sites = ReferenceSiteDataset(data_dir)
    expected = build_test_site_rows(sites, predicted_revenue=sites.revenues())
    assert_same_rows(models.predict_revenue(spark, data_dir), expected, TOLERANCE)


def test_rating_predictions(spark, data_dir):
    sites = ReferenceSiteDataset(data_dir)
    expected = build_test_site_rows(sites, predicted_rating=sites.ratings())
    assert_same_rows(models.predict_rating(spark, data_dir), expected)


def test_regression_metrics(spark, awkward_dir):
    sites = ReferenceSiteDataset(awkward_dir)
    actual = to_matrix(sites.test, ["revenue"])[:, 0]
    predicted = np.array(sites.revenues())
    expected = {
        "test_rows": len(actual),
        "mean_squared_error": np.mean((actual - predicted) ** 2),
        "pearson_r": np.corrcoef(actual, predicted)[0, 1],
    }
    assert_same_rows(
        models.regression_metrics(spark, awkward_dir), [expected], TOLERANCE
    )


def compute_fold_errors(rows, features, label, key):
    errors = []
    for fold in range(5):
        held_out_rows = [row for row in rows if row[key] % 5 == fold]
        train_rows = [row for row in rows if row[key] % 5 != fold]
        predicted = predict_least_squares(train_rows, held_out_rows, features, label)
        mse = np.mean((to_matrix(held_out_rows, [label])[:, 0] - predicted) ** 2)
        errors.append(
            {
                "fold": fold,
                "held_out_rows": len(held_out_rows),
                "mean_squared_error": mse,
            }
        )
    return errors


def test_revenue_cross_validation(spark, awkward_dir):
    sites = ReferenceSiteDataset(awkward_dir)
    expected = compute_fold_errors(
        sites.train, sites.revenue_features(), "revenue", "row_id"
    )
    assert_same_rows(
        models.revenue_cross_validation(spark, awkward_dir), expected, TOLERANCE
    )


def test_weight_cross_validation(spark, awkward_dir):
    participants = read_input_rows(awkward_dir, DIET_TRIALS)
    complete_rows = [
        row for row in participants if np.isfinite(to_matrix([row], row)).all()
    ]
    expected = compute_fold_errors(
        complete_rows, models.DIET_FEATURES, "weight_6_weeks", "person_id"
    )
    assert_same_rows(
        models.weight_cross_validation(spark, awkward_dir), expected, TOLERANCE
    )


def test_confusion_matrix(spark, awkward_dir):
    pair_counts = count_rating_pairs(ReferenceSiteDataset(awkward_dir))
    classes = {rating for pair in pair_counts for rating in pair}
    expected = [
        {"actual_rating": a, "predicted_rating": p, "row_count": pair_counts[a, p]}
        for a in classes
        for p in classes
    ]
    assert_same_rows(models.confusion_matrix(spark, awkward_dir), expected)


def test_classification_metrics(spark, awkward_dir):
    pair_counts = count_rating_pairs(ReferenceSiteDataset(awkward_dir))
    actual, predicted = (
        Counter(pair[i] for pair in pair_counts.elements()) for i in (0, 1)
    )
    expected = [
        {
            "rating": c,
            "actual_rows": actual[c],
            "predicted_rows": predicted[c],
            "correct_rows": pair_counts[c, c],
            "class_precision": pair_counts[c, c] / max(predicted[c], 1),
            "class_recall": pair_counts[c, c] / max(actual[c], 1),
            "accuracy": sum(pair_counts[rating, rating] for rating in actual)
            / pair_counts.total(),
        }
        for c in actual | predicted
    ]
    assert_same_rows(models.classification_metrics(spark, awkward_dir), expected)


def test_accuracy_for_every_k(spark, awkward_dir):
    sites = ReferenceSiteDataset(awkward_dir)
    exact_neighbours = sites.neighbours(sites.rating_features(), 40)
    correct_by_k = {
        k: sum(
            vote(neighbours[:k]) == row["rating"]
            for neighbours, row in zip(exact_neighbours, sites.test)
        )
        for k in range(1, 41)
    }
    expected = [
        {
            "k": k,
            "test_rows": len(exact_neighbours),
            "correct_rows": num_correct,
            "accuracy": num_correct / len(exact_neighbours),
            "is_best": k == max(correct_by_k, key=correct_by_k.get),
        }
        for k, num_correct in correct_by_k.items()
    ]
    assert_same_rows(models.knn_k_sweep(spark, awkward_dir), expected)


@pytest.fixture(scope="module")
def many_sites():
    """Provide a dataset large enough for several cells, with each test site's exact neighbours."""
    folder = get_sample_folder("sf0.1")
    sites = ReferenceSiteDataset(folder)
    return folder, sites, sites.neighbours(models.NUMERIC_FEATURES, 20)


def test_exact_neighbours(spark, many_sites):
    folder, sites, exact_neighbours = many_sites
    expected = [
        {
            "row_id": row["row_id"],
            "rank_no": rank_no,
            "neighbour_id": neighbour["row_id"],
            "distance": int(distance),
            "neighbour_rating": neighbour["rating"],
        }
        for row, neighbours in zip(sites.test, exact_neighbours)
        for rank_no, (distance, neighbour) in enumerate(neighbours, 1)
    ]
    assert_same_rows(models.knn_neighbours(spark, folder), expected)


def test_exact_knn_classification(spark, many_sites):
    folder, sites, exact_neighbours = many_sites
    expected = build_test_site_rows(sites, predicted_rating=map(vote, exact_neighbours))
    assert_same_rows(models.knn_classify(spark, folder), expected)


def test_approximate_knn_has_high_recall(spark, many_sites):
    folder, sites, exact_neighbours = many_sites
    train_by_id = {row["row_id"]: row for row in sites.train}
    predictions = {
        row["row_id"]: row
        for row in collect_dicts(models.approx_knn_classify(spark, folder))
    }
    assert len(predictions) == len(sites.test)
    hits = 0
    for site, exact in zip(sites.test, exact_neighbours):
        prediction = predictions[site["row_id"]]
        approximate = [
            (
                sum(
                    abs(site[name] - train_by_id[key][name])
                    for name in models.NUMERIC_FEATURES
                ),
                key,
            )
            for key in prediction["neighbour_ids"]
        ]
        assert approximate == sorted(set(approximate)) and len(approximate) == 20
        assert prediction["max_distance"] == approximate[-1][0]
        assert prediction["predicted_rating"] == vote(
            [(0, train_by_id[key]) for _, key in approximate]
        )
        hits += sum(distance <= exact[-1][0] for distance, _ in approximate)
    assert hits >= 0.97 * 20 * len(predictions)


def test_weight_predictions_with_constant_features(spark, data_dir):
    participants = [
        row
        for row in read_input_rows(data_dir, DIET_TRIALS)
        if all(row[name] is not None for name in models.DIET_FEATURES)
    ]
    label = "weight_6_weeks"
    labelled = [
        row
        for row in participants
        if row[label] is not None and not math.isnan(row[label])
    ]
    predicted = predict_least_squares(
        labelled, participants, models.DIET_FEATURES, label
    )
    expected = [
        {
            "person_id": row["person_id"],
            "in_training": row in labelled,
            "predicted_weight": weight,
        }
        for row, weight in zip(participants, predicted)
    ]
    assert_same_rows(models.predict_weight(spark, data_dir), expected, TOLERANCE)


def test_drop_near_constant_preserves_key_and_labels(spark, awkward_dir, tmp_path):
    report = collect_dicts(models.drop_near_constant(spark, awkward_dir, str(tmp_path)))
    assert {row["feature"] for row in report if row["dropped"]} == {
        "service_tier",
        "appearance",
    }
    expected_columns = [
        name
        for name in ATM_RECORDS.columns
        if name not in ("service_tier", "appearance")
    ]
    sites = ReferenceSiteDataset(awkward_dir)
    for name, rows in (("train", sites.train), ("test", sites.test)):
        df = read_table(spark, tmp_path, name)
        assert (df.columns, df.count()) == (expected_columns, len(rows))


@pytest.mark.parametrize("job", [models.predict_revenue, models.predict_rating])
def test_predicting_without_training_rows_fails(spark, tmp_path, job):
    write_input(tmp_path, ATM_RECORDS, [{"row_id": 1, "source_file": "test"}])
    with pytest.raises(ValueError, match="no training rows"):
        job(spark, str(tmp_path))


def test_prediction_run_on_files_overwrites_outputs(spark, awkward_dir, tmp_path):
    train, test = models.split_sites(load(spark, awkward_dir, ATM_RECORDS))
    paths = {
        name: str(tmp_path / name)
        for name in ("train", "test", "early", "narrow", "out")
    }
    write_delimited(train, paths["train"], "\t")
    write_delimited(test, paths["test"], "\t")
    write_delimited(test.where("row_id < 100"), paths["early"], "\t")
    write_delimited(test.drop("source_file"), paths["narrow"], "\t")

    with pytest.raises(ValueError, match="different columns"):
        models.atm_prediction_run(spark, paths["train"], paths["narrow"], paths["out"])
    models.atm_prediction_run(spark, paths["train"], paths["early"], paths["out"])
    result_df = models.atm_prediction_run(
        spark, paths["train"], paths["test"], paths["out"]
    )
    sites = ReferenceSiteDataset(awkward_dir)
    expected = build_test_site_rows(
        sites, predicted_revenue=sites.revenues(), predicted_rating=sites.ratings()
    )
    assert_same_rows(result_df, expected, TOLERANCE)
