"""Tests for the quality classifier. The low- and high-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tabulary.llm import jobs, quality
from tabulary.llm.additive import BoostingSettings, fit_additive
from tabulary.llm.quality_features import extract_features
from tests.llm.corpus import read_column_by_id, make_documents_df, random_text, make_df
from tests.support import get_sample_folder, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_features_match_expected_values_and_are_batch_independent():
    text = "Go go go 42.\n$$\nGo go go 42."
    features = {
        name: values[2]
        for name, values in extract_features(
            pa.array(["Go", None, text, "42."])
        ).items()
    }
    assert features == {
        name: values[0] for name, values in extract_features(pa.array([text])).items()
    }
    expected = {
        "words": 9,
        "symbol_share": 2 / 28,
        "letterless_word_share": 3 / 9,
        "echoed_word_share": 2 / 9,
        "commonest_word_share": 4 / 9,
        "repeated_2gram_share": 3 / 8,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 2 / 3,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(4, 3_000))
    labels = ((features[1] > 0) != (features[3] > 0)).astype(int)

    def fit_and_evaluate(num_pairs):
        model = fit_additive(
            features[:, :2_000], labels[:2_000], BoostingSettings(pairs=num_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[:, 2_000:]) >= 0.5) == labels[2_000:]
        )

    (_, additive_accuracy), (model, pairwise_accuracy) = fit_and_evaluate(
        0
    ), fit_and_evaluate(1)
    assert additive_accuracy < 0.6 and pairwise_accuracy > 0.95
    assert [term for term in model.tables if len(term) == 2] == [(1, 3)]


def test_training_and_scoring_handle_edge_cases(spark):
    texts = [random_text(n, 40 + n) if n % 2 else "buy " * (40 + n) for n in range(80)]
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (999, 0),
    ]
    model = quality.train_quality_model(
        make_documents_df(spark, texts), make_df(spark, LABELS_SCHEMA, labels), 60
    )
    docs_df = make_documents_df(
        spark, [None, "", "buy " * 400_000, *[(None, random_text(0, 50))] * 2]
    )
    first, second, null_row, empty_row, long_row = collect_sorted_tuples(
        quality.score_quality(docs_df, model)
    )
    assert first == second and first[2] == 1 and long_row[2] == 0
    assert null_row[1:] == empty_row[1:] and 0 <= null_row[1] <= 1
    filtered_df = quality.filter_by_quality(docs_df.where("length(text) > 0"), model)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs_df.where("doc_id IS NULL")
    )
    assert quality.score_quality(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("known, score", [([], 0.5), ([(0, 0)], 0.25)])
def test_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs_df = make_documents_df(spark, ["a text"])
    model = quality.train_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, known))
    assert collect_sorted_tuples(quality.score_quality(docs_df, model)) == [
        (0, pytest.approx(score), score >= 0.5)
    ]


def test_held_out_recall_is_high_for_both_classes(spark):
    folder = get_sample_folder("sf0.01")
    true_labels = read_column_by_id(folder, "labels", "quality")
    rows = jobs.document_quality(spark, folder).where("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in rows
                    if true_labels.get(r.doc_id) == label
                ]
            )
            > 0.9
        )
