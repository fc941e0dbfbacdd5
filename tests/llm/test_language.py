"""Tests for language identification. The two toy languages are synthetic."""

from itertools import product

import numpy as np
import pytest

from tabulary.llm import jobs, language
from tabulary.llm.crf import ChainMarginals
from tests.llm.corpus import read_column_by_id, make_documents_df, random_text, make_df
from tests.support import get_sample_folder, collect_sorted_tuples

ALPHABETS = {"aa": "aeklmnt", "zz": "aoöursz"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 80, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(30)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, random_text(0, 9), None),
        rows[0],
    ]
    return language.train_language_model(
        make_df(spark, LABELLED_SCHEMA, rows + edge_cases), 20
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for labels in map(np.array, product(range(3), repeat=6)):
        label_pairs = labels[[0, 1, 2, 4]], labels[[1, 2, 3, 5]]
        weight = np.exp(
            emissions[labels, range(6)].sum() + transitions[label_pairs].sum()
        )
        marginals[labels, range(6)] += weight
        np.add.at(transition_counts, label_pairs, weight)
    chains = ChainMarginals(emissions, np.isin(range(6), [0, 4]), transitions)
    assert np.allclose(chains.marginals(), marginals / marginals[:, 0].sum())
    assert np.allclose(
        chains.expected_transitions(), transition_counts / marginals[:, 0].sum()
    )


def test_evidence_propagates_through_long_sequence():
    emissions = np.zeros((2, 1_000))
    emissions[0, 0] = 50
    chains = ChainMarginals(
        emissions, np.arange(1_000) == 0, np.log([[0.999, 0.001], [0.001, 0.999]])
    )
    assert np.allclose(chains.marginals()[0], 0.5 + 0.5 * 0.998 ** np.arange(1_000))


def test_detects_language_switch_at_correct_word(spark, model):
    segments = [
        random_text(100, 30, ALPHABETS["aa"]),
        random_text(101, 10, "öursz"),
        random_text(102, 20, "eklmnt"),
    ]
    text = ". ".join(segments).upper()
    prediction = language.identify_languages(
        make_documents_df(spark, [text]), model
    ).first()
    assert [
        (text[start:end].lower(), lang) for start, end, lang in prediction.spans
    ] == list(zip(segments, ["aa", "zz", "aa"]))
    assert prediction[1:4] == ("aa", pytest.approx(5 / 6, abs=0.02), 60)
    assert (np.diag(model.transitions) > model.transitions[[0, 1], [1, 0]]).all()


def test_labels_and_filters_edge_case_rows(spark, model):
    long_text = random_text(5, 300_000, ALPHABETS["zz"])
    texts = [
        None,
        "",
        "12 !? \u0301",
        (3, long_text),
        (4, "kelt"),
        (4, "kelt"),
        (None, "rös"),
    ]
    docs_df = make_documents_df(spark, texts)
    predictions = collect_sorted_tuples(
        language.identify_languages(docs_df, model).drop("spans")
    )
    assert [row[1] for row in predictions] == [
        "zz",
        "und",
        "und",
        "und",
        "zz",
        "aa",
        "aa",
    ]
    assert [row[2:] for row in predictions[1:4]] == [(0.0, 0)] * 3 and predictions[4][
        3
    ] == 300_000
    filtered_df = language.filter_by_language(docs_df, model, languages=("aa",))
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs_df.where("doc_id = 4")
    )
    assert (
        language.identify_languages(make_documents_df(spark, []), model).collect() == []
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_model = language.train_language_model(make_df(spark, LABELLED_SCHEMA, []))
    docs_df = make_documents_df(spark, ["some words", "123"])
    predictions_df = language.identify_languages(docs_df, empty_model)
    assert collect_sorted_tuples(predictions_df) == [
        (0, "und", 0.0, 2, []),
        (1, "und", 0.0, 0, []),
    ]
    assert collect_sorted_tuples(
        language.filter_by_language(docs_df, empty_model).select("doc_id")
    ) == [(0,)]


def test_language_accuracy_on_held_out_documents(spark):
    data_dir = get_sample_folder("sf0.01")
    labels = read_column_by_id(data_dir, "documents", "lang")
    rows = jobs.document_languages(spark, data_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
