"""Test sharded n-gram scoring against a pure Python reference on synthetic texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tabulary.llm import jobs
from tabulary.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tests.llm.corpus import read_column_by_id, make_documents_df, random_text
from tests.support import assert_same_rows, get_sample_folder, collect_sorted_tuples


def compute_reference_scores(rows, target_texts, settings):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    word_counts = Counter(word for text in target_texts for word in tokenize(text))
    vocab = {word for word, count in word_counts.items() if count >= settings.min_count}

    def extract_ngrams(text):
        """Return each token's (context, token) n-grams, from the empty context to the longest."""
        tokens = (
            ["<s>"] * 2
            + [w if w in vocab else "<unk>" for w in tokenize(text)]
            + ["</s>"]
        )
        return [
            [(tuple(tokens[i - n : i]), tokens[i]) for n in range(settings.order)]
            for i in range(2, len(tokens))
        ]

    def fit_model(texts):
        ngram_counts = Counter(
            ngram
            for text in texts
            for ngrams in extract_ngrams(text)
            for ngram in ngrams
        )
        context_counts = Counter(context for context, _ in ngram_counts.elements())
        scale = (
            sum(len(extract_ngrams(text)) for text in target_texts) / context_counts[()]
        )

        def token_loss(ngrams):
            prob = (scale * ngram_counts[ngrams[0]] + 1) / (
                scale * context_counts[()] + len(vocab) + 2
            )
            for ngram in ngrams[1:]:
                prob = scale * ngram_counts[ngram] + settings.smoothing * prob
                prob /= scale * context_counts[ngram[0]] + settings.smoothing
            return -math.log2(prob)

        return lambda text: float(
            np.mean([token_loss(ngrams) for ngrams in extract_ngrams(text)])
        )

    loss_fns = fit_model(target_texts), fit_model([text for _, text in rows])
    for doc_id, text in rows:
        target_loss, background_loss = (loss_fn(text) for loss_fn in loss_fns)
        row = {"doc_id": doc_id, "n_tokens": len(tokenize(text)) + 1}
        yield row | {
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_across_many_chunks(spark, order):
    settings = NgramSettings(order=order, smoothing=5.0, chunk_tokens=2_000)
    target_texts = [random_text(n, 300, "ab") for n in range(15)] + [
        None,
        "",
        "Éé, éé_42!",
    ]
    rows = [(n, random_text(n + 10, n, "ab" if n % 2 else "abc")) for n in range(60)]
    rows += [
        (60, None),
        (None, "ÉÉ"),
        (61, "aa ab " * 10_000),
        (62, "ab aa"),
        (62, "ab aa"),
    ]
    scores_df = cross_entropy_difference(
        make_documents_df(spark, rows), make_documents_df(spark, target_texts), settings
    )
    assert_same_rows(
        scores_df, list(compute_reference_scores(rows, target_texts, settings))
    )


def test_large_target_vocabulary_includes_words_seen_twice(spark):
    n_docs, doc_length = 2_200, 1_000
    texts = [
        " ".join(map(str, range(n * doc_length, (n + 1) * doc_length)))
        for n in range(n_docs)
    ]
    target_df = make_documents_df(spark, texts * 2 + ["once"])
    scores_df = cross_entropy_difference(
        make_documents_df(spark, ["7", "once", "never"]), target_df
    )
    eos_count = 2 * n_docs + 1
    smoothing = NgramSettings().smoothing
    smoothed_total = (2 * n_docs * doc_length + 1 + eos_count) + (
        n_docs * doc_length + 2
    )

    def expected_loss(unigram_count, bigram_count):
        word_prob = (
            bigram_count + smoothing * (unigram_count + 1) / smoothed_total
        ) / (eos_count + smoothing)
        eos_prob = (bigram_count + smoothing * (eos_count + 1) / smoothed_total) / (
            unigram_count + smoothing
        )
        return -math.log2(word_prob * eos_prob) / 2

    losses = [row.target_loss for row in sorted(scores_df.collect())]
    assert losses == pytest.approx(
        [expected_loss(2, 0), expected_loss(1, 1), expected_loss(1, 1)], rel=1e-12
    )


def test_handles_empty_corpora_and_long_text(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [random_text(0, 250_000)])
    assert cross_entropy_difference(empty_df, docs_df).collect() == []
    assert collect_sorted_tuples(cross_entropy_difference(docs_df, empty_df)) == [
        (0, 250_001, 1.0, 1.0, 0.0)
    ]


def test_held_out_high_quality_documents_score_closer_to_target(spark):
    data_dir = get_sample_folder("sf0.01")
    labels = read_column_by_id(data_dir, "labels", "quality")
    rows = jobs.target_likeness(spark, data_dir).where(jobs.is_held_out()).collect()
    bad_scores, good_scores = (
        np.array([r.score for r in rows if labels.get(r.doc_id) == n]) for n in (0, 1)
    )
    assert np.mean(good_scores[:, None] < bad_scores) > 0.7
