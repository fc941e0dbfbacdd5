"""Tests for benchmark decontamination, using synthetic items, documents and edits."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabulary.llm import cgk, jobs
from tabulary.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    read_column_by_id,
    make_documents_df,
    random_text,
    make_df,
    random_words,
)
from tests.support import collect_sorted_tuples

SEQUENCES = st.lists(st.integers(1, 3), max_size=9)


def make_benchmark_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def min_substring_edit_distance(item, text):
    """Return the minimum edit distance to any substring of `text`, using dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(item, n_edits, rng):
    item = list(item)
    for _ in range(n_edits):
        position = rng.randrange(len(item))
        item[position : position + 1] = rng.choice([[], ["xx"], ["xx", item[position]]])
    return item


@given(SEQUENCES, SEQUENCES)
def test_match_verification_returns_exact_edit_distance(item, text):
    expected = min_substring_edit_distance(item, text)
    assert (
        cgk.find_best_match_end(np.array(item), np.array(text), expected)[0] == expected
    )
    assert (
        not item
        or cgk.find_best_match_end(np.array(item), np.array(text), expected - 1) is None
    )


def test_cgk_embedding_matches_reference_random_walk():
    rng = np.random.default_rng(0)
    windows, multipliers = (
        rng.integers(1, 1 << 64, size, np.uint64) for size in ((5, 6), (18, 2))
    )
    embeddings = cgk.embed(windows, multipliers)
    for window_index, window in enumerate(windows.tolist()):
        position = 0
        for step, multiplier in enumerate(multipliers[:, 1].tolist()):
            word = [*window, 0][position]
            assert embeddings[step, 1, window_index] == word
            position += word * multiplier >> 63 & 1


def test_fuzzy_match_precision_and_recall_against_brute_force(spark):
    rng = random.Random(0)
    vocab = random_words(0, 150)
    items = [
        rng.choices(vocab, k=length) for length in (5, 8, 14, 16, 25, 30, 41, 60, 120)
    ]
    texts = []
    for item in items * 25:
        edited_item = apply_random_edits(
            item, len(item) * rng.choice([5, 10, 15, 15, 25]) // 100, rng
        )
        texts.append(
            rng.choices(vocab, k=rng.choice([0, 9]))
            + edited_item
            + rng.choices(vocab, k=3)
        )
    expected = {
        (doc_id, doc_id % len(items), edits)
        for doc_id, (item, text) in enumerate(zip(items * 25, texts))
        if 100 * (edits := min_substring_edit_distance(item, text)) <= 15 * len(item)
    }
    docs_df = make_documents_df(spark, map(" ".join, texts))
    matches = find_contamination(
        docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    matches = set(collect_sorted_tuples(matches.select("doc_id", "item_id", "edits")))
    assert matches <= expected and len(matches) >= 0.97 * len(expected) > 150
    assert all(edits for _, _, edits in expected - matches)


def test_handles_edge_case_rows_and_multi_block_benchmark(spark):
    item_a = random_text(1, 20)
    item_b = random_text(2, 30)
    reformatted_item = item_a.upper().replace(" ", ",\n")
    long_text = f"{random_text(3, 250_000)} {item_b}"
    halves = item_a[: len(item_a) // 2], item_a[len(item_a) // 2 :]
    texts = [None, "", *halves, f"é😀 {reformatted_item}! {item_a}", long_text]
    texts += [(None, item_a), (7, item_a), (7, item_a)]
    items = [(1, item_a), (1, item_a), (None, item_b), (3, None), (4, ""), (5, "é😀")]
    docs_df = make_documents_df(spark, texts)
    items = make_benchmark_df(spark, items)
    assert collect_sorted_tuples(
        find_contamination(docs_df, items, block_chars=1_500)
    ) == [
        (None, 1, 0, 1.0, 0, len(item_a)),
        (4, 1, 0, 1.0, 3, 3 + len(reformatted_item)),
        (5, None, 0, 1.0, len(long_text) - len(item_b), len(long_text)),
        *[(7, 1, 0, 1.0, 0, len(item_a))] * 2,
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, items)
    ) == collect_sorted_tuples(docs_df.where("doc_id < 4"))
    assert find_contamination(make_documents_df(spark, []), items).collect() == []
    assert find_contamination(make_documents_df(spark, [None]), items).collect() == []
    assert (
        find_contamination(
            make_documents_df(spark, [item_a]), make_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_matches_long_items_with_few_words_and_warns_on_short_items(spark):
    question = "小明有十二个苹果，他给了小红三个，又买了五个，现在他一共有多少个苹果"
    word = "Donaudampfschifffahrtsgesellschaft"
    phrase = "Define photosynthetic phosphorylation"
    benchmark_df = make_benchmark_df(
        spark, enumerate([question, word, phrase, "so it is", "苹果"])
    )
    texts = [
        f"请问{question}呢",
        question.replace("红", "兰"),
        f"Die {word}.",
        phrase.upper(),
    ]
    docs_df = make_documents_df(
        spark, [*texts, "so it is 苹果", "Define photosynthetic rates"]
    )
    with pytest.warns(UserWarning, match="Skipped 2 benchmark"):
        assert collect_sorted_tuples(
            find_contamination(docs_df, benchmark_df).drop("similarity")
        ) == [
            (0, 0, 0, 2, 2 + len(question)),
            (1, 0, 1, 0, len(question)),
            (2, 1, 0, 4, 4 + len(word)),
            (3, 2, 0, 0, len(phrase)),
        ]


def test_finds_all_exact_matches_in_sample_data(spark, sample_dir):
    texts, items = (
        read_column_by_id(sample_dir, name, "text")
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    matches_df = jobs.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "item_id"
    )
    assert exact_matches and exact_matches <= set(collect_sorted_tuples(matches_df))
