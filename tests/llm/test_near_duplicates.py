"""Tests for SetSketch and near-duplicate detection against exact Jaccard on synthetic texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from tabulary.llm import arrays, jobs, jobs_sql, setsketch
from tabulary.llm.arrays import Ragged
from tabulary.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    brute_force_components,
    random_words,
)
from tests.support import assert_same_rows, query_duckdb, collect_sorted_tuples


def sketches(*sets, size=200):
    hashes = arrays.mix64(np.concatenate(sets).astype(np.uint64))
    return setsketch.build_sketches(
        Ragged(hashes, arrays.offsets([len(s) for s in sets])), size
    )


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def test_sketches_are_mergeable_and_batch_independent():
    first, second, union, singleton = sketches(
        range(700), range(400, 300_000), range(300_000), [5]
    )
    assert (setsketch.merge_sketches(first, second) == union).all()
    assert (sketches([5])[0] == singleton).all() and (
        sketches(range(700))[0] == first
    ).all()


@pytest.mark.parametrize(
    "sizes, shared", [((700, 700), 600), ((300, 400), 300), ((500, 900), 200)]
)
def test_estimate_maximizes_likelihood_and_approximates_jaccard(sizes, shared):
    first, second = sketches(
        range(sizes[0]), np.arange(sizes[1]) + sizes[0] - shared, size=4_096
    )
    comparison = setsketch.SketchComparison(first, sizes[0], second, sizes[1])
    jaccard = shared / (sum(sizes) - shared)
    grid = np.linspace(0, min(sizes) / max(sizes), 2_000)
    assert comparison.estimate() == pytest.approx(jaccard, abs=0.025)
    grid_mle = grid[comparison.log_likelihood(grid).argmax()]
    assert comparison.estimate() == pytest.approx(grid_mle, abs=0.002)
    assert comparison.may_reach(0.75) == (jaccard >= 0.75)


def test_components_match_brute_force_on_edge_cases(spark):
    rng, texts = random.Random(0), []
    # Variants above and below the similarity threshold, many of which match only each other.
    base_words = random_words(1, 100)
    for _ in range(120):
        positions = rng.sample(range(5, 100, 6), rng.randint(2, 6))
        texts.append(
            " ".join(
                "x" if n in positions else word for n, word in enumerate(base_words)
            )
        )
    # A transitive chain, mostly boilerplate texts, and pairs at and just below the threshold.
    texts += [
        " ".join(random_words(2, 400)[start : start + 100])
        for start in range(0, 130, 13)
    ]
    texts += [f"{random_text(3, 80)} {random_text(100 + n, 22)}" for n in range(100)]
    texts += [
        random_text(4, 34),
        random_text(4, 44),
        random_text(5, 33),
        random_text(5, 44),
    ] + [random_text(6, 50)] * 100
    texts += [
        None,
        "",
        " \t",
        "",
        "Hi  THERE",
        "hi\x0bthere",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a " * 50,
    ]
    texts += [random_text(7, 200_000), random_text(7, 190_000)]
    rng.shuffle(texts)

    shingles = list(map(shingle_set, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 7 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]))
    ]
    roots = brute_force_components(range(len(shingles)), edges)
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilaritySettings(block_shingles=10_000)
    )
    assert collect_sorted_tuples(result_df) == [
        (n, len(shingles[n]), root, n == root) for n, root in roots.items()
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = random_text(0, 60)
    other_text = random_text(1, 60)
    rows = [
        (-3, text),
        (-3, text),
        (1, text + " more"),
        (2, other_text),
        (None, other_text),
    ]
    rows += [(4, None), (5, "")]
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df)
    ) == collect_sorted_tuples(docs_df.distinct().where("NOT doc_id <=> 1"))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_duplicate_documents_job_matches_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, jobs_sql.SHINGLE_COMPONENTS)
    assert_same_rows(jobs.duplicate_documents(spark, sample_dir), expected)
