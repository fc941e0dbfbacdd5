"""Tests for the random-projection forest against exact cosine similarity on synthetic vectors."""

import numpy as np
import pytest

from tabulary.llm import jobs, jobs_sql
from tabulary.llm.forest import Forest, ForestSettings, l2_normalize
from tabulary.llm.vector_duplicates import (
    may_reach,
    quantize_vectors,
    find_vector_duplicates,
)
from tests.llm.corpus import brute_force_components, make_df
from tests.support import assert_same_rows, query_duckdb, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def rotate_vectors(vectors, cosine, rng):
    """Return a random vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_deep_forest_maintains_recall_and_balances_skewed_vectors():
    rng = np.random.default_rng(1)
    sample, queries = (
        l2_normalize(rng.normal(0.7, size=(count, 48))) for count in (2_000, 1_000)
    )
    forest = Forest(sample, 100_000_000, ForestSettings())
    query_leaves = forest.leaves(queries)
    rotated_leaves = forest.leaves(rotate_vectors(queries, 0.9, rng))
    assert forest.depth > 17 and forest.trees > 8
    assert (
        np.mean([bool({*a} & {*b}) for a, b in zip(query_leaves, rotated_leaves)])
        > 0.97
    )
    assert np.unique(query_leaves.values, return_counts=True)[1].max() < 10


@pytest.mark.parametrize("width", [2, 3, 64, 768])
def test_quantized_prefilter_keeps_threshold_pairs_and_prunes_distant_pairs(width):
    rng = np.random.default_rng(width)
    # In heavy-tailed vectors, most components span only a few quantization levels.
    gaussian = l2_normalize(rng.normal(size=(300, width)))
    heavy_tailed = l2_normalize(rng.standard_cauchy((300, width)))

    def run_prefilter(vectors, cosine):
        pairs = np.stack([vectors, rotate_vectors(vectors, cosine, rng)], axis=1)
        return [may_reach(quantize_vectors(pair), 0.9)[0, 1] for pair in pairs]

    assert all(run_prefilter(gaussian, 0.9)) and all(run_prefilter(heavy_tailed, 0.9))
    assert not any(run_prefilter(gaussian, 0.86))


def test_edge_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(200, 24)))
    vectors = np.concatenate(
        [
            base_vectors,
            rotate_vectors(base_vectors[:60], 0.901, rng),
            rotate_vectors(base_vectors[60:120], 0.899, rng),
            # A dense cluster with outlying points, which forces tiling, plus many exact duplicates.
            rotate_vectors(base_vectors[[150] * 200], 0.995, rng),
            rotate_vectors(base_vectors[[150] * 120], 0.945, rng),
            base_vectors[[0] * 150],
        ]
    )
    vectors = rng.permutation(vectors)
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    roots = brute_force_components(range(len(vectors)), np.argwhere(adjacency).tolist())
    settings = ForestSettings(recall=1.0, leaf_size=24, sample_rows=500)
    result_df = find_vector_duplicates(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), settings
    )
    assert collect_sorted_tuples(result_df) == [
        (n, adjacency[n].sum(), root, n == root) for n, root in roots.items()
    ]


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (23, [1.0, 1.0, 0.0]),
        (23, [1.0, 1.0, 0.0]),
        (24, [2.0]),
        (25, [3.0]),
        (26, [-1.0]),
    ]
    assert collect_sorted_tuples(
        find_vector_duplicates(
            make_df(spark, VECTORS_SCHEMA, [*enumerate(invalid_vectors), *rows])
        )
    ) == [
        *((n, 0, n, True) for n in range(len(invalid_vectors))),
        *((n, 2, 20, n == 20) for n in (20, 21, 22)),
        *[(23, 1, 23, True)] * 2,
        (24, 1, 24, True),
        (25, 1, 24, False),
        (26, 0, 26, True),
    ]
    assert find_vector_duplicates(make_df(spark, VECTORS_SCHEMA, [])).collect() == []


def test_rows_with_duplicate_ids_are_matched_independently(spark):
    rows = [
        (1, [1.0, 0.0]),
        (5, [1.0, 0.1]),
        (5, [0.0, 1.0]),
        (5, [0.0, 1.0, 0.0]),
        (5, None),
    ]
    rows += [
        (7, [-0.0, 1.0]),
        (7, [0.1, 1.0]),
        (8, [-0.0, 2.0, 0.0]),
        (9, [-1.0, -0.0]),
    ]
    assert collect_sorted_tuples(
        find_vector_duplicates(make_df(spark, VECTORS_SCHEMA, rows))
    ) == [
        (1, 1, 1, True),
        (5, 0, 5, True),
        (5, 1, 1, False),
        (5, 1, 5, True),
        (5, 2, 5, True),
        *[(7, 2, 5, False)] * 2,
        (8, 1, 5, False),
        (9, 0, 9, True),
    ]


def test_duplicate_embeddings_job_matches_sql(spark, sample_dir):
    expected = query_duckdb(sample_dir, jobs_sql.COSINE_COMPONENTS)
    assert_same_rows(jobs.duplicate_embeddings(spark, sample_dir), expected)
