"""Detect near-duplicate embeddings by comparing vectors within random-projection forest leaves.

Links (similarity graph edges) are counted and contracted locally, so a table of pairs is never
materialised. Identical vectors are deduplicated first, and oversized leaves are split into
size-bounded tiles.

Each vector is assigned to many leaves, so it is first shuffled as an int8-quantized code. The
full-precision vector is sent only to tiles where that code could have a link, allowing for the
worst-case quantization error.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.llm import arrays
from tabulary.llm.arrays import Ragged
from tabulary.llm.forest import Forest, ForestSettings, rescale_rows, l2_normalize
from tabulary.llm.tables import broadcast_model
from tabulary.llm.tiles import TILE_KEY, assign_tiles
from tabulary.operators.components import connected_components, replace_with_roots
from tabulary.operators.joins import null_safe_join
from tabulary.scratch import stage

_TILE_ASSIGNMENT_COLUMNS = (*TILE_KEY, "block", "number", "clique")


def find_vector_duplicates(
    embeddings: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Group vectors (`vec_id`, `embedding`) into connected components by cosine similarity.

    Returns `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the
    component's minimum id) and `kept` (whether the row has that id) for every row. Every link meets
    the threshold in double precision; `settings.recall` sets the target fraction of links found.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, have no links,
    and vectors of different dimensions are never linked. Duplicate rows are linked to each other,
    and rows with a null id are dropped. Rows that share an id are each evaluated on their own vector.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    rows = embeddings.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid, vector).alias("embedding"),
    )
    deduped = rows.dropna().groupBy("embedding")
    deduped = deduped.agg(
        F.min("vec_id").alias("original"), F.count("*").alias("copies")
    )
    # Ids may repeat, so give each distinct vector a surrogate key. Staging makes the key stable.
    deduped = stage(
        deduped.withColumn("number", F.monotonically_increasing_id()), "vectors"
    )
    links = stage(_find_links(deduped, settings), "found")

    # Identify vectors that occur only once by id and hash to avoid shuffling them again.
    vector_hash = F.xxhash64(vector).alias("version")
    duplicates = deduped.where(F.col("copies") > 1).select("embedding", "original")
    id_mapping = null_safe_join(rows, duplicates, ["embedding"]).select(
        "vec_id", F.coalesce("original", "vec_id").alias("original"), vector_hash
    )
    components = _summarise_components(
        deduped.select("number", "original", vector_hash, "copies"), links
    )
    component_id = F.coalesce("component_id", "vec_id")
    return null_safe_join(id_mapping, components, ["original", "version"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _find_links(deduped: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return each linked vector's `number`, `links` count and local `root` per tile or clique."""
    threshold = settings.threshold
    leaf_assignments = stage(
        _assign_leaves(deduped, _fit_forests(deduped, settings)), "routes"
    )
    members = leaf_assignments.select(
        "number",
        "clique",
        "code",
        F.explode("leaves").alias("group"),
        F.lit(1).alias("weight"),
    )
    tiled = assign_tiles(members, "number", 2 * settings.leaf_size).select(
        *_TILE_ASSIGNMENT_COLUMNS, "code"
    )
    candidates = tiled.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _prefilter_candidates(tile, threshold),
        ", ".join(f"{name} long" for name in _TILE_ASSIGNMENT_COLUMNS),
    )
    full_vectors = deduped.drop("original").join(
        leaf_assignments.select("number", "leaves"), "number"
    )
    verified_links = (
        candidates.join(full_vectors, "number")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _verify_candidates(tile, threshold),
            "number long, links long, root long",
        )
    )
    return verified_links.union(_find_clique_links(leaf_assignments))


def _summarise_components(vectors: DataFrame, links: DataFrame) -> DataFrame:
    """Compute `n_links` and `component_id` per distinct vector, keyed by `original`, `version`."""
    link_counts = links.groupBy("number").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select("number", "root"))
    labelled = replace_with_roots(
        vectors.withColumn("group", F.col("number")), roots, "group"
    )
    component_ids = labelled.groupBy("group").agg(
        F.min("original").alias("component_id")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return null_safe_join(
        null_safe_join(labelled, link_counts, ["number"]), component_ids, ["group"]
    ).select("original", "version", n_links.alias("n_links"), "component_id")


def _embedding_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return rescale_rows(pc.list_flatten(column).to_numpy().reshape(len(column), -1))


def _fit_forests(deduped: DataFrame, settings: ForestSettings) -> dict[int, Forest]:
    """Fit a forest on a hash-based sample for each embedding size with at least two vectors."""
    dim_col, forests = F.size("embedding"), {}
    for dim, num_vectors in (
        deduped.groupBy(dim_col).count().where("count > 1").collect()
    ):
        hash_ordered = deduped.where(dim_col == dim).orderBy(
            F.xxhash64("original"), "embedding"
        )
        sample = hash_ordered.limit(settings.sample_rows).toArrow()["embedding"]
        forests[dim] = Forest(
            l2_normalize(_embedding_matrix(sample)), num_vectors, settings
        )
    return forests


def _assign_leaves(deduped: DataFrame, forests: Mapping[int, Forest]) -> DataFrame:
    """Compute each vector's `code`, `leaves` and `clique`, with ids namespaced per forest."""
    broadcast_forests = broadcast_model(deduped.sparkSession, forests)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forest_index, (dim, forest) in enumerate(
                broadcast_forests.value.items()
            ):
                subset = batch.filter(
                    pc.equal(pc.list_value_length(batch["embedding"]), dim)
                )
                if not len(subset):
                    continue
                vectors, id_prefix = (
                    l2_normalize(_embedding_matrix(subset["embedding"])),
                    forest_index << 50,
                )
                leaves = forest.leaves(vectors)
                cliques = forest.cliques(vectors)
                offsets = leaves.bounds.astype(np.int32)
                yield pa.record_batch(
                    {
                        "number": subset["number"],
                        "copies": subset["copies"],
                        "clique": pa.array(id_prefix | cliques, mask=cliques < 0),
                        "leaves": pa.ListArray.from_arrays(
                            offsets, id_prefix | leaves.values
                        ),
                        "code": [code.tobytes() for code in quantize_vectors(vectors)],
                    }
                )

    schema = "number long, copies long, clique long, leaves array<long>, code binary"
    return deduped.mapInArrow(assign_batches, schema)


def _find_clique_links(leaf_assignments: DataFrame) -> DataFrame:
    """Count links within cliques, where every pair is guaranteed to meet the threshold."""
    members = leaf_assignments.where(F.col("clique").isNotNull()).drop("leaves")
    cliques = members.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("number").alias("root")
    )
    link_count = (F.col("rows") - F.col("copies")).alias("links")
    return null_safe_join(members, cliques, ["clique"], "inner").select(
        "number", link_count, "root"
    )


def quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Quantize non-zero row vectors to int8, scaling each by its maximum absolute value."""
    return np.rint(127 * (vectors / np.abs(vectors).max(axis=1, keepdims=True))).astype(
        np.int8
    )


def may_reach(codes: np.ndarray, threshold: float) -> np.ndarray:
    """Return a pairwise mask that is False only if the exact cosine similarity is below `threshold`.

    Rounding changes each component by at most 0.5, which bounds the angle between a vector and its
    quantized code. The angle between two codes exceeds the angle between their original vectors by
    at most twice the largest such error.
    """
    codes = codes.astype(np.float64)
    norms = np.linalg.norm(codes, axis=1, keepdims=True)
    max_angle_error = np.arcsin(min(np.sqrt(codes.shape[1]) / 2 / norms.min(), 1))
    unit_vectors = codes / norms
    return (
        unit_vectors @ unit_vectors.T
        >= np.cos(min(np.arccos(threshold) + 2 * max_angle_error, np.pi)) - 1e-9
    )


def _prefilter_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the tile assignments of vectors whose quantized codes may have a link in this tile."""
    codes = Ragged.from_binary(tile["code"], np.int8).values.reshape(len(tile), -1)
    return tile.select(_TILE_ASSIGNMENT_COLUMNS).filter(
        (may_reach(codes, threshold) & _comparison_mask(tile)).any(axis=1)
    )


def _comparison_mask(tile: pa.Table) -> np.ndarray:
    """Return a boolean matrix marking the vector pairs to compare in this tile."""
    blocks = tile["block"].to_numpy()
    cliques = tile["clique"].fill_null(-1).to_numpy()
    mask = (cliques[:, None] != cliques) | (cliques < 0)
    if tile["low_block"][0] != tile["high_block"][0]:
        mask &= blocks[:, None] != blocks
    np.fill_diagonal(mask, False)
    return mask


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and minimum reachable `number` within a tile.

    Two vectors may share many leaves, so their link is counted only in the first shared leaf.
    """
    vectors = _embedding_matrix(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = np.triu(vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1)
    adjacency &= _comparison_mask(tile) & ~_shares_earlier_leaf(
        tile["leaves"], tile["group"][0].as_py()
    )
    adjacency = adjacency | adjacency.T

    roots = tile["number"].to_numpy()
    sentinel = np.iinfo(np.int64).max
    while (
        (
            min_adjacent := np.where(adjacency, roots, sentinel).min(
                axis=1, initial=sentinel
            )
        )
        < roots
    ).any():
        roots = np.minimum(roots, min_adjacent)
    link_counts = adjacency @ tile["copies"].to_numpy()
    return pa.table(
        {"number": tile["number"], "links": link_counts, "root": roots}
    ).filter(link_counts > 0)


def _shares_earlier_leaf(leaf_lists: pa.ChunkedArray, leaf_id: int) -> np.ndarray:
    """Return a boolean matrix marking the pairs of leaf lists that share an id below `leaf_id`."""
    sizes = pc.list_value_length(leaf_lists).to_numpy()
    leaves = Ragged(pc.list_flatten(leaf_lists).to_numpy(), arrays.offsets(sizes))
    earlier_leaves = leaves.where(leaves.values < leaf_id)
    unique_leaves, leaf_indices = arrays.factorise(earlier_leaves.values)
    # Build a membership bitset per earlier leaf, with one bit per list. ORing the bitsets of a
    # list's leaves gives every list that it overlaps with.
    bitsets = np.zeros((len(unique_leaves), len(leaf_lists) // 8 + 1), np.uint8)
    byte_indices, bit_indices = np.divmod(earlier_leaves.owners, 8)
    np.bitwise_or.at(
        bitsets, (leaf_indices, byte_indices), (128 >> bit_indices).astype(np.uint8)
    )
    overlaps = earlier_leaves.reduce(np.bitwise_or, bitsets[leaf_indices])
    return np.unpackbits(overlaps, axis=1, count=len(leaf_lists)).view(bool)
