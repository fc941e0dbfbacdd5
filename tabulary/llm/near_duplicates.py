"""Near-duplicate detection using SetSketch LSH banding and exact Jaccard verification.

Produces the same connected components as an all-pairs comparison within each bucket, without
materialising the pairs:

1. Deduplicate documents with identical shingle sets.
2. Compare each document with one representative (`lead`), the most frequent minimum id across its
   buckets. This connects a near-duplicate cluster of any size in linear time.
3. In buckets that still span several components, prune documents with too few shingles in other
   components to form an edge. This exact filter drops those that only share a passage.
4. Compare the rest in size-bounded tiles, which emit only the edges that merge two components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.llm import arrays, setsketch
from tabulary.llm.arrays import Ragged, TextBuffer
from tabulary.llm.tables import select_id_and_text, semi_join, anti_join
from tabulary.llm.tiles import TILE_KEY, assign_tiles
from tabulary.operators.components import connected_components, replace_with_roots
from tabulary.operators.joins import null_safe_join
from tabulary.scratch import stage

Batches = Iterator[pa.RecordBatch]

# Fixed weight added to each document's shingle count, which also caps the documents per block.
_DOCUMENT_WEIGHT = 400


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity between two shingle sets, in percent.
        shingle_words: Words per shingle.
        bands: LSH buckets per document. A pair with similarity `s` shares none with probability
            `(1 - s ** band_registers) ** bands`: by default 2e-5 at 0.75 and 1e-7 at 0.8.
        band_registers: Number of registers that must match within a band.
        block_shingles: Approximate number of shingles per side of a tile; no effect on results.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 5
    block_shingles: int = 500_000

    def sets(self, column: pa.Array) -> Ragged:
        """Return each text's sorted, distinct shingle hashes, tokenising on ASCII whitespace."""
        texts = TextBuffer(pc.ascii_lower(column))
        in_word = (texts.chars != 0x20) & ((texts.chars < 0x09) | (texts.chars > 0x0D))
        words = texts.hashes(*texts.runs(in_word))
        return arrays.distinct(arrays.hash_shingles(words, self.shingle_words))

    def reached(self, n_shared, first_size, second_size):
        """Return whether two sets with `n_shared` common shingles meet the Jaccard threshold."""
        return 100 * n_shared >= self.percent * (first_size + second_size - n_shared)


def find_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster documents into connected components by shingle set similarity.

    Returns `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` (whether
    the document has that id) for every row.

    Only A-Z are lower-cased. A text shorter than the shingle size yields one shingle; a null or
    blank text yields none and forms its own component. Rows with the same id share a component,
    and rows with a null id are dropped.
    """
    texts = select_id_and_text(docs).where(F.col("doc_id").isNotNull())
    sketches = stage(_compute_sketches(texts, settings, ["doc_id"]), "sketches")
    n_docs = sketches.count()
    non_empty = sketches.where(F.col("n_shingles") > 0)

    members = stage(
        _find_candidate_buckets(non_empty, settings), "buckets", n_docs * settings.bands
    )
    representative = F.mode(F.nullif("smallest", "doc_id"), deterministic=True)
    representatives = stage(
        members.groupBy("doc_id").agg(representative.alias("lead")),
        "leads",
        members.count(),
    )
    candidates = semi_join(texts, representatives.select("doc_id")).distinct()
    candidates = stage(
        _compute_sketches(candidates, settings, ["doc_id", "text"]), "candidates"
    )

    initial_roots = connected_components(
        _verify_representative_links(representatives, candidates, settings)
    )
    members = replace_with_roots(
        members.withColumn("clique", F.col("doc_id")), initial_roots, "clique"
    )
    merged_roots = connected_components(
        _find_cross_component_links(members, candidates, settings, n_docs)
    )

    components = non_empty.groupBy("digest").agg(F.min("doc_id").alias("component_id"))
    components = replace_with_roots(
        replace_with_roots(components, initial_roots, "component_id"),
        merged_roots,
        "component_id",
    )
    component_id = F.coalesce("component_id", "doc_id")
    return null_safe_join(sketches, components, ["digest"]).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, plus all rows with a null id.

    The row with the minimum id is kept; ties are broken by the smallest JSON representation.
    """
    by_id = find_near_duplicates(docs, settings).groupBy("doc_id")
    duplicates = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    duplicates = stage(
        duplicates.where(~F.col("kept") | (F.col("rows") > 1)), "surplus"
    )
    unique_docs = anti_join(docs, duplicates.select("doc_id"))
    tied_ids = duplicates.where("kept").select("doc_id")
    if tied_ids.isEmpty():
        return unique_docs
    min_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    return unique_docs.union(
        semi_join(docs, tied_ids).groupBy("doc_id").agg(min_row).select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, settings: SimilaritySettings, passthrough_cols: list[str]
) -> DataFrame:
    """Return `passthrough_cols` plus the size, digest and registers of each text's shingle set."""
    n_registers = settings.bands * settings.band_registers

    def sketch_texts(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            shingle_sets = settings.sets(batch["text"])
            registers = setsketch.build_sketches(shingle_sets, n_registers)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_cols},
                    "n_shingles": shingle_sets.sizes,
                    "digest": [xxhash.xxh3_128_digest(row) for row in shingle_sets],
                    "registers": [row.tobytes() for row in registers],
                }
            )

    schema = texts.select(passthrough_cols).schema.toDDL()
    return texts.mapInArrow(
        sketch_texts, f"{schema}, n_shingles long, digest binary, registers binary"
    )


def _registers(column: pa.Array) -> np.ndarray:
    return Ragged.from_binary(column, setsketch.REGISTER_DTYPE).values.reshape(
        len(column), -1
    )


def _find_candidate_buckets(
    sketches: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return (`bucket`, `doc_id`, `smallest`) for buckets with multiple distinct shingle sets."""
    distinct_sketches = sketches.groupBy("digest", "registers").agg(
        F.min("doc_id").alias("doc_id")
    )
    band_bytes = settings.band_registers * setsketch.REGISTER_DTYPE.itemsize
    starts = F.sequence(F.lit(1), F.lit(settings.bands * band_bytes), F.lit(band_bytes))
    bucket = F.xxhash64("start", F.substring("registers", F.col("start"), band_bytes))
    banded = distinct_sketches.withColumn("start", F.explode(starts)).select(
        bucket.alias("bucket"), "doc_id"
    )
    return _filter_mixed_buckets(banded, "doc_id")


def _filter_mixed_buckets(members: DataFrame, col_name: str) -> DataFrame:
    """Keep rows of buckets with multiple `col_name` values, adding the minimum as `smallest`."""
    bucket_ranges = members.groupBy("bucket").agg(
        F.min(col_name).alias("smallest"), F.max(col_name).alias("top")
    )
    mixed_buckets = bucket_ranges.where(F.col("smallest") < F.col("top")).drop("top")
    return null_safe_join(members.drop("smallest"), mixed_buckets, ["bucket"], "inner")


def _verify_representative_links(
    representatives: DataFrame, candidates: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the document-to-representative edges that meet the Jaccard threshold."""
    docs = candidates.select("doc_id", "text", "n_shingles", "registers")
    representative_docs = docs.toDF(
        "lead", "lead_text", "lead_shingles", "lead_registers"
    )
    pairs = null_safe_join(
        representatives.dropna().join(docs, "doc_id"),
        representative_docs,
        ["lead"],
        "inner",
    )

    def verify_pairs(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            comparison = setsketch.SketchComparison(
                _registers(batch["registers"]),
                batch["n_shingles"].to_numpy(),
                _registers(batch["lead_registers"]),
                batch["lead_shingles"].to_numpy(),
            )
            candidate_pairs = batch.filter(
                pa.array(comparison.may_reach(settings.percent / 100))
            )
            set_pairs = zip(
                settings.sets(candidate_pairs["text"]),
                settings.sets(candidate_pairs["lead_text"]),
            )
            is_match = [
                settings.reached(
                    len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
                )
                for a, b in set_pairs
            ]
            yield candidate_pairs.select(["doc_id", "lead"]).filter(
                pa.array(is_match, pa.bool_())
            )

    return pairs.mapInArrow(verify_pairs, "doc_id long, lead long")


def _find_cross_component_links(
    members: DataFrame, candidates: DataFrame, settings: SimilaritySettings, n_docs: int
) -> DataFrame:
    """Find edges between components (`clique`) that still share a bucket."""
    unresolved = stage(
        _filter_mixed_buckets(members, "clique"), "unsettled", n_docs * settings.bands
    )
    docs = unresolved.select("doc_id", "clique").distinct().join(candidates, "doc_id")
    eligible = unresolved.join(
        _filter_by_cross_component_shingles(docs, settings), "doc_id"
    )
    # Group buckets by their minimum component id so each text is shuffled once for all of them.
    grouped = _filter_mixed_buckets(
        stage(eligible, "hopeful", unresolved.count()), "clique"
    ).select(
        F.col("smallest").alias("group"),
        "doc_id",
        "clique",
        "outward",
        (F.col("outward") + _DOCUMENT_WEIGHT).alias("weight"),
    )
    grouped = stage(grouped.distinct(), "grouped", unresolved.count())
    if grouped.isEmpty():
        return grouped.select("group", "clique")
    tiles = assign_tiles(grouped, "doc_id", settings.block_shingles)
    return (
        tiles.join(candidates.select("doc_id", "text", "registers"), "doc_id")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _find_spanning_links(tile, settings), "first long, second long"
        )
    )


def _filter_by_cross_component_shingles(
    docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Keep documents that share enough shingles with other components to meet the threshold.

    Returns `doc_id` and `outward`, the number of such shingles.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches):
            shingle_sets = settings.sets(batch["text"])
            exploded = batch.drop_columns("text").take(shingle_sets.owners)
            yield exploded.append_column(
                "shingle", pa.array(shingle_sets.values.view(np.int64))
            )

    shingles = docs.select("doc_id", "clique", "n_shingles", "text").mapInArrow(
        explode_shingles, "doc_id long, clique long, n_shingles long, shingle long"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("clique") < F.max("clique")).alias("crosses")
    )
    shared_shingles = shingle_flags.where("crosses").select("shingle")
    return (
        null_safe_join(shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("doc_id", "n_shingles")
        .agg(F.count("*").alias("outward"))
        .where(100 * F.col("outward") >= settings.percent * F.col("n_shingles"))
        .select("doc_id", "outward")
    )


def _find_spanning_links(tile: pa.Table, settings: SimilaritySettings) -> pa.Table:
    """Return the edges of a spanning forest over the components in one tile."""
    shingle_sets, registers = settings.sets(tile["text"]), _registers(tile["registers"])
    shingles, shingle_ids = arrays.factorise(shingle_sets.values)
    shingle_sets, sizes = Ragged(shingle_ids, shingle_sets.bounds), shingle_sets.sizes
    max_shared = tile["outward"].to_numpy()
    components = tile["clique"].to_numpy().copy()
    rows = np.flatnonzero(pc.equal(tile["block"], tile["low_block"]))
    is_pending = pc.equal(tile["block"], tile["high_block"]).to_numpy().copy()
    edges = []
    for row in rows:
        is_pending[row] = False
        can_match = settings.reached(
            np.minimum(max_shared[row], max_shared), sizes[row], sizes
        )
        candidates = np.flatnonzero(
            is_pending & can_match & (components != components[row])
        )
        row_sketch = registers[row], sizes[row]
        comparison = setsketch.SketchComparison(
            *row_sketch, registers[candidates], sizes[candidates]
        )
        candidates = candidates[comparison.may_reach(settings.percent / 100)]
        if not len(candidates):
            continue
        shingle_mask = np.zeros(len(shingles), bool)
        shingle_mask[shingle_sets[row]] = True
        hits = shingle_mask[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        n_shared = np.add.reduceat(hits, arrays.offsets(sizes[candidates])[:-1])
        matches = candidates[settings.reached(n_shared, sizes[row], sizes[candidates])]
        matched_components = np.unique(components[matches])
        edges += [(components[row], component) for component in matched_components]
        components[np.isin(components, matched_components)] = components[row]
    first, second = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"first": first, "second": second})
