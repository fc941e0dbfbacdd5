"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are built: a target model from the target corpus and a background model from all
documents. They share the same order, smoothing and vocabulary, and background counts are scaled to
the target corpus size, so any difference in loss comes from the text content alone.

The vocabulary and counts grow with the corpus, so they are never collected on a single node. Texts
are partitioned into chunks, and 64-bit word and n-gram hashes into shards, both of bounded size.
Each chunk emits partial counts for its distinct hashes, which are summed by shard and shuffled back
to the chunk. A hot key is therefore shuffled once per chunk, regardless of its frequency. This runs
first for words, to determine which are in the vocabulary, and then for n-grams.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.llm import arrays
from tabulary.llm.arrays import GOLDEN_GAMMA, Ragged, TextBuffer
from tabulary.llm.tables import select_id_and_text

# Token 0 is the text boundary (BOS/EOS), 1 is any out-of-vocabulary word, the rest are word hashes.
_EDGE, _UNKNOWN = np.arange(2, dtype=np.uint64)
# Assumed bytes per token when sizing chunks for texts with few words relative to their byte size.
_TOKEN_BYTES = 16
_COUNTED_BYTES = 8 << 20
_PARTIAL_COUNTS_SCHEMA = "shard long, chunk long, gaps binary, counts binary"
_TOTAL_COUNTS_SCHEMA = "chunk long, shard long, target binary, background binary"
_SCORES_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    Attributes:
        order: 2 for bigrams or 3 for trigrams.
        smoothing: Weight of the next lower-order model in each estimate, as a pseudo-count.
        min_count: Minimum count in the target corpus for a word to be in the vocabulary.
        chunk_tokens: Approximate number of tokens a task holds at once; does not affect results.
    """

    order: int = 2
    smoothing: float = 300.0
    min_count: int = 2
    chunk_tokens: int = 1_500_000

    def __post_init__(self):
        if self.order not in (2, 3):
            raise ValueError("Need an order of 2 or 3")

    def is_known(self, target_counts):
        """Return an in-vocabulary mask for an array or column of target corpus word counts."""
        return target_counts >= max(self.min_count, 1)


@dataclass(frozen=True)
class _CorpusStats:
    """Token, unknown-token and byte counts as (target, background) pairs, plus vocabulary size."""

    tokens: tuple[int, int]
    unknown: tuple[int, int]
    text_bytes: tuple[int, int]
    kinds: int


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Score each document's similarity to the `target` corpus relative to all `docs`.

    Returns `doc_id`, `n_tokens` (lowercased alphanumeric runs plus an end-of-text token),
    `target_loss` and `background_loss` in bits per token, and their difference `score`. Lower
    scores indicate greater similarity to the target.

    Null or empty texts are scored on the end-of-text token only. Duplicate rows are each counted
    and scored. If the target is empty, both models are uniform and all scores are 0.
    """
    docs = select_id_and_text(docs)
    target = select_id_and_text(target)
    background_df = docs.select("text", F.lit(False).alias("is_target"))
    stats = _compute_corpus_stats(
        background_df.union(target.select("text", F.lit(True))), settings
    )
    num_target_chunks, num_doc_chunks = (
        math.ceil(max(num_tokens, num_bytes / _TOKEN_BYTES, 1) / settings.chunk_tokens)
        for num_tokens, num_bytes in zip(stats.tokens, stats.text_bytes)
    )
    num_doc_chunks = max(
        num_doc_chunks, docs.sparkSession.sparkContext.defaultParallelism
    )
    num_shards = num_doc_chunks + num_target_chunks

    def assign_chunks(df: DataFrame, first_chunk_id: int, num_chunks: int) -> DataFrame:
        chunk_id = (
            first_chunk_id + F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_chunks))
        ).alias("chunk")
        return df.select(chunk_id, "doc_id", "text")

    def count_words(chunk: pa.Table) -> pa.Table:
        return _local_counts(
            chunk["chunk"][0], _encode(chunk["text"]).values, num_shards
        )

    def count_ngrams(chunk: pa.Table, word_totals: pa.Table) -> pa.Table:
        tokens, _ = _tokens(chunk, word_totals, settings, stats)
        return _local_counts(
            chunk["chunk"][0], _hash_ngrams(tokens.values, settings.order), num_shards
        )

    # Target chunks have negative IDs and receive only word totals, not n-gram totals.
    chunked_df = assign_chunks(docs, 0, num_doc_chunks).union(
        assign_chunks(target, -num_target_chunks, num_target_chunks)
    )
    chunks = chunked_df.groupBy("chunk")
    word_totals_df = _aggregate_by_shard(
        chunks.applyInArrow(count_words, _PARTIAL_COUNTS_SCHEMA), -num_target_chunks
    )
    partial_counts_df = chunks.cogroup(word_totals_df.groupBy("chunk")).applyInArrow(
        count_ngrams, _PARTIAL_COUNTS_SCHEMA
    )
    ngram_totals_df = _aggregate_by_shard(partial_counts_df, 0).withColumn(
        "of_words", F.lit(False)
    )
    totals_df = word_totals_df.withColumn("of_words", F.lit(True)).union(
        ngram_totals_df
    )
    return chunks.cogroup(totals_df.groupBy("chunk")).applyInArrow(
        lambda chunk, totals: _score_chunk(chunk, totals, settings, stats),
        _SCORES_SCHEMA,
    )


def _hash_words(column: pa.Array) -> Ragged:
    texts = TextBuffer(pc.utf8_lower(column))
    return texts.hashes(*texts.runs(texts.kinds() <= arrays.DIGIT))


def _encode(column: pa.ChunkedArray) -> Ragged:
    """Encode each text as its word hashes followed by a boundary token.

    Each stage rehashes its chunk, because raw text is smaller to shuffle than its hashes.
    """
    parts = [_hash_words(column[part]) for part in arrays.slice_by_bytes(column)]
    tokens = np.concatenate(
        [np.insert(words.values, words.bounds[1:], _EDGE) for words in parts]
    )
    return Ragged(
        tokens, arrays.offsets(np.concatenate([words.sizes for words in parts]) + 1)
    )


def _compute_corpus_stats(
    corpora_df: DataFrame, settings: NgramSettings
) -> _CorpusStats:
    """Count the words of both corpora in Spark, collecting only summary totals to the driver."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, size=_COUNTED_BYTES):
            for is_target in pc.unique(batch["is_target"]):
                texts = batch["text"].filter(pc.equal(batch["is_target"], is_target))
                hashes = [
                    _hash_words(texts[part]).values
                    for part in arrays.slice_by_bytes(texts)
                ]
                words, counts = np.unique(
                    np.concatenate(hashes).view(np.int64), return_counts=True
                )
                # A sentinel row with a null word holds the end-of-text count and total byte size.
                words = pa.concat_arrays([pa.array(words), pa.nulls(1, pa.int64())])
                columns = [
                    words,
                    np.append(counts, len(texts)),
                    pa.repeat(is_target, len(words)),
                ]
                byte_sizes = np.append(
                    0 * counts, pc.sum(pc.binary_length(texts)).as_py()
                )
                yield pa.record_batch(
                    [*columns, byte_sizes], ["word", "count", "is_target", "size"]
                )

    def sum_for_corpus(col_name: str, is_target: bool):
        return F.sum(
            F.when(F.col("is_target") == is_target, F.col(col_name)).otherwise(0)
        )

    corpora = {"target": True, "rest": False}
    partial_counts_df = corpora_df.mapInArrow(
        count_words, "word long, count long, is_target boolean, size long"
    )
    word_counts_df = partial_counts_df.groupBy("word").agg(
        *(
            sum_for_corpus("count", is_target).alias(corpus)
            for corpus, is_target in corpora.items()
        ),
        *(
            sum_for_corpus("size", is_target).alias(f"{corpus}_size")
            for corpus, is_target in corpora.items()
        ),
    )
    is_word = F.col("word").isNotNull()
    is_known = settings.is_known(F.col("target"))
    sums = word_counts_df.agg(
        *(F.sum(corpus) for corpus in corpora),
        *(F.sum(F.when(is_word & ~is_known, F.col(corpus))) for corpus in corpora),
        *(F.sum(f"{corpus}_size") for corpus in corpora),
        F.count_if(is_word & is_known),
    ).first()
    sums = tuple(value or 0 for value in sums)
    return _CorpusStats(
        sums[:2], sums[2:4], sums[4:6], sums[6] + len((_EDGE, _UNKNOWN))
    )


def _tokens(
    chunk: pa.Table, word_totals: pa.Table, settings: NgramSettings, stats: _CorpusStats
) -> tuple[Ragged, np.ndarray]:
    """Return a chunk's tokens (OOV words as `_UNKNOWN`) and their target and background counts."""
    words = _encode(chunk["text"])
    totals = _unpack_totals(words.values, word_totals)
    is_unknown = ~settings.is_known(totals[0]) & (words.values != _EDGE)
    totals[:, is_unknown] = np.array(stats.unknown)[:, None]
    return Ragged(np.where(is_unknown, _UNKNOWN, words.values), words.bounds), totals


def _hash_ngrams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-gram ending at each position, returning one row per n from 2 to `order`.

    Each text ends with a boundary token that also marks the start of the next text. N-grams never
    extend back past that token.
    """
    keys = prev_tokens = tokens
    rows = []
    for lag in range(1, order):
        prev_tokens = np.roll(tokens, lag) * ((prev_tokens != _EDGE) | (lag == 1))
        keys = arrays.mix64((keys + np.uint64(lag)) * GOLDEN_GAMMA + prev_tokens)
        rows.append(keys)
    return np.stack(rows)


def _byte_offsets(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield every value's offset in the `_pack` buffer for each of the eight byte planes."""
    sizes = np.diff(bounds)
    base_offsets = arrays.concat_ranges(8 * bounds[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    return (base_offsets + byte * strides for byte in range(8))


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize rows of integers as byte planes so they compress well in the shuffle."""
    data = np.empty(8 * len(values), np.uint8)
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    for offsets, plane in zip(_byte_offsets(bounds), byte_planes):
        data[offsets] = plane
    return Ragged(data, 8 * bounds).to_binary()


def _unpack(column: pa.ChunkedArray) -> Ragged:
    """Deserialize rows of integers written by `_pack`."""
    data = Ragged.from_binary(column, np.uint8)
    bounds = data.bounds // 8
    value_bytes = np.column_stack(
        [data.values[offsets] for offsets in _byte_offsets(bounds)]
    )
    return Ragged(value_bytes.ravel().view("<u8"), bounds)


def _local_counts(chunk_id: pa.Scalar, keys: np.ndarray, num_shards: int) -> pa.Table:
    """Return a chunk's distinct keys and their partial counts, with one row per shard.

    Keys are range-partitioned into shards, sorted in ascending order and delta-encoded.
    """
    keys, counts = np.unique(keys, return_counts=True)
    shard_ids, shard_sizes = np.unique(
        keys // np.uint64((1 << 64) // num_shards + 1), return_counts=True
    )
    bounds = arrays.offsets(shard_sizes)
    deltas = keys - np.roll(keys, 1)
    deltas[bounds[:-1]] = keys[bounds[:-1]]
    return pa.table(
        {
            "shard": shard_ids.astype(np.int64),
            "chunk": pa.repeat(chunk_id, len(shard_ids)),
            "gaps": _pack(deltas, bounds),
            "counts": _pack(counts, bounds),
        }
    )


def _aggregate_by_shard(partial_counts_df: DataFrame, min_chunk_id: int) -> DataFrame:
    """Sum all partial counts by shard and return totals for chunks with ID >= `min_chunk_id`."""
    return partial_counts_df.groupBy("shard").applyInArrow(
        lambda rows: _sum_shard_counts(rows, min_chunk_id), _TOTAL_COUNTS_SCHEMA
    )


def _sum_shard_counts(partial_counts: pa.Table, min_chunk_id: int) -> pa.Table:
    """Return target and background totals for each requested chunk's keys, preserving key order."""
    deltas = _unpack(partial_counts["gaps"])
    counts = _unpack(partial_counts["counts"]).values
    prefix_sums = np.cumsum(deltas.values)
    keys = prefix_sums - np.repeat(
        (prefix_sums - deltas.values)[deltas.bounds[:-1]], deltas.sizes
    )
    _, key_ids = arrays.factorise(keys)
    chunk_ids = partial_counts["chunk"].to_numpy()
    is_requested = chunk_ids >= min_chunk_id
    is_target = np.repeat(chunk_ids < 0, deltas.sizes)
    requested_key_ids = key_ids[np.repeat(is_requested, deltas.sizes)]
    bounds = arrays.offsets(deltas.sizes[is_requested])
    result = partial_counts.select(["chunk", "shard"]).filter(is_requested)
    for col_name, corpus_mask in (("target", is_target), ("background", ~is_target)):
        totals = np.bincount(key_ids, counts * corpus_mask)
        result = result.append_column(
            col_name, _pack(totals[requested_key_ids], bounds)
        )
    return result


def _unpack_totals(keys: np.ndarray, packed_totals: pa.Table) -> np.ndarray:
    """Return the target (row 0) and background (row 1) totals for the keys a chunk emitted."""
    unique_keys, key_ids = arrays.factorise(keys.ravel())
    packed_totals, totals = packed_totals.sort_by("shard"), np.empty(
        (2, len(unique_keys))
    )
    totals[:, unique_keys.argsort()] = [
        _unpack(packed_totals[corpus]).values for corpus in ("target", "background")
    ]
    return totals.take(key_ids.reshape(keys.shape), axis=1)


def _score_chunk(
    chunk: pa.Table, totals: pa.Table, settings: NgramSettings, stats: _CorpusStats
) -> pa.Table:
    """Compute a chunk's per-document losses, interpolating each order with the next lower one."""
    col_names = ["doc_id", "n_tokens", "target_loss", "background_loss", "score"]
    if chunk["chunk"][0].as_py() < 0:
        return pa.table([np.empty(0, np.int64)] * 2 + [np.empty(0)] * 3, col_names)
    is_unigram = totals["of_words"]
    tokens, unigram_totals = _tokens(chunk, totals.filter(is_unigram), settings, stats)
    ngram_totals = _unpack_totals(
        _hash_ngrams(tokens.values, settings.order),
        totals.filter(pc.invert(is_unigram)),
    )

    is_first_token = np.roll(tokens.values, 1) == _EDGE
    smoothing = settings.smoothing
    losses = []
    for corpus_size, unigram_counts, ngram_counts in zip(
        stats.tokens, unigram_totals, ngram_totals
    ):
        scale = stats.tokens[0] / corpus_size if corpus_size else 0.0
        probs = (scale * unigram_counts + 1) / (scale * corpus_size + stats.kinds)
        context_counts = scale * np.roll(unigram_counts, 1)
        for counts in ngram_counts:
            scaled_counts = scale * counts
            probs = (scaled_counts + smoothing * probs) / (context_counts + smoothing)
            context_counts = np.where(
                is_first_token, context_counts, np.roll(scaled_counts, 1)
            )
        losses.append(-tokens.reduce(np.add, np.log2(probs)) / tokens.sizes)
    return pa.table(
        [chunk["doc_id"], tokens.sizes, *losses, losses[0] - losses[1]], col_names
    )
