"""Find and remove documents that contain exact or fuzzy matches of benchmark items."""

import math
import unicodedata
import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulary.llm import arrays
from tabulary.llm.arrays import TextBuffer
from tabulary.llm.cgk import EditIndex, MatchSettings
from tabulary.llm.tables import (
    select_id_and_text,
    broadcast_model,
    sanitize_text,
    anti_join,
)
from tabulary.scratch import stage

# Approximate memory overhead of an item's hash keys, expressed in characters of text.
_ITEM_CHARS = 500
_MATCH_SCHEMA = (
    "doc_id long, item_id long, edits long, similarity double, start long, end long"
)

# Half-open code point ranges of scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x1950, 0x1B80),  # Tai scripts, Buginese, Balinese
        (0x3000, 0x3130),  # Kana, Bopomofo
        (0x3190, 0xA4D0),  # Han, Yi
        (0xA980, 0xAAE0),  # Javanese, Cham, Myanmar extensions, Tai Viet
        (0xF900, 0xFB00),  # Han variants
        (0xFF66, 0xFFA0),  # Half-width Kana
        (0x20000, 0x40000),  # Rare Han
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_chars: int = 8_000_000,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) found in it.

    Texts are tokenized into lowercased alphanumeric runs, so case, punctuation and whitespace are
    ignored. In scripts without spaces, such as Chinese, each character is a word. Items below both
    `settings.min_words` and `settings.min_chars` are skipped, with a warning that gives the count.
    Item-sized windows of every document are embedded and hashed, and each hash collision is
    verified by exact word-level edit distance. Returns `doc_id`, `item_id`, `edits`, `similarity`
    (1 - edits / item word count), and the code point offsets `start` and `end` of the best match.
    Ties go to the earliest match.

    Documents are not shuffled. The benchmark is sized and split into blocks of about `block_chars`
    characters; each block is indexed and broadcast, and requires one scan of the documents.

    Null and empty texts never match. Benchmark rows are deduplicated, while duplicate document
    rows are each reported.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    estimated_size = items.agg(F.sum(F.length("text") + _ITEM_CHARS)).first()[0] or 1
    num_blocks = math.ceil(estimated_size / block_chars)
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    match_dfs, num_skipped = [], 0
    for block_id in range(num_blocks):
        block_items = items.where(block_col == block_id).toArrow()
        eligible_items = block_items.filter(
            _is_long_enough(block_items["text"], settings)
        )
        num_skipped += len(block_items) - len(eligible_items)
        match_dfs.append(
            _find_matches(select_id_and_text(docs), eligible_items, settings)
        )
    if num_skipped:
        warnings.warn(
            f"Skipped {num_skipped} benchmark item(s) with fewer than {settings.min_words} words and"
            f" fewer than {settings.min_chars} letters and digits",
            stacklevel=2,
        )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows whose `doc_id` is reported by `find_contamination`, using null-safe equality."""
    contaminated_ids = find_contamination(docs, benchmark, settings).select("doc_id")
    return anti_join(docs, stage(contaminated_ids, "contaminated"))


def _is_long_enough(column: pa.ChunkedArray, settings: MatchSettings) -> np.ndarray:
    """Return a mask of items that meet the minimum word count or alphanumeric character count."""
    texts = TextBuffer(pc.utf8_lower(column))
    is_alnum = texts.kinds() <= arrays.DIGIT
    starts, _ = texts.runs(is_alnum)
    is_eligible = np.diff(np.searchsorted(starts, texts.bounds)) >= max(
        settings.min_words, 1
    )
    alnum_chars = arrays.Ragged(texts.chars, texts.bounds).where(is_alnum)
    for item_idx in np.flatnonzero(~is_eligible):
        num_wide = sum(
            unicodedata.east_asian_width(chr(code)) == "W"
            for code in alnum_chars[item_idx]
        )
        is_eligible[item_idx] = len(alnum_chars[item_idx]) + num_wide >= max(
            settings.min_chars, 1
        )
    return is_eligible


def _tokenize(column: pa.Array) -> tuple[TextBuffer, np.ndarray, np.ndarray]:
    """Return the lowercased texts and the start and end offsets of their words."""
    texts = TextBuffer(pc.utf8_lower(column))
    is_alnum = texts.kinds() <= arrays.DIGIT
    can_merge = is_alnum.copy()
    candidate_idx = np.flatnonzero(texts.chars >= _UNSPACED_SCRIPT_RANGES[0])
    can_merge[candidate_idx] &= (
        np.searchsorted(
            _UNSPACED_SCRIPT_RANGES, texts.chars[candidate_idx], side="right"
        )
        % 2
        == 0
    )
    is_boundary = ~np.pad(can_merge[:-1] & can_merge[1:], 1)
    return (
        texts,
        np.flatnonzero(is_alnum & is_boundary[:-1]),
        np.flatnonzero(is_alnum & is_boundary[1:]) + 1,
    )


def _find_matches(
    docs: DataFrame, items: pa.Table, settings: MatchSettings
) -> DataFrame:
    items = items.sort_by([("text", "ascending"), ("item_id", "ascending")])
    item_texts, *spans = _tokenize(items["text"])
    word_hashes = item_texts.hashes(*spans)
    indexed_block = (
        EditIndex(word_hashes, settings),
        items["item_id"].combine_chunks(),
        word_hashes.sizes,
    )
    block_broadcast = broadcast_model(docs.sparkSession, indexed_block)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids, item_sizes = block_broadcast.value
        for batch in arrays.split_batches(batches):
            texts, starts, ends = _tokenize(batch["text"])
            matches = list(index.matches(texts.hashes(starts, ends)))
            row_idx, item_idx, edits, start_word, end_word = (
                np.array(matches, np.int64).reshape(-1, 5).T
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "item_id": item_ids.take(item_idx),
                    "edits": edits,
                    "similarity": 1 - edits / item_sizes[item_idx],
                    "start": starts[start_word] - texts.bounds[row_idx],
                    "end": ends[end_word - 1] - texts.bounds[row_idx],
                }
            )

    return docs.mapInArrow(match_batches, _MATCH_SCHEMA)
