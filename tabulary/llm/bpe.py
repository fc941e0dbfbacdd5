"""Distributed byte-pair encoding (BPE) and decoding that splits long texts across tasks.

A long text is split at arbitrary characters, even inside words, and the leaf chunks are encoded in
parallel, then merged up a binary tree. At each boundary a window is re-encoded and doubled in size
until it matches both sides, which yields the same token ids as encoding the whole text at once.
"""

import hashlib
import re
import unicodedata
from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulary.llm import arrays
from tabulary.llm.arrays import Ragged
from tabulary.llm.tables import (
    select_id_and_text,
    map_slices,
    map_texts,
    broadcast_model,
)

TOKEN_DTYPE = np.dtype("<u4")

# Unicode White_Space characters. A word is a run of other characters plus its leading whitespace.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_PROBE_TEXT = " It's 12 345,\n\nof the  end.\r\n\tx = (y) ;\nÉté\xa0 ! 東京\u3000a \n"
_WORD_CACHE_SIZE = 250_000
_MAX_CACHED_WORD_LENGTH = 48
_INITIAL_WINDOW_RADIUS = 64
_MIN_MATCHING_TOKENS = 4
_DIGEST_FIELDS = {
    "n_tokens": "long",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}

Piece = tuple[str, np.ndarray]


class Codec:
    """Wraps a `tokenizers` tokenizer file, without truncating, padding or adding special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._first_reach = max(
            [_INITIAL_WINDOW_RADIUS, *(4 * len(token) for token in added_tokens)]
        )
        # Per-word caching is only correct if the tokenizer never looks across word boundaries.
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        self._by_word = self._encode_whole(probe) == b"".join(
            map(self._encode_whole, _WORD_PATTERN.findall(probe))
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._tokens = pa.array(tokens, pa.string())

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids."""
        words = _WORD_PATTERN.findall(text) if self._by_word else []
        if len(words) < 3:
            return np.frombuffer(self._encode_whole(text), TOKEN_DTYPE)
        first, *inner, last = words
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        uncached = list(set(inner).difference(self._known))
        self._known.update(zip(uncached, self._encode_words(uncached)))
        parts = [
            self._encode_whole(first),
            *map(self._known.get, inner),
            self._encode_whole(last),
        ]
        for word in uncached:
            if len(word) > _MAX_CACHED_WORD_LENGTH:
                del self._known[word]
        return np.frombuffer(b"".join(parts), TOKEN_DTYPE)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        ).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Return the packed ids of each whitespace-prefixed word, using one tokenizer call."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        packed = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
        starts = [start for start, _ in encoding.offsets]
        byte_offsets = (
            np.searchsorted(starts, arrays.offsets(list(map(len, words))))
            * TOKEN_DTYPE.itemsize
        )
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to text, keeping special tokens and skipping unknown ids."""
        if self._tokenizer.decoder is not None or self._tokens.null_count:
            texts = [
                self._tokenizer.decode(row.tolist(), skip_special_tokens=False)
                for row in ids
            ]
            return pa.array(texts, pa.string())
        # Without a decoder the library joins the tokens with spaces.
        ids = ids.where(ids.values < len(self._tokens))
        rows = pa.ListArray.from_arrays(
            ids.bounds.astype(np.int32), self._tokens.take(ids.values)
        )
        return pc.binary_join(rows, " ")

    def concatenate(self, leaves: Sequence[Piece]) -> Piece:
        """Merge consecutive, separately encoded leaf chunks into one text and its token ids."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        left = self.concatenate(leaves[:middle])
        right = self.concatenate(leaves[middle:])
        return left[0] + right[0], self._join(*left, *right)

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray):
        """Merge two encodings by re-encoding a boundary window until it matches both sides.

        Each half of the window is also encoded alone. Its ids align with the window's from the
        outer end and with its side's from the boundary, so where the two matches overlap, all three
        have the same tokens at the same positions. Splicing there leaves only adjacent token pairs
        that some encoding produced, which makes the result the byte-pair encoding of its text.
        """
        radius = self._first_reach
        while True:
            tail, head = left[-radius:], right[:radius]
            tail_ids, head_ids, window_ids = map(self.encode, (tail, head, tail + head))
            prefix_len = _common_prefix_length(window_ids, tail_ids)
            suffix_len = _common_prefix_length(
                window_ids[prefix_len:][::-1], head_ids[::-1]
            )
            stale_left = len(tail_ids) - prefix_len
            stale_right = len(head_ids) - suffix_len
            overlap_left = (
                _common_prefix_length(tail_ids[::-1], left_ids[::-1]) - stale_left
            )
            overlap_right = _common_prefix_length(head_ids, right_ids) - stale_right
            if _is_boundary_stable(tail, left, overlap_left) and _is_boundary_stable(
                head, right, overlap_right
            ):
                leading_ids = left_ids[: len(left_ids) - stale_left]
                boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
                return np.concatenate(
                    [leading_ids, boundary_ids, right_ids[stale_right:]]
                )
            radius *= 2


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    return int(np.append(first[:size] != second[:size], True).argmax())


def _is_boundary_stable(half_window: str, side_text: str, matching_tokens: int) -> bool:
    """Check whether a half window covers its whole side or matches enough of its tokens.

    Normalisation can reorder a run of combining marks, so the window must also extend past the run.
    """
    has_base_char = any(unicodedata.category(char)[0] != "M" for char in half_window)
    return len(half_window) == len(side_text) or (
        matching_tokens >= _MIN_MATCHING_TOKENS and has_base_char
    )


def load_codec(spark: SparkSession, path: str) -> Broadcast:
    """Load a tokenizer file on the driver and broadcast it to the executors."""
    return broadcast_model(spark, Codec(path))


def _map_in_small_batches(func: Callable, result_type: str, column_name: str) -> Column:
    """Apply `func` to a column with a non-Arrow UDF, which sends Python 100 rows at a time.

    An Arrow batch has up to 10,000 texts, and their ids are larger still. Several copies of both
    would be held in memory, in the JVM and in Python, for work that is done row by row anyway.
    """
    return F.udf(func, result_type, useArrow=False)(column_name)


def encode_documents(
    docs: DataFrame, codec: Broadcast, leaf_chars: int = 32_768
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens` and `token_ids` (little-endian uint32).

    Texts of up to `leaf_chars` are encoded without a shuffle. Longer ones are split into chunks of
    that size and shuffled; the size has no effect on the ids. A null or empty text has no tokens,
    and duplicate rows are preserved.
    """
    texts_df = select_id_and_text(docs)
    is_long = F.length("text") > leaf_chars

    def encode(text: str) -> bytes:
        return codec.value.encode(text).tobytes()

    def encode_leaves(column: pa.Array) -> pa.Array:
        return pa.array(map(encode, column.to_pylist()), pa.binary())

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        pieces = zip(
            leaves["text"].to_pylist(),
            Ragged.from_binary(leaves["token_ids"], TOKEN_DTYPE),
        )
        _, ids = codec.value.concatenate(list(pieces))
        return leaves.select(["doc_id", "copies"])[:1].append_column(
            "token_ids", [[ids.tobytes()]]
        )

    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    long_docs_df = (
        texts_df.where(is_long)
        .withColumn("version", F.xxhash64("text"))
        .select("doc_id", "version", F.posexplode(chunks).alias("leaf", "text"))
        .groupBy("doc_id", "version", "leaf", "text")
        .agg(F.count("*").cast("int").alias("copies"))
        .withColumn("token_ids", map_texts(encode_leaves, "binary"))
        .groupBy("doc_id", "version")
        .applyInArrow(merge_leaves, "doc_id long, copies int, token_ids binary")
        .select("doc_id", "token_ids", F.explode(F.array_repeat(F.lit(0), "copies")))
    )
    short_docs_df = texts_df.where(~is_long).withColumn(
        "token_ids", _map_in_small_batches(encode, "binary", "text")
    )
    n_tokens = (
        (F.octet_length("token_ids") / TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens")
    )
    columns = "doc_id", n_tokens, "token_ids"
    return short_docs_df.select(*columns).union(long_docs_df.select(*columns))


def decode_documents(encoded_df: DataFrame, codec: Broadcast) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, replacing any existing one. Null ids give ""."""

    def decode(packed: pa.Array) -> pa.Array:
        return codec.value.decode(Ragged.from_binary(packed, TOKEN_DTYPE))

    return encoded_df.withColumn(
        "decoded", map_slices(decode, "string", F.col("token_ids"))
    )


def round_trip_digests(encoded_df: DataFrame, codec: Broadcast) -> DataFrame:
    """Decode each row of `encode_documents`; return `n_tokens`, `ids_sha256` and `decoded_sha256`.

    All three come from a single reference to `token_ids`, so Spark runs this in the same Python
    worker as the encoding, and neither the ids nor the decoded texts are sent back to the JVM.
    """

    def compute_digests(packed: bytes | None) -> tuple[int, str, str]:
        ids = Ragged.from_binary(pa.array([packed], pa.binary()), TOKEN_DTYPE)
        decoded = codec.value.decode(ids)[0].as_py().encode()
        digests = (hashlib.sha256(data).hexdigest() for data in (ids.values, decoded))
        return len(ids.values), *digests

    result_type = ", ".join(map(" ".join, _DIGEST_FIELDS.items()))
    summary = _map_in_small_batches(compute_digests, result_type, "token_ids")
    return encoded_df.select("doc_id", summary.alias("summary")).select(
        "doc_id", "summary.*"
    )
