"""Vectorised text processing on flat NumPy arrays, avoiding per-word Python loops in tasks."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, chosen to bound memory use and fit the CPU cache.
SLICE_BYTES = 1 << 20

# Character classes, ordered so that `<= MARK` selects word characters and `<= DIGIT` adds digits.
UPPER, LETTER, MARK, DIGIT, PUNCTUATION, SYMBOL, SPACE = range(7)
_KIND_BY_CATEGORY = {"L": LETTER, "M": MARK, "N": DIGIT, "P": PUNCTUATION}

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive values evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + size)` into one array."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an array into its unique values (in first-seen order) and integer codes."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values` per row using this array's row offsets; empty rows produce 0."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(values, self.bounds[:-1][non_empty])
        result = np.zeros((len(self), *values.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def to_binary(self) -> pa.Array:
        """Serialise each row as raw bytes to avoid per-element overhead in Spark."""
        row_offsets = pa.array(
            self.bounds * self.values.itemsize, pa.int32()
        ).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, row_offsets, data])

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
    ) -> "Ragged":
        """Deserialise the output of `to_binary`, treating nulls as empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), offsets([]))
        column = column.fill_null(b"").cast(pa.large_binary())
        _, row_offsets, data = column.buffers()
        row_offsets = np.frombuffer(
            row_offsets, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data[row_offsets[0] : row_offsets[-1]], dtype)
        return cls(values, (row_offsets - row_offsets[0]) // values.itemsize)


class TextBuffer:
    """A flat code point array of newline-terminated texts. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        texts = column.fill_null("").to_pylist()
        self.chars = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
        self.bounds = offsets([len(text) + 1 for text in texts])

    def kinds(self) -> np.ndarray:
        """Return the character class of each code point."""
        counts = np.bincount(self.chars)
        lookup = np.zeros(len(counts), np.uint8)
        for code_point in np.flatnonzero(counts).tolist():
            lookup[code_point] = _classify_char(chr(code_point))
        return lookup[self.chars]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each True run in `mask`. Newlines must be False."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return edges[0::2].copy(), edges[1::2].copy()

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Compute a position-independent 64-bit hash of each span, with one row per text."""
        hashes = np.empty(len(starts), np.uint64)
        for chunk in slice_by_budget(np.diff(ends, prepend=0), 2 * SLICE_BYTES):
            base_offset = starts[chunk.start]
            chars = self.chars[base_offset : ends[chunk.stop - 1]]
            hashes[chunk] = _polynomial_hashes(
                chars, starts[chunk] - base_offset, ends[chunk] - base_offset
            )
        return Ragged(mix64(hashes), np.searchsorted(starts, self.bounds))


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if char.isspace():
        return SPACE
    return UPPER if category == "Lu" else _KIND_BY_CATEGORY.get(category[0], SYMBOL)


def _polynomial_hashes(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each span's polynomial rolling hash from prefix sums, normalised to position 0."""
    powers = np.cumprod(np.full(len(chars), GOLDEN_GAMMA))
    prefix_sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum((chars + np.uint32(1)) * powers, out=prefix_sums[1:])
    mod_inverse = np.uint64(pow(int(GOLDEN_GAMMA), -len(chars), 1 << 64))
    return (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(chars) - 1 - starts]
        * mod_inverse
    )


def hash_shingles(words: Ragged, shingle_size: int) -> Ragged:
    """Hash each row's word shingles. A non-empty row shorter than `shingle_size` is one shingle."""
    remaining = np.repeat(words.bounds[1:], words.sizes) - np.arange(len(words.values))
    hashes = words.values.copy()
    for shift in range(1, shingle_size):
        head = hashes[:-shift]
        np.copyto(
            head,
            head * GOLDEN_GAMMA + words.values[shift:],
            where=remaining[:-shift] > shift,
        )
    is_shingle_start = remaining >= shingle_size
    is_shingle_start[words.bounds[:-1][words.sizes > 0]] = True
    return Ragged(mix64(hashes), words.bounds).where(is_shingle_start)


def sort_rows_and_mark_distinct(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return a copy with each row sorted, and a mask of each value's first occurrence per row."""
    sorted_rows = Ragged(rows.values.copy(), rows.bounds)
    for row in sorted_rows:
        row.sort()
    is_first = np.ones(len(sorted_rows.values), bool)
    is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.bounds[:-1][rows.sizes > 0]] = True
    return sorted_rows, is_first


def distinct(rows: Ragged) -> Ragged:
    """Return the distinct values of each row in ascending order."""
    sorted_rows, is_first = sort_rows_and_mark_distinct(rows)
    return sorted_rows.where(is_first)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into contiguous slices; each may exceed `budget` by less than its last item's size."""
    starts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // budget, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_by_bytes(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices covering about `size` bytes each of a string or binary column."""
    return slice_by_budget(pc.binary_length(column).fill_null(0).to_numpy(), size)


def split_batches(
    batches: Iterable[pa.RecordBatch], col_name: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying `slice_by_bytes` to `col_name`."""
    for batch in batches:
        for chunk in slice_by_bytes(batch[col_name], size):
            yield batch[chunk]
