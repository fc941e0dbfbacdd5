"""A locality-sensitive hashing (LSH) index for near-duplicate word sequences inside longer ones.

The CGK embedding of Chakraborty, Goldenberg and Koucký (2016) is a random walk over a sequence:
each step emits the current word, and a random bit derived from that word and the step number decides
whether to advance. Walks over two similar sequences diverge at an edit and soon realign, so a small
edit distance means a small Hamming distance between the outputs. Sampling a few output positions
then gives a hash key on which similar sequences are likely to collide.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from tabulary.llm import arrays
from tabulary.llm.arrays import GOLDEN_GAMMA, Ragged

_WALKS_PER_TABLE = 2
_KEYS_PER_WALK = 8
_POSITIONS_PER_KEY = 4
_SIZE_SPREAD = 1.25
_TRIALS = 300
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds and index parameters for near-duplicate search.

    Attributes:
        edit_percent: Maximum word insertions, deletions and substitutions, as a percentage of the
            item's word count.
        min_words: Items with fewer alphanumeric runs that are also under `min_chars` would match
            any text by chance. They are skipped, and a warning reports how many.
        recall: Target recall for near-duplicates at the maximum edit distance. Exact matches are
            always found.
        max_tables: Maximum hash tables per length bucket; a warning is issued if `recall` needs more.
        seed: Random seed for the walks and the sampled positions.
        min_chars: Minimum alphanumeric characters for an item under `min_words` to be searched for.
            Wide characters, as in Chinese, count twice.
    """

    edit_percent: int = 15
    min_words: int = 5
    recall: float = 0.98
    max_tables: int = 128
    seed: int = 0
    min_chars: int = 20

    def edits(self, n_words: int) -> int:
        """Return the maximum edit distance allowed for an item of `n_words` words."""
        return n_words * self.edit_percent // 100


def embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the CGK embeddings of rows of word hashes, indexed by (step, walk, window).

    `multipliers` holds an odd number per step and walk; the top bit of its product with a word
    decides whether to advance. A walk that passes the end of its window emits zeros from then on.
    """
    n_windows, width = windows.shape
    words = np.pad(windows, ((0, 0), (0, 1))).ravel()
    positions = np.tile(np.arange(n_windows) * (width + 1), (multipliers.shape[1], 1))
    outputs = np.empty((*multipliers.shape, n_windows), np.uint64)
    for output, step_multipliers in zip(outputs, multipliers[:, :, None]):
        words.take(positions, out=output, mode="clip")
        positions += ((output * step_multipliers) >> np.uint64(63)).view(np.int64)
    return outputs


class _LshTable:
    """A hash table that keys items on sampled output positions of a few random walks."""

    def __init__(
        self, windows: np.ndarray, item_ids: np.ndarray, rng: np.random.Generator
    ):
        # A walk advances every other step on average, so later steps would mostly be padding.
        n_steps = 2 * windows.shape[1]
        self._moves = rng.integers(
            1 << 64, size=(n_steps, _WALKS_PER_TABLE), dtype=np.uint64
        )
        self._moves |= np.uint64(1)
        self._walks = np.repeat(np.arange(_WALKS_PER_TABLE), _KEYS_PER_WALK)
        shuffled = rng.random((n_steps, len(self._walks))).argsort(axis=0)
        self._positions = shuffled[:_POSITIONS_PER_KEY]
        keys = self._hash(windows)
        order = keys.argsort()
        self._keys, counts = np.unique(keys, return_counts=True)
        self._items = Ragged(
            item_ids[order % len(item_ids)].astype(np.int32), arrays.offsets(counts)
        )

    def _hash(self, windows: np.ndarray) -> np.ndarray:
        embeddings = embed(windows, self._moves)
        keys = np.arange(len(self._walks), dtype=np.uint64)[:, None]
        for positions in self._positions:
            keys = keys * GOLDEN_GAMMA + embeddings[positions, self._walks]
        return keys.ravel()

    def collisions(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window index, item id) pairs that share a hash key."""
        buckets = arrays.find_sorted(self._keys, self._hash(windows))
        hits = np.flatnonzero(buckets >= 0)
        starts = self._items.bounds[buckets[hits]]
        sizes = self._items.bounds[buckets[hits] + 1] - starts
        item_ids = self._items.values[arrays.concat_ranges(starts, sizes)]
        return np.repeat(hits % len(windows), sizes), item_ids


@dataclass
class _LengthBucket:
    """A group of items of similar length that share a window width and hash tables."""

    width: int
    edits: int
    tables: list[_LshTable] = field(default_factory=list)


class EditIndex:
    """An LSH index over items (rows of word hashes), with enough tables for the target recall."""

    def __init__(self, items: Ragged, settings: MatchSettings):
        self._items, self._matching = items, settings
        self._pair_bits = max(16, (16 * len(items.values)).bit_length())
        self._known_pairs = np.zeros(1 << self._pair_bits, bool)
        self._known_pairs[self._pair_slots(items.values)] = True
        self._classes = []
        sizes = items.sizes
        pending = sizes > 0
        while pending.any():
            item_ids = np.flatnonzero(
                pending & (sizes <= _SIZE_SPREAD * sizes[pending].min())
            )
            self._classes.append(self._build_class(item_ids))
            pending[item_ids] = False

    def matches(self, texts: Ragged) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text id, item id, edits, start, end) for the best match of each item in each text.

        Start and end are word offsets into `texts.values`.
        """
        for bucket in self._classes:
            candidates = self._candidates(texts, bucket, bucket.tables)
            group_starts = np.flatnonzero(
                np.diff(candidates[:, :2], axis=0, prepend=-1).any(axis=1)
            )
            for group in np.split(candidates, group_starts)[1:]:
                text_id, item_id, _ = group[0]
                if best_match := self._verify(
                    texts, text_id, self._items[item_id], group[:, 2]
                ):
                    yield text_id, item_id, *best_match

    def _build_class(self, item_ids: np.ndarray) -> _LengthBucket:
        """Build a length bucket, adding tables until maximally edited samples reach target recall."""
        settings = self._matching
        bounds = self._items.bounds
        sizes = self._items.sizes[item_ids]
        width = int(sizes.min())
        bucket = _LengthBucket(width, settings.edits(int(sizes.max())))
        rng = np.random.default_rng([settings.seed, width])
        # Items longer than the window are indexed by prefix and suffix, which covers them fully.
        starts = np.unique([bounds[item_ids], bounds[item_ids + 1] - width])
        window_item_ids = np.searchsorted(bounds, starts, side="right") - 1
        windows = self._items.values[starts[:, None] + np.arange(width)]

        missed = [
            (item_id, self._edited(item_id, rng))
            for item_id in rng.choice(item_ids, _TRIALS)
        ]
        for _ in range(settings.max_tables):
            bucket.tables.append(_LshTable(windows, window_item_ids, rng))
            samples = [sample for _, sample in missed]
            trials = Ragged(
                np.concatenate(samples), arrays.offsets([len(s) for s in samples])
            )
            candidates = self._candidates(trials, bucket, bucket.tables[-1:])
            candidates = set(map(tuple, candidates[:, :2].tolist()))
            missed = [
                trial
                for row, trial in enumerate(missed)
                if (row, trial[0]) not in candidates
            ]
            if len(missed) <= (1 - settings.recall) * _TRIALS:
                return bucket
        recall = 1 - len(missed) / _TRIALS
        warnings.warn(
            f"Recall is only {recall:.2f} for items of {width} words", stacklevel=2
        )
        return bucket

    def _edited(self, item_id: int, rng: np.random.Generator) -> np.ndarray:
        """Return an item with the maximum number of random edits, padded with random words."""
        words = self._items[item_id].tolist()
        n_edits = self._matching.edits(len(words))
        noise_words = rng.integers(1, 1 << 63, size=3 * n_edits).tolist()
        for noise_word, edit_type in zip(noise_words, rng.integers(3, size=n_edits)):
            position = rng.integers(len(words))
            words[position : position + 1] = (
                [],
                [noise_word],
                [noise_word, words[position]],
            )[edit_type]
        return np.array(
            noise_words[n_edits : 2 * n_edits] + words + noise_words[2 * n_edits :],
            np.uint64,
        )

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        return (
            (words[:-1] * GOLDEN_GAMMA + words[1:]) >> np.uint64(64 - self._pair_bits)
        ).view(np.int64)

    def _window_starts(self, texts: Ragged, bucket: _LengthBucket) -> np.ndarray:
        """Return the start offsets of the sliding windows that share enough bigrams with the items.

        An edit changes at most two bigrams, so the window at the start of a match always passes
        this prefilter, while windows that can't match skip the embedding.
        """
        n_bigrams = bucket.width - 1
        min_hits = n_bigrams - 2 * bucket.edits
        is_hit = np.pad(
            self._known_pairs[self._pair_slots(texts.values)], (1, n_bigrams)
        )
        cum_hits = np.cumsum(is_hit, dtype=np.int32)
        n_words = len(texts.values)
        starts = np.flatnonzero(
            cum_hits[n_bigrams : n_bigrams + n_words] - cum_hits[:n_words] >= min_hits
        )
        last = texts.bounds[np.searchsorted(texts.bounds, starts, side="right")] - 1
        return starts[
            cum_hits[np.minimum(starts + n_bigrams, last)] - cum_hits[starts]
            >= min_hits
        ]

    def _candidates(
        self, texts: Ragged, bucket: _LengthBucket, tables: list[_LshTable]
    ):
        """Return sorted, distinct (text id, item id, window start) rows that collide in any table."""
        width = bucket.width
        candidates = [np.empty(0, np.int64)]
        starts = self._window_starts(texts, bucket)
        for batch in arrays.slice_by_budget(
            np.full(len(starts), width), _WORDS_PER_BATCH
        ):
            positions = starts[batch, None] + np.arange(width)
            ends = texts.bounds[
                np.searchsorted(texts.bounds, starts[batch], side="right")
            ]
            windows = texts.values.take(positions, mode="clip") * (
                positions < ends[:, None]
            )
            for table in tables:
                window_indices, item_ids = table.collisions(windows)
                candidates.append(
                    np.unique(
                        item_ids.astype(np.int64) << 32 | starts[batch][window_indices]
                    )
                )
        item_ids, starts = np.divmod(np.unique(np.concatenate(candidates)), 1 << 32)
        return np.column_stack(
            [np.searchsorted(texts.bounds, starts, "right") - 1, item_ids, starts]
        )

    def _verify(
        self, texts: Ragged, text_id: int, item: np.ndarray, starts: np.ndarray
    ):
        """Return the exact (edits, start, end) of the best match near the window starts, or None."""
        best = None
        max_edits = self._matching.edits(len(item))
        item_len = len(item)
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > 3 * item_len) + 1
        ):
            offset = max(cluster[0] - item_len, texts.bounds[text_id])
            region = texts.values[
                offset : min(cluster[-1] + 2 * item_len, texts.bounds[text_id + 1])
            ]
            if region_match := find_best_match_end(item, region, max_edits):
                edits, end = region_match
                _, length = find_best_match_end(
                    item[::-1], region[:end][::-1][: item_len + edits], edits
                )
                best = (edits, offset + end - length, offset + end)
                max_edits = edits - 1
        return best


def find_best_match_end(
    item: np.ndarray, text: np.ndarray, max_edits: int
) -> tuple[int, int] | None:
    """Return the minimum edit distance from `item` to a span of `text`, and the first such span's end.

    Returns None if that distance exceeds `max_edits`.
    """
    positions = np.arange(len(text) + 1)
    row = np.zeros_like(positions)
    for word in item:
        row[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row[0] += 1
        row = np.minimum.accumulate(row - positions) + positions
        if row.min() > max_edits:
            return None
    return int(row.min()), int(row.argmin())
