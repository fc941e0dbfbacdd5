"""Test the array helpers and tile assignment against pure Python references."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tabulary.llm import arrays
from tabulary.llm.arrays import Ragged, TextBuffer
from tabulary.llm.tiles import assign_tiles
from tests.llm.corpus import random_text, make_df

TEXTS = st.lists(st.none() | st.text("ab\0é😀 \n\xa0", max_size=30), max_size=6)


def split(texts):
    batch = TextBuffer(pa.array(texts, pa.string()))
    return batch.hashes(*batch.runs(batch.kinds() != arrays.SPACE))


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, width):
    pairs = set()
    for text, hashes in zip(
        texts, arrays.hash_shingles(split(texts), width), strict=True
    ):
        words = (text or "").split()
        starts = range(max(len(words) - width + 1, bool(words)))
        pairs |= set(
            zip((tuple(words[n : n + width]) for n in starts), hashes, strict=True)
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_word_hash_is_position_independent_in_long_text():
    text = random_text(0, 1_000)
    short_hashes, long_hashes = split([text, " ".join([text] * 900)])
    assert (long_hashes.reshape(900, -1) == short_hashes).all()


@given(st.lists(st.lists(st.integers(0, 5), max_size=5), min_size=1, max_size=5))
def test_ragged_binary_round_trip_and_row_wise_operations(rows):
    ragged = Ragged(
        np.array(sum(rows, []), np.uint32), arrays.offsets([len(row) for row in rows])
    )
    unpacked = Ragged.from_binary(ragged.to_binary()[1:], np.uint32)
    assert [row.tolist() for row in unpacked] == rows[1:]
    assert ragged.reduce(np.add, ragged.values).tolist() == [sum(row) for row in rows]
    assert [row.tolist() for row in arrays.distinct(ragged)] == [
        sorted({*row}) for row in rows
    ]


def test_tiles_are_bounded_cover_pairs_once_and_skip_hot_clique_pairs(spark):
    members = [(n, 1, 7 if n < 300 else None, 1) for n in range(350)] + [
        (0, 2, 7, 1),
        (1, 2, 8, 1),
    ]
    members_df = make_df(
        spark, "id long, group long, clique long, weight long", members
    )
    tiles = defaultdict(list)
    for row in assign_tiles(
        members_df.select("id", "group", "clique", "weight"), "id", 20
    ).collect():
        tiles[row.group, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        (group, *sorted((a.id, b.id)))
        for (group, low, high), tile in tiles.items()
        for a, b in combinations(tile, 2)
        if low == high or a.block != b.block
    )
    expected_pairs = [(1, a, b) for a, b in combinations(range(350), 2) if b >= 300] + [
        (2, 0, 1)
    ]
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) < 60
