"""Test that chunked BPE encoding matches the tokenizers library's ids for the full text."""

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabulary.llm import bpe, jobs
from tabulary.llm.tables import broadcast_model
from tests.llm.corpus import read_column_by_id, make_documents_df, random_text, make_df
from tests.support import get_sample_folder, collect_sorted_tuples

# Synthetic fragments that hit special cases in normalisation, pre-tokenization or BPE merging.
TEXT_FRAGMENTS = [
    "a",
    "aaaa",
    "the",
    " ",
    " ",
    "\n",
    "'s",
    "'",
    "ll",
    "!",
    "1",
    "234",
    "é",
    "Σ",
    "😀",
    "東京",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "\xa0",
    "\x1c",
    "\x85",
    "\0",
    "\u0130",
    "\u212b",
    "\ufb01",
]
TEXT_FRAGMENTS += ["\u0301", "\u0323", "\u0344", "\u1100", "\u1161", "\u11a8"]
PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)


def get_tokenizer_path(filename):
    return str(Path(jobs.default_tokenizer()).with_name(filename))


def encode_and_decode(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return len(ids), np.array(ids, "<u4").tobytes(), decoded


@PARAMETRIZE_TOKENIZERS
def test_concatenated_chunks_match_full_encoding_for_any_split(name):
    codec = bpe.Codec(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    for _ in range(300):
        fragments = rng.sample(TEXT_FRAGMENTS, rng.choice([1, 2, 3, 8, 25]))
        text = "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 1, 2, 70]) for _ in range(50)
        )
        chunk_size = rng.choice([7, 100, 171, 256])
        chunks = [
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        ]
        _, ids = codec.concatenate([(chunk, codec.encode(chunk)) for chunk in chunks])
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_chunk_boundary_in_long_word_reencodes_only_a_small_window(monkeypatch):
    codec = bpe.Codec(jobs.default_tokenizer())
    word = random_text(0, 4_000).replace(" ", "")
    expected_ids = codec.encode(word)
    encode = codec.encode
    lengths = []
    chunks = [(half, encode(half)) for half in (word[:9_001], word[9_001:])]
    monkeypatch.setattr(
        codec, "encode", lambda text: lengths.append(len(text)) or encode(text)
    )
    assert (codec.concatenate(chunks)[1] == expected_ids).all() and max(lengths) <= 256


@PARAMETRIZE_TOKENIZERS
def test_encodes_and_decodes_edge_case_rows(spark, name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    codec = bpe.load_codec(spark, get_tokenizer_path(name))
    mixed_text = "".join(random.Random(0).choices(TEXT_FRAGMENTS, k=9_000))
    rows = [
        (0, None),
        (1, ""),
        (2, " " * 9_000),
        (3, random_text(0, 60_000)),
        (4, "a😀" * 9_000),
    ]
    rows += [
        (None, mixed_text),
        (5, mixed_text),
        (5, mixed_text),
        (5, mixed_text[::-1]),
        (6, "It's"),
        (6, "It's"),
    ]
    encoded_df = bpe.encode_documents(
        make_documents_df(spark, rows), codec, leaf_chars=4_000
    )
    expected = [(doc_id, *encode_and_decode(tokenizer, text)) for doc_id, text in rows]
    decoded_df = bpe.decode_documents(encoded_df, codec)
    assert sorted(collect_sorted_tuples(decoded_df), key=str) == sorted(
        expected, key=str
    )
    empty_df = bpe.encode_documents(make_documents_df(spark, []), codec)
    assert bpe.decode_documents(empty_df, codec).collect() == []
    invalid_df = make_df(spark, "token_ids binary", [(None,), (b"\xff" * 4,)])
    assert collect_sorted_tuples(
        bpe.decode_documents(invalid_df, codec).select("decoded")
    ) == [("",), ("",)]


def test_token_ids_do_not_accumulate_in_worker_memory(spark):
    class MemoryProbeCodec:
        """Fake codec that reports its process's Arrow allocation in MiB as token ids."""

        def encode(self, text):
            return np.full(len(text), pa.total_allocated_bytes() >> 20, "<u4")

    docs_df = spark.range(2_000, numPartitions=1).selectExpr(
        "id doc_id", "rpad(id, 8000) text"
    )
    encoded_df = bpe.encode_documents(
        docs_df, broadcast_model(spark, MemoryProbeCodec())
    )
    samples = collect_sorted_tuples(encoded_df.selectExpr("substring(token_ids, 1, 4)"))
    allocated_mib = [int.from_bytes(sample, "little") for (sample,) in samples]
    assert len(allocated_mib) == 2_000 and max(allocated_mib) - min(allocated_mib) < 8


def test_token_digests_match_reference_on_sample_data(spark):
    data_dir = get_sample_folder("sf0.01")
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    expected = []
    for doc_id, text in sorted(
        read_column_by_id(data_dir, "documents", "text").items()
    ):
        n_tokens, ids, decoded = encode_and_decode(tokenizer, text)
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode()))
        expected.append((doc_id, n_tokens, *digests))
    assert collect_sorted_tuples(jobs.token_digests(spark, data_dir)) == expected
