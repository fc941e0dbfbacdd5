"""Tests for chat layouts and templates. All conversations are synthetic."""

import hashlib
import json
import random

import pytest

from tabulary.llm import jobs
from tabulary.llm.chat_format import (
    ChatTemplate,
    chat_digests,
    conversation_digests,
    format_chats,
)
from tabulary.llm.chat_layouts import parse_turns, count_by_layout
from tests.llm.corpus import random_text, make_df
from tests.support import get_executed_plan, collect_sorted_tuples

EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_conversations_df(spark, rows):
    rows = [
        (*keys, json.dumps(body) if isinstance(body, dict) else body)
        for *keys, body in rows
    ]
    return make_df(spark, "conv_id long, position long, payload string", rows)


def make_messages_payload(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_detects_layout_from_field_paths_ignoring_order_and_metadata(spark):
    blocks = [{"type": "text", "text": "Q"}, {"type": "text", "text": "?"}]
    speakers = [
        {"from": "human", "value": "Q"},
        {"value": "A", "from": "gpt", "weight": 1},
    ]
    parts = [
        {"role": r, "parts": [{"text": t}]} for r, t in (("user", "Q"), ("model", "A"))
    ]
    cases = [
        ({"text": None, "role": None}, "turn", [("", "")]),
        (
            {"meta": {"prompt": [1]}, **make_messages_payload(EXCHANGE)},
            "messages",
            EXCHANGE,
        ),
        (
            {"system": "S", **make_messages_payload(EXCHANGE)},
            "messages",
            [("system", "S"), *EXCHANGE],
        ),
        (make_messages_payload([("user", blocks)]), "content_blocks", [("user", "Q?")]),
        ({"conversations": speakers, "id": 7}, "speakers", EXCHANGE),
        ({"contents": parts}, "parts", EXCHANGE),
        ({"completion": "A", "prompt": "Q", "system": None}, "prompt", EXCHANGE),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        ({"instruction": "Q", "input": "x"}, "instruction", [("user", "Q\n\nx")]),
        ({"instruction": "Q", "response": "A"}, "instruction_with_context", EXCHANGE),
        (
            {"question": "Q", "answer": 42},
            "question",
            [("user", "Q"), ("assistant", "42")],
        ),
        ({"prompt": "Q", "instruction": "which?"}, None, []),
        ({"dialogue": [{"who": "x"}]}, None, []),
        ('{"prompt": "cut', None, []),
        ("[1]", None, []),
        (None, None, []),
    ]
    input_df = make_conversations_df(
        spark, [(n, 0, body) for n, (body, _, _) in enumerate(cases)]
    )
    parsed_df = parse_turns(input_df).select("conv_id", "layout", "turns")
    assert collect_sorted_tuples(parsed_df) == [
        (n, layout, turns) for n, (_, layout, turns) in enumerate(cases)
    ]
    unmapped_df = (
        count_by_layout(input_df).where("layout IS NULL").select("paths", "records")
    )
    assert (["dialogue[].who"], 1) in collect_sorted_tuples(unmapped_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>")]
)
def test_adversarial_and_long_texts_round_trip(spark, template):
    rng = random.Random(1)
    markers = [template.opening, template.closing]
    fragments = [
        *markers,
        *(m[:3] for m in markers),
        *(m[3:] for m in markers),
        *"\\\\#\n é😀$%+",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(150)
    ]
    chats += [
        [("assistant", random_text(0, 200_000))],
        [("assistant", f"é{n}") for n in range(5_000)],
    ]
    input_df = make_conversations_df(
        spark, [(n, 0, make_messages_payload(turns)) for n, turns in enumerate(chats)]
    )
    formatted_df = format_chats(input_df, template)
    rows = sorted(formatted_df.collect())
    digest_rows = collect_sorted_tuples(chat_digests(formatted_df, template))
    for turns, row, digests in zip(chats, rows, digest_rows, strict=True):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        assert digests[1:] == (
            len(turns),
            turns_digest,
            len(loss_text),
            sha256(loss_text),
            len(row.formatted),
        )
        assert [row.formatted.count(marker) for marker in markers] == [len(turns)] * 2
        formatted_bytes = row.formatted.encode()
        for span in row.loss_spans:
            decoded_span = formatted_bytes[span.start_byte : span.end_byte].decode()
            assert decoded_span == row.formatted[span.start : span.end]


def test_handles_nulls_ties_duplicates_and_unmapped_records(spark):
    def make_turn(role, text):
        return {"role": role, "text": text}

    rows = [
        (1, None, make_turn("assistant", "last")),
        (1, 2, make_turn("user", "b")),
        (1, 2, make_turn("user", "a")),
        (1, 2, make_turn("user", "a")),
        (1, 0, make_turn(None, None)),
        (1, 1, "broken"),
        (None, 0, {"prompt": "Q"}),
        (2, 0, None),
    ]
    formatted_df = format_chats(make_conversations_df(spark, rows))
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", "last"),
    ]
    assert collect_sorted_tuples(
        formatted_df.select("conv_id", "formatted", "loss_spans.start", "n_unmapped")
    ) == [
        (None, "### user\nQ</turn>\n", [], 0),
        (
            1,
            "".join(f"### {role}\n{text}</turn>\n" for role, text in expected_turns),
            [81],
            1,
        ),
        (2, "", [], 1),
    ]
    assert chat_digests(format_chats(make_conversations_df(spark, []))).collect() == []


def test_splits_conversations_into_parts_without_python_udfs(spark, sample_dir):
    parts_df = jobs.format_conversations(spark, sample_dir, part_turns=2)
    assert not any(
        keyword in get_executed_plan(parts_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    turn_counts = [row.n_turns for row in chat_digests(parts_df).collect()]
    assert max(turn_counts) == 2
    assert (
        sum(turn_counts)
        == spark.read.parquet(f"{sample_dir}/conversations.parquet").count()
    )


def test_chunked_digests_match_full_conversation_digests(spark):
    positions_by_conv = {
        1: [*range(-2, 9_000), 4_096, None],
        None: [0, 5_000],
        2: [0, None],
        3: [0, 1],
    }
    rows = [
        (
            conv_id,
            position,
            {"role": ("user", "assistant")[n % 2], "text": f"é</turn>{n}"},
        )
        for conv_id, positions in positions_by_conv.items()
        for n, position in enumerate(positions)
    ]
    input_df = make_conversations_df(
        spark, [*reversed(rows), (4, 0, "broken"), (4, 9_000, None)]
    )
    digests_df = conversation_digests(input_df)
    assert collect_sorted_tuples(digests_df) == collect_sorted_tuples(
        chat_digests(format_chats(input_df))
    )
    assert "Arrow" not in get_executed_plan(
        conversation_digests(input_df.where("conv_id = 3"))
    )


@pytest.mark.parametrize("closing", ["x", "a\\b", "abab", "</t>\n"])
def test_rejects_unescapable_marker(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
