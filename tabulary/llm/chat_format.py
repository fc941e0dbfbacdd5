"""Format chat records as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.functions.columns import bind_once
from tabulary.llm.chat_layouts import LAYOUTS, ChatLayout, parse_turns
from tabulary.llm.tables import semi_join, anti_join
from tabulary.scratch import stage


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `opening`, the percent-encoded role, a line feed, the escaped text and `closing`.

    Escaping doubles every backslash and inserts one after the first character of a marker, so
    message text can't open or close a turn, and unescaping restores the original. Each turn starts
    on a new line.
    """

    opening: str = "### "
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            len(marker) < 2 or "\\" in marker for marker in (self.opening, self.closing)
        ):
            raise ValueError("Markers need at least two characters and no backslash")
        overlaps = (
            self.closing.startswith(self.closing[n:])
            for n in range(1, len(self.closing))
        )
        if any(overlaps) or "\n" in self.opening + self.closing:
            raise ValueError(
                "Markers can't hold a line feed, nor the closing one overlap itself"
            )

    def escape(self, text: Column) -> Column:
        """Escape backslashes and turn markers in the text."""
        markers = (
            f"{re.escape(m[0])}(?={re.escape(m[1:])})"
            for m in (self.opening, self.closing)
        )
        needs_escaping = F.contains(text, F.lit("\\"))
        for marker in (self.opening, self.closing):
            needs_escaping |= F.contains(text, F.lit(marker))
        escaped = F.regexp_replace(text, "|".join([r"\\", *markers]), r"$0\\")
        return F.when(needs_escaping, escaped).otherwise(text)

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped by `escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) turns."""

        def parse_turn(segment: Column) -> Column:
            header = F.substring_index(segment, "\n", 1)
            role = F.url_decode(F.substr(header, F.lit(len(self.opening) + 1)))
            text = self.unescape(F.substr(segment, F.length(header) + 2))
            return F.struct(role.alias("role"), text.alias("text"))

        segments = F.split(formatted, re.escape(self.closing + "\n"))
        return F.transform(F.array_remove(segments, ""), parse_turn)

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def concat_spans(data: Column) -> Column:
            def extract_span(span: Column) -> Column:
                start = span["start_byte"].cast("int")
                end = span["end_byte"].cast("int")
                return self.unescape(
                    F.substring(data, start + 1, end - start).cast("string")
                )

            return F.array_join(F.transform(loss_spans, extract_span), "")

        return bind_once(formatted.cast("binary"), concat_spans)


def format_chats(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
    part_positions: int | None = None,
) -> DataFrame:
    """Format JSON records (`conv_id`, `position`, `payload`) of any known layout as training text.

    A record may hold a whole conversation or a single turn. Returns `conv_id`, `part`, `formatted`,
    `loss_spans` (zero-based, end-exclusive offsets of the trained roles' text, in code points and
    in UTF-8 bytes), the matched `layouts`, and `n_unmapped`, the number of records matching none.

    By default a conversation is one row, `part` 0, and so must fit in one task. If it might not,
    set `part_positions` to split it into parts of that many positions, each shuffled separately.

    Records are ordered by position, nulls last, with ties broken by their turns. Duplicate records
    are all rendered, and records with a null `conv_id` form one conversation.
    """
    turns_df = parse_turns(records, layouts).select(
        "conv_id",
        _part_index(part_positions).alias("part"),
        "position",
        "layout",
        # A single turn is its own tie-breaker; the hash keeps a multi-turn record's turns together.
        F.when(F.size("turns") > 1, F.xxhash64("turns")).alias("record"),
        F.posexplode_outer("turns").alias("number", "turn"),
    )
    role = F.col("turn.role")
    rendered_df = turns_df.select(
        *turns_df.columns[:-1],
        role.isin(*template.trained_roles).alias("trained"),
        F.concat(F.lit(template.opening), F.url_encode(role), F.lit("\n")).alias(
            "header"
        ),
        template.escape(F.col("turn.text")).alias("body"),
    )

    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(F.asc_nulls_last("position"), "record", "number", "header", "body")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    footer = F.lit(template.closing + "\n")
    bounds = []
    for unit, size in (("", F.length), ("_byte", F.octet_length)):
        end = F.sum(size("header") + size("body") + size(footer)).over(
            running_window
        ) - size(footer)
        bounds += [(end - size("body")).alias(f"start{unit}"), end.alias(f"end{unit}")]
    segment = F.struct("span.end", F.concat("header", "body", footer).alias("text"))
    loss_span = F.when(F.col("trained"), F.col("span"))
    return (
        rendered_df.withColumn("span", F.struct(*bounds))
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(F.sort_array(F.collect_list(segment))["text"], "").alias(
                "formatted"
            ),
            F.sort_array(F.collect_list(loss_span)).alias("loss_spans"),
            F.sort_array(F.collect_set("layout")).alias("layouts"),
            F.count_if(F.col("layout").isNull()).alias("n_unmapped"),
        )
    )


def chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests using only the text and loss mask from `format_chats`.

    `turns_sha256` covers role, line feed, text and line feed of every turn, and `loss_sha256` the
    unescaped text of the loss spans. Compare them with the source to verify lossless formatting.
    """
    return _parse_formatted_chats(chats, template).select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def conversation_digests(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
    part_positions: int = 4_096,
) -> DataFrame:
    """Compute `chat_digests` for whole conversations without collecting their parts into one row.

    Parts of `part_positions` positions are formatted and parsed in separate tasks. SHA-256 is
    sequential and Spark's implementation isn't incremental, so each multi-part conversation is then
    streamed, in order, through one Python task. Single-part conversations stay in the JVM.

    Records of one conversation that share a position, or have none, are always in the same part.
    """
    # Wrap in a struct so that min and max don't ignore the null part.
    part = F.struct(_part_index(part_positions).alias("part"))
    flagged_df = records.groupBy("conv_id").agg(
        (F.min(part) != F.max(part)).alias("is_cut")
    )
    multipart_ids_df = stage(
        flagged_df.where("is_cut").select("conv_id"), "cut_conversations"
    )
    has_multipart = not multipart_ids_df.isEmpty()
    single_part_df = anti_join(records, multipart_ids_df) if has_multipart else records
    digests_df = chat_digests(
        format_chats(single_part_df, template, layouts, part_positions), template
    )
    if not has_multipart:
        return digests_df
    parts_df = format_chats(
        semi_join(records, multipart_ids_df), template, layouts, part_positions
    )
    return digests_df.union(
        _parse_formatted_chats(parts_df, template)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("part"))
        .mapInArrow(_digest_in_order, digests_df.schema)
    )


def _part_index(part_positions: int | None) -> Column:
    return (
        F.floor(F.col("position") / part_positions)
        if part_positions
        else F.lit(0).cast("long")
    )


def _parse_formatted_chats(chats: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse each formatted part into its counts and the two texts to be hashed."""
    parsed_df = chats.select(
        "conv_id",
        "part",
        template.parse(F.col("formatted")).alias("turns"),
        template.masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("said"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.col("loss").cast("binary").alias("loss"),
        "formatted_chars",
    )


def _digest_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate parsed parts, sorted by conversation and part, into one row per conversation."""
    rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
    for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = Counter()
        for part in (row.to_pylist()[0] for row in parts):
            turns_hash.update(part["said"])
            loss_hash.update(part["loss"])
            totals.update(
                {
                    name: part[name]
                    for name in ("n_turns", "loss_chars", "formatted_chars")
                }
            )
        yield pa.record_batch(
            {
                "conv_id": conv_id,
                "n_turns": [totals["n_turns"]],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [totals["loss_chars"]],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [totals["formatted_chars"]],
            }
        )
