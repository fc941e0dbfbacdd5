"""Detect the layout of a JSON chat record from its field paths, and extract its turns.

A path names a leaf of the record, with `[]` for every element of a list: `messages[].role`. The
hash of a record's sorted paths is its fingerprint, which selects a declared `ChatLayout`. Values
don't affect detection, and a record that matches no layout is reported rather than inferred.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import array_literal, bind_once

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

_PATH_SEGMENT_PATTERN = re.compile(r"\[]|[^.\[]+")


@dataclass(frozen=True)
class FieldMapping:
    """Maps fields to one fixed-role turn with a paragraph per value, or to none if all are null."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: Column) -> Column:
        """Extract this mapping's turns from a record."""

        def to_turns(values: Column) -> Column:
            text = F.array_join(F.array_remove(values, ""), "\n\n")
            return F.array_repeat(
                _build_turn(F.lit(self.role), text), F.least(F.size(values), F.lit(1))
            )

        return bind_once(
            F.concat(*(_extract_strings(record, path) for path in self.paths)), to_turns
        )


@dataclass(frozen=True)
class MessageMapping:
    """Maps each object at a path to one turn; the empty path refers to the record itself."""

    path: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        """The leaf paths that this mapping reads."""
        return tuple(
            f"{self.path}.{leaf}".lstrip(".") for leaf in (self.role, self.text)
        )

    def turns(self, record: Column) -> Column:
        """Extract this mapping's turns from a record."""
        pairs = chain(*self.role_names.items())
        role_map = F.create_map(*map(F.lit, pairs)).cast("map<string,string>")

        def to_turn(message: Column) -> Column:
            role, text = (
                F.array_join(_extract_strings(message, p), "")
                for p in (self.role, self.text)
            )
            return _build_turn(
                bind_once(
                    role, lambda raw_role: F.coalesce(role_map[raw_role], raw_role)
                ),
                text,
            )

        return F.transform(_extract_values(record, self.path), to_turn)


@dataclass(frozen=True)
class ChatLayout:
    """Defines how one record schema maps to turns.

    Attributes:
        name: The layout name reported in the output.
        parts: The mappings that produce its turns, in order.
        optional: Paths that may be absent, or present but unused.
    """

    name: str
    parts: tuple[FieldMapping | MessageMapping, ...]
    optional: tuple[str, ...] = ()

    def shapes(self) -> Iterator[list[str]]:
        """Yield every sorted list of paths that a record of this layout can have."""
        required = {path for mapping in self.parts for path in mapping.paths} - set(
            self.optional
        )
        for count in range(len(self.optional) + 1):
            for present in combinations(self.optional, count):
                yield sorted([*required, *present])


_SYSTEM_MAPPING = FieldMapping("system", ("system",))
# The layouts of common public instruction and chat datasets.
LAYOUTS = (
    ChatLayout("turn", (MessageMapping("", "role", "text"),)),
    ChatLayout(
        "messages",
        (_SYSTEM_MAPPING, MessageMapping("messages[]", "role", "content")),
        ("system", "prompt"),
    ),
    ChatLayout(
        "content_blocks",
        (_SYSTEM_MAPPING, MessageMapping("messages[]", "role", "content[].text")),
        ("system",),
    ),
    ChatLayout(
        "speakers",
        (
            _SYSTEM_MAPPING,
            MessageMapping(
                "conversations[]",
                "from",
                "value",
                {"human": "user", "gpt": "assistant"},
            ),
        ),
        ("system",),
    ),
    ChatLayout(
        "parts",
        (MessageMapping("contents[]", "role", "parts[].text", {"model": "assistant"}),),
    ),
    ChatLayout(
        "prompt",
        (
            _SYSTEM_MAPPING,
            FieldMapping("user", ("prompt",)),
            FieldMapping("assistant", ("completion", "response")),
        ),
        ("system", "completion", "response"),
    ),
    ChatLayout(
        "instruction",
        (
            _SYSTEM_MAPPING,
            FieldMapping("user", ("instruction", "input")),
            FieldMapping("assistant", ("output",)),
        ),
        ("system", "input", "output", "text"),
    ),
    ChatLayout(
        "instruction_with_context",
        (
            FieldMapping("user", ("instruction", "context")),
            FieldMapping("assistant", ("response",)),
        ),
        ("context",),
    ),
    ChatLayout(
        "question",
        (
            FieldMapping("system", ("system_prompt",)),
            FieldMapping("user", ("question",)),
            FieldMapping("assistant", ("answer", "response")),
        ),
        ("system_prompt", "answer", "response"),
    ),
)


def parse_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Parse the JSON `payload` of each record (`conv_id`, `position`) into canonical turns.

    Returns those two keys with `paths` (all of the record's, up to the maximum layout depth),
    `fingerprint`, `layout` and `turns` (role, text). The fingerprint covers only paths declared by
    a layout, so ids and other metadata don't affect it; if layouts share a fingerprint, the first
    is used. A null role or text becomes empty. Null, malformed and unrecognised payloads have a null
    layout and no turns, as do those with duplicate keys or over Spark's JSON parser size limits.
    """
    shapes = [(shape, layout.name) for layout in layouts for shape in layout.shapes()]
    known_paths = sorted({path for shape, _ in shapes for path in shape})
    max_depth = max(len(_PATH_SEGMENT_PATTERN.findall(path)) for path in known_paths)
    layout_names = array_literal((name for _, name in shapes), "string")
    known_fingerprints = F.array(
        *(_fingerprint(array_literal(shape, "string")) for shape, _ in shapes)
    )

    def detect_layout(paths: Column) -> Column:
        fingerprint = _fingerprint(
            F.array_intersect(paths, array_literal(known_paths, "string"))
        )
        layout = F.get(
            layout_names,
            (F.array_position(known_fingerprints, fingerprint) - 1).cast("int"),
        )
        return F.struct(
            paths.alias("paths"),
            fingerprint.alias("fingerprint"),
            layout.alias("layout"),
        )

    def extract_turns(layout: ChatLayout) -> Column:
        turns = F.concat(*(mapping.turns(F.col("record")) for mapping in layout.parts))
        return F.when(F.col("layout") == layout.name, turns)

    keys = "conv_id", "position"
    layout_info = bind_once(_field_paths(F.col("record"), max_depth), detect_layout)
    return (
        records.select(*keys, F.try_parse_json("payload").alias("record"))
        .select(*keys, "record", F.inline(F.array(layout_info)))
        .withColumn(
            "turns",
            F.coalesce(*map(extract_turns, layouts), F.array().cast(TURNS_SCHEMA)),
        )
        .drop("record")
    )


def count_by_layout(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Count `records` per `layout` and `paths`, to show which mappings are missing."""
    parsed_df = parse_turns(records, layouts)
    return parsed_df.groupBy("layout", "fingerprint", "paths").agg(
        F.count("*").alias("records")
    )


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.sort_array(paths), "\n"))


def _field_paths(record: Column, max_depth: int) -> Column:
    """Return the distinct leaf paths of a variant, traversing breadth-first up to `max_depth`."""

    def make_node(path: Column, value: Column) -> Column:
        return F.struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = F.transform(
            F.map_entries(value.try_cast("map<string,variant>")),
            lambda entry: make_node(
                F.concat_ws(".", path, entry["key"]), entry["value"]
            ),
        )
        elements = F.transform(
            value.try_cast("array<variant>"),
            lambda element: make_node(F.concat_ws("", path, F.lit("[]")), element),
        )
        return F.coalesce(
            fields, elements, F.array(make_node(path, F.lit(None).cast("variant")))
        )

    leaves = F.aggregate(
        F.array_repeat(F.lit(0), max_depth),
        F.array(make_node(F.lit(None).cast("string"), record)),
        lambda level, _: F.flatten(F.transform(level, expand_node)),
    )
    return F.sort_array(F.array_distinct(F.array_compact(leaves["path"])))


def _extract_values(record: Column, path: str) -> Column:
    """Return the values at a path as an array of variants."""

    def get_elements(value: Column) -> Column:
        return F.coalesce(
            value.try_cast("array<variant>"), F.array().cast("array<variant>")
        )

    def resolve_segment(values: Column, segment: str) -> Column:
        if segment == "[]":
            return F.flatten(F.transform(values, get_elements))
        return F.transform(
            values, lambda value: F.try_variant_get(value, f"$.{segment}", "variant")
        )

    values = F.array(record)
    for segment in _PATH_SEGMENT_PATTERN.findall(path):
        values = resolve_segment(values, segment)
    return values


def _extract_strings(record: Column, path: str) -> Column:
    return F.array_compact(_extract_values(record, path).try_cast("array<string>"))


def _build_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
