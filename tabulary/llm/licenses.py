"""Detect license statements with ordered signature rules, in one pass without a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulary.functions.columns import array_literal, bind_once
from tabulary.llm.license_signatures import SIGNATURES, Signature
from tabulary.llm.tables import sanitize_text

# Runs of digits, lower-case ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_SCHEMA = """struct<priority: int, label: string, keywords: array<string>, pattern: string,
    confidence: double, is_base: boolean>"""


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Find the license statements in each row's text.

    Returns `doc_id`, `n_words`, and two arrays of (`start`, `end`, `priority`, `label`,
    `confidence`, `is_base`) in text order, with zero-based word offsets and an exclusive end:
    `detections` has every match, and `findings` the labelled ones left after suppression. Matches
    inside a longer match are suppressed first, then those overlapping a higher-priority match.

    A rule runs only on texts that contain one of its keywords, so most texts skip every rule. A
    null or empty text has no words and no detections. Duplicate rows are scanned independently.
    """
    rules = array_literal(
        (
            rule._asdict()
            | {"priority": priority, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
            for priority, rule in enumerate(signatures)
        ),
        _RULE_SCHEMA,
    )
    distinct_keywords = sorted({word for rule in signatures for word in rule.keywords})
    keywords = array_literal(distinct_keywords, "string")

    def prefilter_rules(found_keywords: Column) -> Column:
        candidates = F.when(F.size(found_keywords) > 0, rules).otherwise(
            F.slice(rules, 1, 0)
        )
        return F.filter(
            candidates, lambda rule: F.arrays_overlap(rule["keywords"], found_keywords)
        )

    def scan_words(words: Column) -> Column:
        active_rules = bind_once(F.array_intersect(words, keywords), prefilter_rules)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            bind_once(active_rules, lambda active: _match_rules(words, active)).alias(
                "detections"
            ),
        )

    words = F.regexp_extract_all(_lower_case(sanitize_text()), F.lit(WORD_PATTERN), 0)
    unsuppressed = _suppress_overlaps(
        _suppress_overlaps(F.col("detections"), _encloses), _outranks
    )
    return docs.select(
        "doc_id", F.inline(F.array(bind_once(words, scan_words)))
    ).withColumn(
        "findings", F.filter(unsuppressed, lambda finding: finding["label"].isNotNull())
    )


def license_summary(scans: DataFrame) -> DataFrame:
    """Flatten `scan_licenses` to labels, a score, and the count and range of base phrase matches.

    `base_labels` come from all matches of base phrases, and `labels` adds the labels in `findings`.
    `score` is the highest confidence among these matches, or 0 if there are none.
    """

    def concat_labels(col_name: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(col_name)["label"])), ","
        )

    return (
        scans.withColumn(
            "base", F.filter("detections", lambda detection: detection["is_base"])
        )
        .withColumn("reported", F.concat("base", "findings"))
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").cast("long").alias("first_word"),
            F.array_max("base.start").cast("long").alias("last_word"),
            concat_labels("base").alias("base_labels"),
            concat_labels("reported").alias("labels"),
            F.coalesce(F.array_max("reported.confidence"), F.lit(0.0)).alias("score"),
        )
    )


def _lower_case(text: Column) -> Column:
    """Lower-case text, masking the dotted I and Kelvin sign first so that only A-Z map to a-z."""
    for char in "\u0130\u212a":
        text = F.replace(text, F.lit(char), F.lit("\ufffd"))
    return F.lower(text)


def _match_rules(words: Column, rules: Column) -> Column:
    """Return all rule matches, sorted by position."""

    def find_matches(text: Column, rule: Column) -> Column:
        def build_detection(start: Column, end: Column) -> Column:
            fields = (
                rule[name].alias(name) for name in ("priority", "label", "confidence")
            )
            is_base = rule["is_base"].alias("is_base")
            return F.struct(
                start.alias("start"), (end + 1).alias("end"), *fields, is_base
            )

        def find_offsets(marked_words: Column, marker: str) -> Column:
            offsets = F.transform(
                marked_words, lambda word, i: F.when(word.contains(marker), i)
            )
            return F.array_compact(offsets)

        # Words never contain angle brackets, so these can safely delimit each match.
        marked_words = F.split(
            F.regexp_replace(text, rule["pattern"], F.lit("<$0>")), " "
        )
        return bind_once(
            marked_words,
            lambda m: F.zip_with(
                find_offsets(m, "<"), find_offsets(m, ">"), build_detection
            ),
        )

    def find_all_matches(text: Column) -> Column:
        matching_rules = F.filter(
            rules, lambda rule: F.regexp_like(text, rule["pattern"])
        )
        return F.sort_array(
            F.flatten(
                F.transform(matching_rules, lambda rule: find_matches(text, rule))
            )
        )

    return bind_once(
        F.when(F.size(rules) > 0, F.array_join(words, " ")), find_all_matches
    )


def _encloses(rival: Column, own: Column) -> Column:
    is_longer = rival["end"] - rival["start"] > own["end"] - own["start"]
    return (rival["start"] <= own["start"]) & (own["end"] <= rival["end"]) & is_longer


def _outranks(rival: Column, own: Column) -> Column:
    overlaps = (rival["start"] < own["end"]) & (own["start"] < rival["end"])
    return overlaps & (rival["priority"] < own["priority"])


def _suppress_overlaps(
    detections: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Filter sorted detections, dropping those suppressed by an overlapping detection.

    A rule starts at most one match per word, so overlapping detections are at most (number of
    rules * longest match) array positions apart. Checking only that window keeps the cost linear,
    even for a text with many license notices.
    """

    def filter_in_window(matches: Column, radius: Column) -> Column:
        def is_unsuppressed(own: Column, index: Column) -> Column:
            window = F.slice(
                matches, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return ~F.exists(window, lambda rival: suppresses(rival, own))

        return F.filter(matches, is_unsuppressed)

    def apply_suppression(matches: Column) -> Column:
        max_length = F.array_max(F.transform(matches, lambda m: m["end"] - m["start"]))
        window_radius = F.size(F.array_distinct(matches["priority"])) * max_length
        return bind_once(
            window_radius, lambda radius: filter_in_window(matches, radius)
        )

    return bind_once(detections, apply_suppression)
