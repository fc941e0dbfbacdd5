"""Language-agnostic document features for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa

from tabulary.llm import arrays
from tabulary.llm.arrays import Ragged, TextBuffer

_SENTENCE_ENDS = [ord(char) for char in ".!?…。！？"]


def extract_features(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute each text's features, keyed by name. Ratios with a zero denominator are 0."""
    texts = TextBuffer(column)
    char_classes = texts.kinds()
    word_starts, word_ends = texts.runs(char_classes != arrays.SPACE)
    words = texts.hashes(word_starts, word_ends)
    word_lengths = word_ends - word_starts
    line_starts, line_ends = texts.runs(texts.chars != ord("\n"))
    lines = texts.hashes(line_starts, line_ends)
    line_lengths = line_ends - line_starts
    char_counts = np.diff(texts.bounds) - 1

    def char_ratio(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(mask), texts.bounds)
        ) / char_counts.clip(1)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return words.reduce(np.add, values) / words.sizes.clip(1)

    def mean_over_lines(values: np.ndarray) -> np.ndarray:
        return lines.reduce(np.add, values) / lines.sizes.clip(1)

    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.bounds[:-1][words.sizes > 0]] = False
    mean_length = mean_over_words(word_lengths)
    return {
        "characters": char_counts,
        "words": words.sizes,
        "lines": lines.sizes,
        "upper_case_share": char_ratio(char_classes == arrays.UPPER),
        "digit_share": char_ratio(char_classes == arrays.DIGIT),
        "punctuation_share": char_ratio(char_classes == arrays.PUNCTUATION),
        "symbol_share": char_ratio(char_classes == arrays.SYMBOL),
        "visible_share": words.reduce(np.add, word_lengths) / char_counts.clip(1),
        "mean_word_length": mean_length,
        "word_length_variance": mean_over_words(word_lengths**2) - mean_length**2,
        "longest_word": words.reduce(np.maximum, word_lengths),
        "short_word_share": mean_over_words(word_lengths <= 3),
        "letterless_word_share": mean_over_words(
            np.minimum.reduceat(char_classes, word_starts) > arrays.LETTER
        ),
        "capitalised_word_share": mean_over_words(
            char_classes[word_starts] == arrays.UPPER
        ),
        "sentences_per_word": mean_over_words(
            np.isin(texts.chars[word_ends - 1], _SENTENCE_ENDS)
        ),
        "echoed_word_share": mean_over_words(repeats_previous),
        **_vocabulary_features(words),
        "repeated_2gram_share": _duplicate_ratio(arrays.hash_shingles(words, 2)),
        "repeated_5gram_share": _duplicate_ratio(arrays.hash_shingles(words, 5)),
        "repeated_line_share": _duplicate_ratio(lines),
        "mean_line_length": mean_over_lines(line_lengths),
        "finished_line_share": mean_over_lines(
            np.isin(texts.chars[line_ends - 1], _SENTENCE_ENDS)
        ),
    }


def feature_names() -> list[str]:
    """Return the feature names in the order `extract_features` produces them."""
    return list(extract_features(pa.array([""])))


def _duplicate_ratio(rows: Ragged) -> np.ndarray:
    _, is_first = arrays.sort_rows_and_mark_distinct(rows)
    return rows.reduce(np.add, ~is_first) / rows.sizes.clip(1)


def _vocabulary_features(words: Ragged) -> dict[str, np.ndarray]:
    sorted_words, is_first = arrays.sort_rows_and_mark_distinct(words)
    distinct_words = sorted_words.where(is_first)
    counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
    return {
        "distinct_word_share": distinct_words.sizes / words.sizes.clip(1),
        "commonest_word_share": distinct_words.reduce(np.maximum, counts)
        / words.sizes.clip(1),
    }
