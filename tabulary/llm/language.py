"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features include affixes, character n-grams and lexicon membership. Each document has only one
label, so transitions are learned from synthetic code-switched sequences, built by concatenating
word spans from different documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulary.llm import arrays
from tabulary.llm.arrays import GOLDEN_GAMMA, Ragged, TextBuffer
from tabulary.llm.crf import ChainMarginals
from tabulary.llm.tables import map_texts, broadcast_model, sanitize_text

UNDETERMINED = "und"

_FEATURE_HASH_BITS = 17
_MAX_AFFIX_LENGTH = 4
_MAX_NGRAM_LENGTH = 3
_LEXICON_WORDS = 2_000
_LEXICON_MIN_COUNT = 3
_PASSAGE_CHARS = 300
_MEAN_RUN_WORDS = 24
_WORDS_PER_STEP = 4_096
_MIN_TRAINING_STEPS = 40
_LEARNING_RATE = 0.15
_TRANSITION_LEARNING_RATE = 1.0
_PREDICTION_SCHEMA = """struct<lang_pred: string, score: double, n_words: long,
    spans: array<struct<start: long, end: long, lang: string>>>"""


class _Words:
    """Offsets and hashes of the words (lowercased runs of letters) in a batch of texts."""

    def __init__(self, column: pa.Array):
        self.texts = TextBuffer(pc.utf8_lower(column))
        char_classes = self.texts.kinds()
        starts, ends = self.texts.runs(char_classes <= arrays.MARK)
        has_letter = np.minimum.reduceat(char_classes, starts) <= arrays.LETTER
        self.starts = starts[has_letter]
        self.ends = ends[has_letter]
        self.hashes = self.texts.hashes(self.starts, self.ends)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF for language identification.

    Attributes:
        languages: Language labels, in alphabetical order.
        lexicon: Sorted hashes of the words that are frequent in at least one language.
        listings: For each lexicon word, a code for the set of languages it is frequent in, plus a
            trailing 0 for words outside the lexicon.
        weights: Emission weights, with one row per language and one column per hashed feature.
        transitions: Transition scores from one word's language (row) to the next word's (column).
    """

    languages: tuple[str, ...]
    lexicon: np.ndarray
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def train_language_model(
    docs: DataFrame,
    samples_per_language: int = 1_000,
    max_languages: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Train the CRF on a bounded sample of documents with a `lang` label and at least one letter.

    For each language, Spark samples about `samples_per_language` distinct texts by hash, then up to
    that many distinct 300-character passages from anywhere in those texts. Only these passages are
    collected to the driver. Raises `ValueError` if there are more than `max_languages` labels. If
    there is no labelled text, the returned model has no languages.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
    )
    labelled_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_hash = F.xxhash64("text", F.lit(seed))
    lang_counts = labelled_df.groupBy("lang").agg(F.approx_count_distinct(text_hash))
    lang_counts = lang_counts.orderBy("lang").limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(f"The column lang holds more than {max_languages} languages")

    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    ).cast("map<string,long>")
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}+"), 0)
    sample = (
        labelled_df.where(
            F.abs(text_hash / 2.0**63) * count_by_lang[F.col("lang")]
            <= samples_per_language
        )
        .select("lang", F.explode(passages).alias("text"))
        .distinct()
        .withColumn(
            "draw", F.row_number().over(Window.partitionBy("lang").orderBy(text_hash))
        )
        .where(F.col("draw") <= samples_per_language)
        .toArrow()
    )
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    return _fit(sample, np.random.default_rng(seed))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every word and assign each row the language with the highest expected word count.

    Returns `doc_id`, `lang_pred`, `score` (the expected fraction of words in that language),
    `n_words` and `spans` (single-language spans as zero-based, end-exclusive code point offsets).

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no
    languages. Ties are broken alphabetically. Duplicate rows are each labelled.
    """
    return docs.select("doc_id", _prediction_column(docs, model).alias("v")).select(
        "doc_id", "v.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with a score of at least `min_score`.

    If the model has no languages, only texts without letters are dropped.
    """
    prediction = _prediction_column(docs, model)
    if not model.languages:
        return docs.where(prediction["n_words"] > 0)
    is_allowed = prediction["lang_pred"].isin(*(languages or model.languages))
    return docs.where(is_allowed & (prediction["score"] >= min_score))


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    model_broadcast = broadcast_model(docs.sparkSession, model)
    return map_texts(
        lambda texts: _predict_batch(texts, model_broadcast.value), _PREDICTION_SCHEMA
    )


def _extract_features(words: _Words, word_indices: np.ndarray, model: LanguageModel):
    """Return the selected words' features as (position in `word_indices`, feature ID) arrays."""
    chars = words.texts.chars
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    lengths = ends - starts
    hashes = words.hashes.values[word_indices]
    all_rows = np.arange(len(word_indices))
    feature_groups = [
        (all_rows, hashes),
        (all_rows, model.listings[arrays.find_sorted(model.lexicon, hashes)]),
    ]

    prefix = suffix = np.zeros(len(word_indices), np.uint64)
    for offset in range(_MAX_AFFIX_LENGTH):
        prefix = (prefix + chars.take(starts + offset, mode="clip")) * GOLDEN_GAMMA
        suffix = (suffix + chars.take(ends - 1 - offset, mode="clip")) * GOLDEN_GAMMA
        valid_idx = np.flatnonzero(lengths > offset)
        feature_groups += [
            (valid_idx, prefix[valid_idx]),
            (valid_idx, suffix[valid_idx]),
        ]

    positions, word_rows = arrays.concat_ranges(starts, lengths), np.repeat(
        all_rows, lengths
    )
    ngrams = np.zeros(len(positions), np.uint64)
    for _ in range(_MAX_NGRAM_LENGTH):
        ngrams = (ngrams + chars[positions]) * GOLDEN_GAMMA
        feature_groups.append((word_rows, ngrams))
        valid_idx = np.flatnonzero(positions + 1 < ends[word_rows])
        positions, word_rows, ngrams = (
            positions[valid_idx] + 1,
            word_rows[valid_idx],
            ngrams[valid_idx],
        )

    salted_codes = np.concatenate(
        [codes + np.uint64(salt) for salt, (_, codes) in enumerate(feature_groups)]
    )
    feature_ids = (salted_codes * GOLDEN_GAMMA) >> np.uint64(64 - _FEATURE_HASH_BITS)
    return np.concatenate(
        [word_rows for word_rows, _ in feature_groups]
    ), feature_ids.view(np.int64)


def _emission_scores(
    model: LanguageModel, word_rows: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    return np.stack(
        [np.bincount(word_rows, weights[feature_ids]) for weights in model.weights]
    )


def _predict_batch(column: pa.Array, model: LanguageModel) -> pa.Array:
    words = _Words(column)
    word_hashes = words.hashes
    label_names = pa.array([*model.languages, UNDETERMINED])
    lang_scores = np.zeros((len(word_hashes), 1))
    first_words = last_words = labels = np.empty(0, np.int64)
    if model.languages and len(word_hashes.values):
        # Compute features only once per distinct word.
        unique_hashes, word_ids = arrays.factorise(word_hashes.values)
        representatives = np.empty(len(unique_hashes), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        emissions = _emission_scores(
            model, *_extract_features(words, representatives, model)
        ).take(word_ids, axis=1)
        is_sequence_start = np.diff(word_hashes.owners, prepend=-1) > 0
        marginals = ChainMarginals(
            emissions, is_sequence_start, model.transitions
        ).marginals()
        lang_scores = (
            word_hashes.reduce(np.add, marginals.T)
            / word_hashes.sizes.clip(min=1)[:, None]
        )
        labels = marginals.argmax(axis=0)
        first_words = np.flatnonzero(
            is_sequence_start | (np.diff(labels, prepend=-1) != 0)
        )
        last_words = np.append(first_words[1:], len(labels)) - 1

    spans = Ragged(first_words, np.searchsorted(first_words, word_hashes.bounds))
    text_offsets = words.texts.bounds[spans.owners]
    span_structs = pa.StructArray.from_arrays(
        [
            words.starts[first_words] - text_offsets,
            words.ends[last_words] - text_offsets,
            label_names.take(labels[first_words]),
        ],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            label_names.take(
                np.where(
                    spans.sizes > 0, lang_scores.argmax(axis=1), len(model.languages)
                )
            ),
            lang_scores.max(axis=1).clip(0, 1),
            word_hashes.sizes,
            pa.ListArray.from_arrays(spans.bounds.astype(np.int32), span_structs),
        ],
        ["lang_pred", "score", "n_words", "spans"],
    )


def _fit(sample: pa.Table, rng: np.random.Generator) -> LanguageModel:
    """Maximise the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    words = _Words(sample["text"])
    num_languages = len(languages)
    labels = labels[words.hashes.owners]
    model = LanguageModel(
        tuple(languages),
        *_build_lexicons(words.hashes.values, labels, num_languages),
        np.zeros((num_languages, 1 << _FEATURE_HASH_BITS), np.float32),
        np.zeros((num_languages, num_languages)),
    )
    if not len(labels):
        return model

    weight_accumulators = np.ones_like(model.weights)
    transition_accumulator = np.ones((num_languages, num_languages))
    for _ in range(max(_MIN_TRAINING_STEPS, len(labels) // _WORDS_PER_STEP)):
        word_indices = _sample_code_switched_sequence(words.hashes, rng)
        word_rows, feature_ids = _extract_features(words, word_indices, model)
        is_sequence_start = np.arange(len(word_indices)) == 0
        posterior = ChainMarginals(
            _emission_scores(model, word_rows, feature_ids),
            is_sequence_start,
            model.transitions,
        )
        one_hot_labels = np.eye(num_languages)[:, labels[word_indices]]
        residuals = one_hot_labels - posterior.marginals()
        for weights, accumulator, errors in zip(
            model.weights, weight_accumulators, residuals
        ):
            gradient = np.bincount(feature_ids, errors[word_rows], len(weights))
            _adagrad_step(weights, accumulator, gradient, _LEARNING_RATE)
        gradient = (
            one_hot_labels[:, :-1] @ one_hot_labels[:, 1:].T
            - posterior.expected_transitions()
        )
        _adagrad_step(
            model.transitions,
            transition_accumulator,
            gradient,
            _TRANSITION_LEARNING_RATE,
        )
    return model


def _adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    weights += learning_rate * gradient / np.sqrt(accumulator)


def _sample_code_switched_sequence(
    passages: Ragged, rng: np.random.Generator
) -> np.ndarray:
    """Sample random word spans, each within one passage, and concatenate their word indices."""
    starts = rng.integers(
        len(passages.values), size=2 * _WORDS_PER_STEP // _MEAN_RUN_WORDS
    )
    max_lengths = (
        passages.bounds[np.searchsorted(passages.bounds, starts, side="right")] - starts
    )
    return arrays.concat_ranges(
        starts, rng.geometric(1 / _MEAN_RUN_WORDS, len(starts)).clip(max=max_lengths)
    )


def _build_lexicons(
    hashes: np.ndarray, labels: np.ndarray, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the model's `lexicon` and `listings` from each language's most frequent words."""
    unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
    membership_codes = np.zeros(len(unique_hashes), np.uint64)
    for label, code in enumerate(
        arrays.mix64(np.arange(1, num_languages + 1, dtype=np.uint64))
    ):
        counts = np.bincount(word_ids[labels == label], minlength=len(unique_hashes))
        top_word_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        membership_codes[
            top_word_ids[counts[top_word_ids] >= _LEXICON_MIN_COUNT]
        ] ^= code
    in_lexicon = membership_codes != 0
    return unique_hashes[in_lexicon], np.append(
        membership_codes[in_lexicon], np.uint64(0)
    )
