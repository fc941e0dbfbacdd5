"""Jobs that process a directory of corpus tables with production settings.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality), `benchmark`
(item_id, text), `conversations` (conv_id, turn, role, text), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulary.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    near_duplicates,
    quality,
    warc,
)
from tabulary.llm.chat_format import format_chats
from tabulary.llm.cross_entropy import cross_entropy_difference
from tabulary.llm.tables import read_corpus_table, semi_join
from tabulary.llm.vector_duplicates import find_vector_duplicates
from tabulary.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Return a predicate for the one third of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def default_tokenizer() -> str:
    """Return the default tokenizer path, based on the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def format_conversations(
    spark: SparkSession, data_dir: str, part_turns: int = 4_096
) -> DataFrame:
    """Render conversations as training text with a loss mask, in parts of `part_turns` turns."""
    payload = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    records = read_corpus_table(spark, data_dir, "conversations").select(
        "conv_id", F.col("turn").alias("position"), payload.alias("payload")
    )
    return format_chats(records, part_positions=part_turns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identification model on the training split and label all documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(~is_held_out()))
    return _with_held_out_flag(language.identify_languages(docs, model))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the training split and score all documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    return _with_held_out_flag(
        quality.score_quality(docs, quality.train_quality_model(docs, train_labels))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact or fuzzy matches of benchmark items in the documents."""
    return decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for comparing runs."""
    codec = bpe.load_codec(spark, tokenizer or default_tokenizer())
    encoded = bpe.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), codec
    )
    return bpe.round_trip_digests(encoded, codec)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicates.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses detected in its text."""
    scans = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return licenses.license_summary(scans)


def archive_pages(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Write the pages to a new WARC archive, then read it back and resolve revisit records."""
    archive = archive or new_scratch_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive)
    return warc.resolve_revisits(warc.read_archive(spark, archive))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document against those labelled high quality; lower means more similar."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    high_quality_docs = semi_join(
        docs, train_labels.where(F.col("quality") == 1).select("doc_id")
    )
    return cross_entropy_difference(docs, high_quality_docs)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9."""
    return find_vector_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def _with_held_out_flag(df: DataFrame) -> DataFrame:
    return df.select("doc_id", is_held_out().alias("held_out"), *df.columns[1:])
