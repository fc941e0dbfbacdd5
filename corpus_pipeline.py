"""Corpus pipeline: quality filtering, language ID, deduplication, decontamination and tokenisation.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns, including any extra ones. See the operators
in `tabulary.llm` for edge-case handling. Texts that are null, empty or contain no letters are
dropped at or before the language stage, and an empty corpus produces an empty result.

Usage: `python corpus_pipeline.py corpus/ --output out/tokens`.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tabulary import cli
from tabulary.llm import bpe, decontamination, language, near_duplicates, quality
from tabulary.llm.jobs import default_tokenizer, is_held_out
from tabulary.llm.tables import read_corpus_table
from tabulary.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels table."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    return quality.filter_by_quality(
        docs, quality.train_quality_model(docs, train_labels)
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no corpus language accounts for at least half of the words."""
    return language.filter_by_language(
        docs, language.train_language_model(docs.where(~is_held_out()))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, returning `doc_id`, `n_tokens` and packed `token_ids`."""
    return bpe.encode_documents(docs, bpe.load_codec(spark, default_tokenizer()))


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing each result to the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), stage_name)
    return docs


if __name__ == "__main__":
    cli.main(["run", *sys.argv[1:]], [sys.modules[__name__]])
