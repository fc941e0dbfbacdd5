"""Tests that each pipeline stage drops the expected rows. The injected documents are synthetic."""

import runpy
import sys

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabulary import cli
from tabulary.llm import jobs
from tabulary.scratch import stage
from tabulary.sources.store import read_table
from tests.llm.corpus import CONFLICTING_COLUMNS, read_column_by_id
from tests.support import get_sample_folder


def test_stages_drop_injected_documents_and_preserve_schema(spark):
    folder = get_sample_folder("sf0.01")
    texts = read_column_by_id(folder, "documents", "text")
    labels = read_column_by_id(folder, "labels", "quality")
    benchmark_items = list(read_column_by_id(folder, "benchmark", "text").values())
    clean_texts = [
        texts[n]
        for n, label in labels.items()
        if label and 1_500 < len(texts[n]) < 3_000
    ]
    clean_texts = [
        text
        for text in clean_texts
        if not any(item in text for item in benchmark_items)
    ]
    # Reversing the word order of a line produces a distinct text of the same quality.
    reversed_texts = [
        " ".join(reversed(text.split(" "))) + "." for text in clean_texts[:2]
    ]
    injected_docs = {
        -1: "BUY!! " * 200,
        -2: None,
        -9: reversed_texts[0],
        -3: reversed_texts[0],
        -4: reversed_texts[0] + " The end.",
        -5: f"{reversed_texts[1]} {benchmark_items[0]}",
    }
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    injected_df = spark.createDataFrame(
        injected_docs.items(), "doc_id long, text string"
    )
    docs_df = docs_df.unionByName(injected_df, allowMissingColumns=True)
    docs_df = docs_df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )

    input_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(apply_stage(spark, docs_df, folder), name)
        ids_by_stage.append({row.doc_id for row in docs_df.select("doc_id").collect()})
    assert -1 not in ids_by_stage[0]
    assert [ids & {*injected_docs} for ids in ids_by_stage[1:]] == [
        {-9, -3, -4, -5},
        {-9, -5},
        {-9},
        {-9},
    ]
    assert (
        ids_by_stage[0]
        >= ids_by_stage[1]
        > ids_by_stage[2]
        > ids_by_stage[3]
        == ids_by_stage[4]
    )
    high_quality_ids = {doc_id for doc_id, label in labels.items() if label}
    assert len(high_quality_ids & ids_by_stage[1]) > 0.98 * len(high_quality_ids)
    assert docs_df.columns == ["doc_id", "n_tokens", "token_ids"]


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_job_runs_from_cli(spark, sample_dir, tmp_path):
    cli.main(
        ["document_licenses", sample_dir, "--output", str(tmp_path), "--show", "1"],
        [jobs],
    )
    assert (
        read_table(spark, tmp_path, "document_licenses").where("score > 0").count() > 0
    )


def test_pipeline_runs_as_script(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys, "argv", ["corpus_pipeline.py", sample_dir, "--output", str(tmp_path)]
    )
    runpy.run_path(corpus_pipeline.__file__, run_name="__main__")
    tokens_df = read_table(spark, tmp_path, "run")
    assert tokens_df.columns == ["doc_id", "n_tokens", "token_ids"]
    assert 0 < tokens_df.where("n_tokens > 0").count() == tokens_df.count()


def test_missing_tokenizer_dir_error_names_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        jobs.default_tokenizer()
