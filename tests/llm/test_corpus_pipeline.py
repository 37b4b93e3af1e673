"""Tests for the corpus pipeline. All texts and the email address are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import col, length, lit, nullif

import corpus_pipeline
from tests.llm.corpus import BENCHMARK_QUESTION, make_documents_df, make_dirty_documents
from weirlake.storage.scratch import materialize, shared_root

TEXTS = [
    "a plain story about the harbour and its boats",
    None,
    "12 34 !?",
    "A plain story about the  harbour and its boats",
    f"tonight we ask {BENCHMARK_QUESTION}",
    "send the maps to kim@example.com today",
    "long " * 5000,
]


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    metadata_columns = {
        "lang": nullif(lit("xx"), col("text")),
        "n_chars": length("text"),
    }
    docs = make_dirty_documents(
        make_documents_df(spark, TEXTS).withColumns(metadata_columns)
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    *cleaning_stages, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, odd_corpus))
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
        assert docs.dtypes == input_dtypes
    assert doc_ids_by_stage == [
        [None, 0, 0, 3, 3, 4, 4, 5, 5, 6, 6],
        [0, 4, 5, 6],
        [0, 5, 6],
        [0, 5, 6],
    ]
    assert docs.where("text LIKE '%kim@%' OR n_chars <> length(text)").isEmpty()
    chunks = (
        pack(spark, docs, odd_corpus).select("doc_id", "piece", "sequence_id").collect()
    )
    assert sorted(chunk[:2] for chunk in chunks) == [
        (0, 0),
        (5, 0),
        (6, 0),
        (6, 1),
        (6, 2),
    ]
    assert len({chunk.sequence_id for chunk in chunks}) == 3


def test_run_removes_intermediate_checkpoints(spark, odd_corpus):
    shared_dir = Path(urlparse(shared_root(spark)).path)
    existing_dirs = set(shared_dir.glob("weirlake-step-*"))
    chunks_df = corpus_pipeline.run(spark, odd_corpus)
    result_dirs = {Path(urlparse(file).path).parent for file in chunks_df.inputFiles()}
    assert (
        chunks_df.count()
        and set(shared_dir.glob("weirlake-step-*")) - existing_dirs == result_dirs
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
