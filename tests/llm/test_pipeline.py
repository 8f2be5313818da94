"""Tests for the corpus pipeline on synthetic data, and for every job on empty tables."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from spokework.cli import get_module_jobs
from spokework.llm import queries
from spokework.llm.__main__ import main
from spokework.llm.scratch import scratch, ensure_materialized, stored
from spokework.llm.tables import SCHEMAS, read_table
from spokework.llm.training_order import Layout
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    generate_random_words,
    table,
    add_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, make_corpus, tokenizer):
    rng = random.Random(1)
    words = {n: generate_random_words(rng, 120) for n in range(200)}
    words[200] = words[0][:-1]
    words[201] = words[1][:60] + (unique_words := generate_random_words(rng, 90))
    words[202] = words[2][:60] + words[3][:60]
    texts = {n: " ".join(doc_words) for n, doc_words in words.items()}
    texts |= {n: generate_low_quality_text(rng, 50) for n in range(300, 340)}
    sources = [None, "hot", "hot", "hot", "small"]
    data_dir = make_corpus(
        documents=[
            (n, text, "en", sources[n % 5], len(text)) for n, text in texts.items()
        ],
        labels=[(n, int(n < 300), 0) for n in texts if n % 2],
    )

    docs_df = read_table(spark, data_dir, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stored(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.where("n_chars <> length(text)").isEmpty()
        stage_outputs.append(
            dict((docs_df := result_df).select("doc_id", "text").collect())
        )
        assert len(stage_outputs[-1]) == docs_df.count()
    filtered, doc_deduped, substring_deduped, mixed = stage_outputs
    assert filtered == {n: texts[n] for n in range(203)}
    assert doc_deduped == {n: texts[n] for n in filtered if n != 200}
    assert substring_deduped == {n: texts[n] for n in range(200)} | {
        201: " ".join(unique_words)
    }
    assert mixed.items() < substring_deduped.items() and 75 < len(mixed) < 125

    packed = corpus_pipeline.run(spark, data_dir).collect()
    decoded = [
        tokenizer.decode(np.frombuffer(row.tokens, tokenizer.dtype)) for row in packed
    ]
    assert {row.doc_id: text.decode() for row, text in zip(packed, decoded)} == mixed


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark, make_corpus):
    rows = [
        (n or None, text, None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    extra_columns = [
        "predicted",
        "kept",
        "n_words",
        "n_removed",
        "row",
        "topic",
        "copies",
        "tokens",
        "a.b",
    ]
    docs_df = add_conflicting_columns(
        table(spark, [*rows, rows[3]], SCHEMAS["documents"]), *extra_columns
    )
    data_dir = make_corpus()
    *cleaned_dfs, packed_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs_df.dtypes for df in cleaned_dfs)

    original = Counter(docs_df.collect())
    filtered, doc_deduped, substring_deduped, mixed = (
        Counter(df.collect()) for df in cleaned_dfs
    )
    assert (
        filtered == original
        and doc_deduped < original
        and substring_deduped < original
        and Counter() < mixed < original
    )
    assert {row.doc_id for row in original - doc_deduped} == {4, *range(12, 18)}
    assert {row.doc_id for row in original - substring_deduped} == {17}
    assert packed_df.where("piece = 0").count() == original.total()


def test_job_runs_from_cli(spark, make_corpus, tmp_path):
    data_dir = make_corpus(documents=[(1, "Hello", "en", "web", 5)])
    main(["training_shards", "--data-dir", data_dir, "--folder", f"{tmp_path}/shards"])
    assert Layout.read(f"{tmp_path}/shards").n_tokens == 2


@pytest.mark.parametrize(
    "job", [*get_module_jobs(queries).values(), corpus_pipeline.run]
)
def test_empty_input_returns_no_rows(spark, make_corpus, job):
    assert job(spark, make_corpus()).collect() == []


def test_scratch_tables_are_deleted_on_exit_and_scans_are_not_rematerialized(spark):
    with scratch(spark) as materialize:
        df = materialize(spark.range(3))
        files = [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]
        assert ensure_materialized(df.where("id > 0")).inputFiles() == df.inputFiles()
        assert ensure_materialized(df.repartition(2)).inputFiles() != df.inputFiles()
        assert all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
