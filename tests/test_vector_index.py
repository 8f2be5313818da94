"""Tests for the persisted vector index: pruned search, answering text questions, and refreshes.

The chunks and questions defined in these tests are synthetic.
"""

import hashlib
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest

from spokework.documents.queries import files_to_answers
from spokework.operators.inference import Model, fingerprint_model
from spokework.plans.session import setting
from spokework.search import answers, queries, vectors
from spokework.search.postings import shared_term_scores
from spokework.search.vector_index import VectorIndex
from spokework.search.vectors import VectorCorpus, make_stub_embedding_model
from tests.support import (
    assert_same_rows,
    get_latest_chunks,
    make_input_df,
    get_physical_plan,
    get_shuffled_columns,
)

NOON = datetime(2019, 4, 1, 12)


def _embed_text(text):
    counts = np.bincount([ord(character) % 64 for character in text], minlength=64)
    return counts / np.linalg.norm(counts)


def _best(scores, keys, k):
    return sorted(
        zip(scores.tolist(), keys), key=lambda hit: (-round(hit[0], 9), hit[1])
    )[:k]


def _expected_answers(questions, chunks):
    """Yield the ID, (score, key) hits, prompt and prompt hash for each non-blank question."""
    keys = [key for key, chunk in chunks.items() if chunk["chunk_text"]]
    matrix = np.array([_embed_text(chunks[key]["chunk_text"]) for key in keys])
    for question in questions:
        if (text := question["question"] or "").strip():
            page_mask = [question["page_filter"] in (None, key[1]) for key in keys]
            candidates = [key for key, is_allowed in zip(keys, page_mask) if is_allowed]
            hits = _best(matrix[page_mask] @ _embed_text(text), candidates, 4)
            excerpts = []
            for _, key in hits:
                keyword = (
                    f" | keyword={word}" if (word := chunks[key].get("keyword")) else ""
                )
                excerpts.append(
                    f"[page_index={key[1]}{keyword}]\n{chunks[key]['chunk_text']}"
                )
            context = "\n\n---\n\n".join(excerpts) or answers.NO_CONTEXT_NOTICE
            prompt = answers.PROMPT_TEMPLATE.format(
                answers.SHORT_SYSTEM_PROMPT, text, context
            )
            yield question["question_id"], hits, prompt, hashlib.sha256(
                prompt.encode()
            ).hexdigest()


def _get_blank_question_ids(questions):
    return [q["question_id"] for q in questions if not (q["question"] or "").strip()]


def _chunks(*texts, **overrides):
    base_row = {"doc_id": "d", "loaded_at": NOON, **overrides}
    return [
        {**base_row, "page_index": n // 2, "chunk_index": n % 2, "chunk_text": text}
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "stored", [True, False], ids=["stored index", "divided on demand"]
)
def test_exact_search_prunes_most_pairs_for_clustered_vectors(
    spark, tmp_path, monkeypatch, stored
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(25, 64))
    points = centroids[rng.integers(25, size=3_000)] + 0.15 * rng.normal(
        size=(3_000, 64)
    )
    points = points.astype(np.float32).astype(float)
    chunk_vecs = points[:2_500]
    query_vecs = np.vstack([points[2_500:], points[:1], -points[:1]])
    chunk_vecs[::50] = chunk_vecs[0]
    base_row = {"doc_id": "d", "page_index": 0}
    rows = [
        {**base_row, "chunk_index": n, "embedding": e}
        for n, e in enumerate(chunk_vecs.tolist())
    ]
    if stored:
        (index := VectorIndex(spark, str(tmp_path))).build(
            make_input_df(spark, "terms_chunks", rows)
        )
        corpus = index.corpus()
    else:
        monkeypatch.setattr(vectors, "TASK_PAIRS", 0)
        corpus = VectorCorpus(make_input_df(spark, "terms_chunks", rows))
    questions = [
        {"question_id": n, "question": "q", "embedding": e}
        for n, e in enumerate(query_vecs)
    ]
    hits_df = corpus.search(make_input_df(spark, "questions", questions))

    cosines = (
        query_vecs
        @ chunk_vecs.T
        / np.outer(*(np.linalg.norm(m, axis=1) for m in (query_vecs, chunk_vecs)))
    )
    expected = [
        (question_id, rank, chunk_index, score)
        for question_id, scores in enumerate(cosines)
        for rank, (score, chunk_index) in enumerate(
            _best(scores, range(len(chunk_vecs)), 5), 1
        )
    ]
    assert_same_rows(
        hits_df.select("question_id", "rank", "chunk_index", "score"), expected
    )
    assert corpus.pairs_scored < 0.25 * cosines.size


def test_term_search_prunes_most_chunks_without_missing_top_k_hits():
    rng = np.random.default_rng(2)
    term_rates = 1 / np.arange(2, 402)
    counts = rng.poisson(4 * term_rates, (3_000, 400))
    idf = 1 + np.log(3_000 / (1 + (counts > 0).sum(axis=0)))
    norms = np.maximum(np.linalg.norm(counts * idf, axis=1), 1)
    query_weights = rng.poisson(2 * term_rates, (100, 400)) * idf**2 / 100

    def to_sparse_table(matrix, value_column):
        nonzero_indices = list(map(np.flatnonzero, matrix))
        terms = [list(map(str, indices)) for indices in nonzero_indices]
        return pa.table(
            {
                "term": terms,
                value_column: [
                    row[indices] for row, indices in zip(matrix, nonzero_indices)
                ],
            }
        )

    chunks = to_sparse_table(counts, "term_count").append_column("norm", [norms])
    exact_scores = query_weights @ (counts.T / norms)
    pairs_scored = 0
    results = list(
        shared_term_scores(to_sparse_table(query_weights, "worth"), chunks, 5)
    )
    assert len(results) == exact_scores.any(axis=1).sum()
    for (row,), columns, (scores,) in results:
        assert scores == pytest.approx(exact_scores[row, columns])
        assert {
            n for score, n in _best(exact_scores[row], range(3_000), 5) if score
        } <= set(columns)
        pairs_scored += len(columns)
    assert pairs_scored < 0.25 * (exact_scores > 0).sum()


def test_approximate_hits_are_independent_of_other_questions_in_batch(spark, tmp_path):
    points = np.random.default_rng(3).normal(size=(1_240, 64)).tolist()
    chunks = [
        {"doc_id": "d", "chunk_index": n, "embedding": e}
        for n, e in enumerate(points[40:])
    ]
    index = VectorIndex(spark, str(tmp_path), cells=50)
    index.build(make_input_df(spark, "terms_chunks", chunks))
    assert index.entries().select("cell").distinct().count() == 50
    questions = [
        {"question_id": n, "question": "q", "embedding": points[n % 40]}
        for n in range(4_000)
    ]
    small_batch_df, large_batch_df = (
        make_input_df(spark, "questions", rows) for rows in (questions[:40], questions)
    )
    small_hits_df, large_hits_df = (
        index.search_nearly(df, coverage=0.5) for df in (small_batch_df, large_batch_df)
    )
    assert_same_rows(large_hits_df.where("question_id < 40"), small_hits_df)


def test_answer_from_index_does_not_require_chunks_table(
    spark, data_dir, given, make_tables, tmp_path
):
    queries.build_vector_index(spark, data_dir, folder=str(tmp_path))
    questions_only_dir = make_tables(questions=given["questions"])
    expected = [
        (question_id, "rejected", *[None] * 4)
        for question_id in _get_blank_question_ids(given["questions"])
    ]
    chunks = get_latest_chunks(given["terms_chunks"])
    for question_id, hits, *prompt_and_answer in _expected_answers(
        given["questions"], chunks
    ):
        sources = "|".join(":".join(map(str, key)) for _, key in hits)
        expected.append(
            (question_id, "answered", len(hits), sources, *prompt_and_answer)
        )
    answers_df = queries.answer_from_index(
        spark, questions_only_dir, index_folder=str(tmp_path)
    )
    assert_same_rows(answers_df, expected)


def test_files_to_answers_returns_every_chunk_with_answers_citing_it(
    spark, data_dir, given
):
    rows = files_to_answers(spark, data_dir).collect()
    chunks = {
        row[5:8]: {"chunk_text": row.chunk_text}
        for row in rows
        if row.doc_id is not None
    }
    expected = [
        (question_id, "rejected", *[None] * 7)
        for question_id in _get_blank_question_ids(given["questions"])
    ]
    uncited_keys = set(chunks)
    for question_id, hits, _, answer in _expected_answers(given["questions"], chunks):
        citations = [
            (n, s, *key, chunks[key]["chunk_text"])
            for n, (s, key) in enumerate(hits, 1)
        ]
        expected += [
            (question_id, "answered", answer, *hit) for hit in citations or [[None] * 6]
        ]
        uncited_keys -= {key for _, key in hits}
    expected += [(*[None] * 5, *key, chunks[key]["chunk_text"]) for key in uncited_keys]
    assert uncited_keys
    assert_same_rows(rows, expected)


def test_filters_combine_and_embedding_failures_are_isolated(spark, tmp_path):
    def embed(texts):
        if "refuse" in texts:
            raise ValueError("refused")
        return [["?"] if text == "garble" else _embed_text(text) for text in texts]

    model = Model("picky", embed)
    index = VectorIndex(spark, str(tmp_path))
    index.build(
        make_input_df(
            spark, "terms_chunks", _chunks("aa", "ab", "abb", "bb", "refuse")
        ),
        model,
    )
    cases = [
        ("a", None, None),
        ("a", 1, None),
        ("a", None, 1),
        ("a", 1, 1),
        ("a", 2, None),
    ]
    cases += [("refuse", None, None), ("garble", None, None)]
    questions_df = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)],
        "question_id long, question string, page_filter int, chunk_filter long",
    )
    answers_df = answers.answer_text_questions(
        questions_df, index, model, fingerprint_model(), k=2
    )
    actual = (
        answers_df.orderBy("question_id").select("status", answers.sources()).collect()
    )
    expected_sources = ["d:0:0|d:0:1", "d:1:0|d:1:1", "d:0:1|d:1:1", "d:1:1", ""]
    assert (
        actual
        == [("answered", sources) for sources in expected_sources]
        + [("failed", None)] * 2
    )
    with pytest.raises(ValueError, match="picky"):
        answers.answer_text_questions(
            questions_df, index, make_stub_embedding_model(64), fingerprint_model()
        )


def test_refresh_embeds_only_texts_missing_from_index(spark, make_tables, tmp_path):
    call_log = tmp_path / "calls"
    index_dir = f"{tmp_path}/index"

    def embed(texts):
        with call_log.open("a") as file:
            file.write("".join(texts))
        return list(map(_embed_text, texts))

    def run_refresh(elapsed_hours):
        call_log.write_text("")
        now = NOON + timedelta(hours=elapsed_hours)
        report_df = queries.refresh_vector_index(
            spark, source_dir, model, folder=index_dir, now=now
        )
        return [row[3:7] for row in sorted(report_df.collect())], call_log.read_text()

    model = Model("counting", embed)
    index = VectorIndex(spark, index_dir)
    index.build(
        make_input_df(spark, "terms_chunks", _chunks("a", "b", None, "d", "e", "f")),
        model,
        NOON,
    )
    source_dir = make_tables(terms_chunks=_chunks("a", "x", "", "f", "x", keyword="k"))
    assert [row[:2] for row in run_refresh(4)[0]] == [("kept", False)] * 6
    changed_rows = [("changed", text == "x", text, "k") for text in ("x", "", "f", "x")]
    expected_report = [
        ("kept", False, "a", "k"),
        *changed_rows,
        ("removed", False, None, None),
    ]
    assert run_refresh(5) == (expected_report, "x")
    entries_before = index.entries().drop("embedded").collect()
    assert run_refresh(10) == (
        [("kept", False, text, "k") for text in ("a", "x", "", "f", "x")],
        "",
    )
    assert_same_rows(index.entries().drop("embedded"), entries_before)


def test_refreshed_index_contains_latest_chunks(spark, data_dir, given):
    chunk_versions = given["terms_chunks"]
    old_chunks = get_latest_chunks(
        [chunk for chunk in chunk_versions if chunk["loaded_at"] < datetime(2019, 3, 1)]
    )
    new_chunks = defaultdict(dict, get_latest_chunks(chunk_versions))
    skipped_texts = {None, "", *(chunk["chunk_text"] for chunk in old_chunks.values())}
    report_df = queries.refresh_vector_index(spark, data_dir)
    assert report_df.dtypes[-1] == ("vector", "array<float>")
    rows = report_df.collect()
    assert sorted(row[:3] for row in rows) == sorted({*old_chunks, *new_chunks})
    for row in rows:
        key = row[:3]
        text = new_chunks[row[:3]].get("chunk_text")
        is_unchanged = key in old_chunks and old_chunks[key]["chunk_text"] == text
        action = "kept" if is_unchanged else "changed" if key in old_chunks else "added"
        assert row.action == (action if new_chunks[key] else "removed")
        assert row[4:7] == (
            text not in skipped_texts,
            text,
            new_chunks[key].get("keyword"),
        )
        assert row.vector == (
            pytest.approx(_embed_text(text), abs=1e-6) if text else None
        )


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Record every DataFrame that is checkpointed during the test."""
    dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or original_checkpoint(df)
    )
    return dfs


def test_refresh_matches_chunks_to_stored_embeddings_in_one_shuffle(
    spark, tmp_path, checkpointed
):
    model = make_stub_embedding_model()
    index = VectorIndex(spark, str(tmp_path))
    index.build(make_input_df(spark, "terms_chunks", _chunks("a", "b")), model, NOON)
    checkpointed.clear()
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(spark.sparkContext.defaultParallelism),
        ),
    ):
        index.refresh(
            make_input_df(spark, "terms_chunks", _chunks("a", "c", "c")), model
        )
    shuffles = [columns for df in checkpointed for columns in get_shuffled_columns(df)]
    assert not any("Broadcast" in get_physical_plan(df) for df in checkpointed)
    # One shuffle to group by text, plus one for each side of the join for duplicate texts.
    assert len(shuffles) == 3
    assert not any(
        "doc_id" in columns and columns & {"chunk_text", "embedding"}
        for columns in shuffles
    )


@pytest.mark.parametrize("concurrency", [None, 2])
def test_handles_duplicate_failed_and_missing_texts_with_null_and_duplicate_keys(
    spark, tmp_path, concurrency
):
    call_log = tmp_path / "calls"

    def embed(texts):
        with call_log.open("a") as file:
            file.write(texts[0])
        return [None if texts == ["!"] else [float(ord(texts[0])), 1.0]]

    def make_chunks_df(rows):
        df = spark.createDataFrame(
            rows, "doc_id string, chunk_text string, keyword string"
        )
        return df.selectExpr("*", "0 AS page_index", "0 AS chunk_index")

    def assert_entries_and_calls(rows, expected_calls):
        special_cases = {None: (None, None), "": (None, None), "!": (None, "no reply")}
        expected = [
            (*row, *(special_cases.get(row[1]) or ([ord(row[1]), 1.0], None)))
            for row in rows
        ]
        entries_df = index.entries().select(
            "doc_id", "chunk_text", "keyword", "embedding", "error"
        )
        assert_same_rows(entries_df, expected)
        assert "".join(sorted(call_log.read_text())) == expected_calls
        call_log.write_text("")

    model = Model("m", embed, batch_size=1, concurrency=concurrency)
    index = VectorIndex(spark, f"{tmp_path}/index")
    common_rows = [
        (None, "a", None),
        ("null", None, "k"),
        ("empty", "", None),
        ("failed", "!", None),
    ]
    old_rows = [
        *common_rows,
        ("twice", "b", None),
        ("twice", "b", "k"),
        ("gone", "c", None),
        ("x", "", None),
    ]
    new_rows = [
        *common_rows,
        ("twice", "b", None),
        ("x", None, None),
        ("moved", "c", "k"),
    ]
    new_rows += [("again", "d", None)] * 2
    index.build(make_chunks_df(old_rows), model, NOON)
    assert_entries_and_calls(old_rows, "!abc")
    report_df = index.refresh(make_chunks_df(new_rows), model).select(
        "doc_id", "action", "embedded"
    )
    assert_entries_and_calls(new_rows, "!d")
    expected = [
        (doc_id, "kept", False) for doc_id in ("null", "empty", "twice", "twice")
    ]
    expected += [(doc_id, "removed", False) for doc_id in (None, "gone")]
    expected += [
        (doc_id, "added", doc_id == "again")
        for doc_id in (None, "moved", "again", "again")
    ]
    assert_same_rows(
        report_df, [*expected, ("failed", "kept", True), ("x", "changed", False)]
    )


def test_search_does_not_shuffle_chunk_text_with_embeddings(
    spark, tmp_path, checkpointed
):
    model = make_stub_embedding_model(64)
    index = VectorIndex(spark, str(tmp_path))
    index.build(
        make_input_df(spark, "terms_chunks", _chunks("aa", "ab", "abb", "bb", "c")),
        model,
    )
    questions = [
        {"question_id": n, "question": "a", "page_filter": n or None} for n in (0, 1)
    ]
    questions_df = index.embed_questions(
        make_input_df(spark, "questions", questions), model
    )
    checkpointed.clear()
    hits_df = index.corpus().search(questions_df, 1, {"page_filter": "page_index"})
    assert_same_rows(
        hits_df.select("question_id", "chunk_text"), [(0, "aa"), (1, "abb")]
    )
    shuffles = [columns for df in checkpointed for columns in get_shuffled_columns(df)]
    assert [
        "embedding" in columns for columns in shuffles if "chunk_text" in columns
    ] == [False]


def test_search_returns_correct_text_for_null_and_duplicate_keys(spark, tmp_path):
    hit_rows = [
        (None, "a", "k"),
        ("d", "aab", None),
        ("d", "ab", "k"),
        ("d", "ab", "k"),
    ]
    other_rows = [("d", "b", None), ("e", None, "k"), ("f", "", "k")]
    chunks = [
        dict(zip(("doc_id", "chunk_text", "keyword"), row))
        for row in hit_rows + other_rows
    ]
    model = make_stub_embedding_model(64)
    index = VectorIndex(spark, str(tmp_path))
    index.build(make_input_df(spark, "terms_chunks", chunks), model)
    questions_df = spark.createDataFrame(
        [(1, "a", None), (2, "a", "k"), (3, "a", "unknown"), (4, None, None)],
        "question_id long, question string, wanted string",
    )
    hits_df = index.corpus().search(
        index.embed_questions(questions_df, model), 4, {"wanted": "keyword"}
    )
    expected = [(1, *row) for row in hit_rows] + [
        (2, *row) for row in hit_rows if row[2]
    ]
    assert_same_rows(
        hits_df.select("question_id", "doc_id", "chunk_text", "keyword"), expected
    )
