"""Tests for search jobs with no SQL equivalent, and for code paths used only on large inputs."""

import json
import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokework.documents.chunks import CHUNK_KEY
from spokework.operators import clustering, nearest
from spokework.operators.inference import Model
from spokework.plans.session import setting
from spokework.plans.sizing import estimate_bucket_count
from spokework.search import answers, duckdb_sql, queries, term_index
from spokework.search.latent import LatentSpace
from spokework.search.term_index import StoredTermIndex, build_index, count_terms
from spokework.search.vectors import VectorCorpus, cosine_scores
from spokework.sources.buckets import BucketSpec
from spokework.sources.snapshots import SnapshotStore
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_latest_chunks,
    make_input_df,
    get_physical_plan,
    get_shuffled_columns,
)

NOON = datetime(2019, 4, 1, 12)


def _chunks(texts=(), embeddings=()):
    base_row = {"doc_id": "d", "page_index": 0, "loaded_at": NOON}
    return [
        {**base_row, "chunk_index": n, "chunk_text": text, "embedding": embedding}
        for n, (text, embedding) in enumerate(
            zip(texts or [None] * len(embeddings), embeddings or [None] * len(texts))
        )
    ]


def _normalize_vectors(rows):
    vectors = {
        key: np.array(row["embedding"] or [], float) for key, row in rows.items()
    }
    valid = {
        k: v
        for k, v in vectors.items()
        if len(v) == 64 and np.isfinite(v).all() and v.any()
    }
    return {key: vector / np.linalg.norm(vector) for key, vector in valid.items()}


@pytest.mark.parametrize("name", ["search_filtered", "term_search"])
@pytest.mark.usefixtures("without_broadcasts")
def test_multi_block_search_matches_sql(spark, data_dir, duck, monkeypatch, name):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", len(duck.table("questions")) // 4)
    hits_df = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(hits_df, duck, getattr(duckdb_sql, name.upper()))


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["broadcast", "shuffled"])
def test_ties_between_duplicate_vectors_are_broken_by_lowest_key(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)
    duplicates_df = make_input_df(
        spark, "terms_chunks", _chunks(embeddings=[[0.3, 0.7]] * 900)[::-1]
    )
    corpus = VectorCorpus(duplicates_df.repartition(2), dimensions=2)
    question_df = make_input_df(
        spark, "questions", [{"question_id": 1, "question": "q", "embedding": [1, 2]}]
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "70"),
    ):
        hits_df = corpus.search(question_df, k=3).select("rank", "chunk_index")
    assert_same_rows(hits_df, [(1, 0), (2, 1), (3, 2)])


def test_small_query_set_does_not_shuffle_corpus(spark):
    probes_df = spark.sql("SELECT X'01' AS probe, array(1F) AS embedding")
    corpus_df = spark.range(100).selectExpr("id", "array(1F) AS embedding")
    plan = get_physical_plan(
        nearest.TopKMatcher(cosine_scores, 1, ["id"]).match(probes_df, corpus_df, 100)
    )
    assert "Exchange" not in plan[plan.index("MapInArrow") :]


def test_term_search_filters_before_ranking(spark):
    index = build_index(
        make_input_df(spark, "terms_chunks", _chunks(["lock", "lock and key", "bell"]))
    )
    question_df = make_input_df(
        spark, "questions", [{"question_id": 1, "question": "lock"}]
    )
    hits_df = index.search(
        question_df, k=1, attributes=["chunk_text"], where=F.col("chunk_index") > 0
    )
    assert_same_rows(hits_df.select("rank", "chunk_text"), [(1, "lock and key")])


def test_index_refresh_matches_rebuild_and_respects_refresh_interval(spark, tmp_path):
    old_df = make_input_df(
        spark, "terms_chunks", _chunks(["same words", "old words", "gone"])
    )
    new_df = make_input_df(spark, "terms_chunks", _chunks(["same words", "new same"]))
    stored_index = StoredTermIndex(spark, str(tmp_path))
    built_at = NOON.replace(tzinfo=UTC)
    stored_index.build(old_df, as_of=built_at)

    def run_refresh(hours):
        report_df = stored_index.refresh(new_df, now=built_at + timedelta(hours=hours))
        return [row.action for row in report_df.orderBy("chunk_index").collect()]

    assert run_refresh(4) == ["kept", "kept", "kept"]
    assert run_refresh(5) == ["kept", "changed", "removed"]
    assert run_refresh(10) == ["kept", "kept"]
    assert_same_rows(stored_index.load().postings(), build_index(new_df).postings())


def test_refresh_and_search_reuse_persisted_index(spark, make_tables, tmp_path):
    def run_refresh(texts, hours):
        input_dir = make_tables(terms_chunks=_chunks(texts))
        now = NOON + timedelta(hours=hours)
        report_df = queries.refresh_search_index(
            spark, input_dir, folder=str(tmp_path), now=now
        )
        return [row.action for row in report_df.collect()]

    assert run_refresh(["bell"], 0) == ["added"]
    assert run_refresh(["lock"], 4) == ["kept"]
    assert run_refresh(["lock"], 5) == ["changed"]
    questions_only_dir = make_tables(questions=[{"question_id": 1, "question": "lock"}])
    hits_df = queries.term_search(spark, questions_only_dir, index_folder=str(tmp_path))
    assert_same_rows(hits_df, [(1, 1, "d", 0, 0, 1.0)])


def test_exact_and_approximate_k_means_find_single_outlier_in_large_input(spark):
    vectors_df = spark.range(1_000_000).selectExpr(
        "array(double(id = 7), double(id % 2)) AS vector"
    )
    expected = [[0, 0], [0, 1], [1, 1]]
    assert (
        sorted(clustering.fit_k_means(vectors_df, 1_000_000, 3).seeds.tolist())
        == expected
    )
    assert (
        sorted(clustering.fit_approximate_centres(vectors_df, 3, steps=1).tolist())
        == expected
    )


def test_seed_sampling_shuffles_only_seed_vectors(spark, monkeypatch):
    vectors = [[float(n % 50), -0.0 if n % 3 else 0.0] for n in range(300)]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<double>"
    )
    expected = [
        row.vector
        for row in vectors_df.distinct().orderBy(F.xxhash64("vector")).collect()
    ]
    assert clustering._sample_seeds(vectors_df, 60).tolist() == expected
    assert clustering._sample_seeds(vectors_df.limit(0), 3).tolist() == []

    shuffled_row_counts = Counter()
    original_distinct = type(vectors_df).distinct

    def spy_distinct(df):
        shuffled_row_counts[df.columns[0]] += df.count()
        return original_distinct(df)

    monkeypatch.setattr(type(vectors_df), "distinct", spy_distinct)
    assert clustering._sample_seeds(vectors_df, 3).tolist() == expected[:3]
    assert shuffled_row_counts["vector"] == 3 * 6


def test_response_json_round_trips_search_hits(spark, data_dir, duck, given):
    expected = {question["question_id"]: [] for question in given["questions"]}
    hits = duck.sql(duckdb_sql.VECTOR_SEARCH).fetchall()
    for question_id, _, _, page, index, text, _ in sorted(hits):
        expected[question_id].append(
            {"chunk_text": text, "chunk_index": index, "page_index": page}
        )
    rows = queries.search_results_json(spark, data_dir).collect()
    assert sorted(row.question_id for row in rows) == sorted(expected)
    for row in rows:
        results = expected[row.question_id]
        top_hit = results[0] if results else {}
        assert json.loads(row.response) == {"results": results}
        assert row[1:4] == (
            len(results),
            top_hit.get("chunk_text"),
            top_hit.get("page_index"),
        )


def test_chunk_embeddings_are_l2_normalized_model_outputs(spark, data_dir, given):
    vectors = {
        row[:3]: row.vector for row in queries.embed_chunks(spark, data_dir).collect()
    }
    chunks = get_latest_chunks(given["terms_chunks"])
    assert vectors.keys() == chunks.keys()
    for key, chunk in chunks.items():
        remainders = Counter(
            ord(character) % 8 for character in chunk["chunk_text"] or ""
        )
        counts = np.array([remainders[i] for i in range(8)])
        if remainders:
            assert vectors[key] == pytest.approx(
                counts / np.linalg.norm(counts), abs=1e-6
            )
        else:
            assert vectors[key] is None


@pytest.fixture(
    scope="module", params=["sample", "awkward", "unclustered", "three chunks"]
)
def vector_tables(request, sample_dir, given):
    names = ("terms_chunks", "questions")
    if request.param == "sample":
        return {
            name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
            for name in names
        }
    if request.param == "awkward":
        return {name: given[name] for name in names}
    rng = np.random.default_rng(7)
    chunk_vectors = rng.normal(
        size=(3 if request.param == "three chunks" else 1_500, 64)
    )
    return {
        "terms_chunks": _chunks(embeddings=chunk_vectors.astype(np.float32).tolist()),
        "questions": [
            {"question_id": n, "question": "q", "embedding": embedding}
            for n, embedding in enumerate(
                rng.normal(size=(60, 64)).astype(np.float32).tolist()
            )
        ],
    }


def test_approx_vector_search_meets_recall_threshold(spark, make_tables, vector_tables):
    chunks = _normalize_vectors(get_latest_chunks(vector_tables["terms_chunks"]))
    non_blank_questions = (
        q for q in vector_tables["questions"] if (q["question"] or "").strip()
    )
    questions = _normalize_vectors(
        {question["question_id"]: question for question in non_blank_questions}
    )
    hits = defaultdict(list)
    for row in sorted(
        queries.approx_vector_search(spark, make_tables(**vector_tables)).collect()
    ):
        hits[row.question_id].append(row)
    assert hits.keys() == questions.keys()
    in_exact_top_k = []
    matrix = np.array(list(chunks.values()))
    for question_id, rows in hits.items():
        exact_scores = np.sort(matrix @ questions[question_id])[::-1][:5]
        scores = [row.score for row in rows]
        assert [row.rank for row in rows] == list(range(1, len(exact_scores) + 1))
        assert len({row[2:5] for row in rows}) == len(exact_scores)
        assert scores == pytest.approx(
            [chunks[row[2:5]] @ questions[question_id] for row in rows]
        )
        assert scores == sorted(scores, reverse=True)
        in_exact_top_k += [score >= exact_scores[-1] - 1e-6 for score in scores]
    assert np.mean(in_exact_top_k) >= 0.95


def test_clustering_converges_and_is_deterministic(
    spark, make_tables, vector_tables, tmp_path
):
    vectors = _normalize_vectors(get_latest_chunks(vector_tables["terms_chunks"]))
    input_dir = make_tables(**vector_tables)
    rows = queries.cluster_chunk_vectors(
        spark, input_dir, folder=str(tmp_path)
    ).collect()
    assert sorted(row[:3] for row in rows) == sorted(vectors)
    points = np.array([vectors[r[:3]] for r in rows])
    cells = np.array([r.cell for r in rows])
    centroids = np.array(
        [points[cells == cell].mean(axis=0) for cell in range(cells.max() + 1)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cells]
    assert min(14, len(np.unique(points, axis=0))) <= len(centroids) <= 16
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert [row.cell_size for row in rows] == np.bincount(cells)[cells].tolist()
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-6) >= 0.98
    stored_centroids = (
        SnapshotStore(spark, str(tmp_path)).read("centres").orderBy("cell").collect()
    )
    assert np.allclose([row.centre for row in stored_centroids], centroids)
    assert_same_rows(queries.cluster_chunk_vectors(spark, input_dir), rows)


def test_latent_embeddings_match_paraphrase_without_shared_terms(spark):
    texts = [
        "bike bicycle wheel",
        "bicycle wheel pedal",
        "bike pedal",
        "fee price",
        "price refund",
    ]
    index = build_index(
        make_input_df(spark, "terms_chunks", _chunks([*texts, "fee refund", None]))
    )
    chunks_df = index.weigh(index.entries, ["chunk_index"], F.col("counts"))
    space = LatentSpace.fit(chunks_df, dimensions=2, passes=6)
    question_df = spark.sql("SELECT 1 AS question_id, 'bike' AS question")
    embedded_df = space.embed(
        index.weigh(question_df, ["question_id"], count_terms(F.col("question")))
    )
    hits = (
        VectorCorpus(space.embed(chunks_df), ["chunk_text"], 2)
        .search(embedded_df, k=4)
        .collect()
    )
    assert {row.chunk_text for row in hits if row.score > 0.9} == set(texts[:3])


def test_latent_embeddings_agree_with_independent_reference_model(spark, sample_dir):
    chunk_rows = pq.read_table(f"{sample_dir}/terms_chunks.parquet").to_pylist()
    chunks = _normalize_vectors(get_latest_chunks(chunk_rows))
    question_rows = pq.read_table(f"{sample_dir}/questions.parquet").to_pylist()
    questions = _normalize_vectors(
        {question["question_id"]: question for question in question_rows}
    )
    matrix = np.array(list(chunks.values()))
    normalized_ranks = [
        np.mean(
            matrix @ questions[row.question_id]
            > chunks[row[2:5]] @ questions[row.question_id]
        )
        for row in queries.learn_text_embeddings(spark, sample_dir).collect()
        if row.question_id in questions and row[2:5] in chunks
    ]
    # A random baseline would put only 10% of hits in the reference model's top decile.
    assert np.mean(np.array(normalized_ranks) < 0.1) >= 0.6


def test_model_failure_or_abstention_is_isolated_per_question(
    spark, make_tables, tmp_path
):
    # The chat questions and model responses are synthetic test data.
    def generate_responses(prompts):
        if any("\ncrash\n" in prompt for prompt in prompts):
            raise TimeoutError("too slow")
        return [
            r"Yes.\nWear one." if "Helmets" in p else answers.ABSTENTION_MESSAGE
            for p in prompts
        ]

    questions = [
        {"question_id": 1, "question": "helmet?", "embedding": [1.0] * 64},
        {"question_id": 2, "question": "dinner?"},
        {"question_id": 3, "question": "crash"},
        {"question_id": 4, "question": "　"},
    ]
    input_dir = make_tables(
        questions=questions, terms_chunks=_chunks(["Helmets"], [[1.0] * 64])
    )
    result_df = queries.generate_grounded_answers(
        spark, input_dir, Model("m", generate_responses), 4, str(tmp_path)
    )
    assert_same_rows(
        result_df.drop("question"),
        [
            (1, "answered", False, "Yes.\nWear one."),
            (2, "answered", True, answers.ABSTENTION_MESSAGE),
            (3, "failed", None, None),
            (4, "rejected", None, None),
        ],
    )
    failed_df = SnapshotStore(spark, str(tmp_path)).read().where("question_id = 3")
    expected = ("m", answers.SUPPORT_SYSTEM_PROMPT, "TimeoutError: too slow")
    assert_same_rows(failed_df.select("model", "system_prompt", "error"), [expected])


@pytest.fixture
def shuffles_by_step(monkeypatch):
    """Record the shuffled columns at each term index checkpoint or snapshot write."""
    steps = []
    checkpoint = term_index.checkpoint_counted
    write = SnapshotStore.write

    def record_shuffles(df):
        steps.append(set().union(*get_shuffled_columns(df)))
        return df

    monkeypatch.setattr(
        term_index, "checkpoint_counted", lambda df: checkpoint(record_shuffles(df))
    )
    monkeypatch.setattr(
        SnapshotStore,
        "write",
        lambda self, df, *args, **kwargs: write(
            self, record_shuffles(df), *args, **kwargs
        ),
    )
    return steps


def test_term_counts_are_never_shuffled(spark, make_tables, tmp_path, shuffles_by_step):
    old_chunks = [
        {**row, "loaded_at": datetime(2019, 1, 1)} for row in _chunks(["lock", "bell"])
    ]
    input_dir = make_tables(terms_chunks=old_chunks + _chunks(["lock", "key", "lamp"]))
    report_df = queries.refresh_search_index(
        spark, input_dir, folder=f"{tmp_path}/an index's 100%"
    )
    count_step, initial_write, join_step, refresh_write = shuffles_by_step
    assert "doc_id" in count_step & join_step and not {"counts", "old_counts"} & (
        count_step | join_step
    )
    assert not initial_write and not refresh_write
    assert "Exchange" not in get_physical_plan(report_df)
    assert sorted(row.action for row in report_df.collect()) == [
        "added",
        "changed",
        "kept",
    ]
    assert not spark.catalog.listTables(pattern="buckets*")


@pytest.mark.parametrize("buckets", [None, 1, 11], ids=["plain", "outgrown", "kept"])
def test_refresh_handles_any_bucket_layout_and_edge_case_rows(spark, tmp_path, buckets):
    def make_chunks_df(*rows):
        df = spark.createDataFrame(rows, "doc_id string, chunk_text string")
        return df.selectExpr("*", "0 AS page_index", "0 AS chunk_index")

    unchanged = (None, "a"), ("null", None), ("empty", "")
    old_index = build_index(
        make_chunks_df(*unchanged, ("twice", "b"), ("gone", "c"), ("blanked", None))
    )
    bucket_spec = buckets and BucketSpec(CHUNK_KEY, buckets)
    SnapshotStore(spark, str(tmp_path)).write(
        old_index.entries, 0, bucket_spec, vocabulary=old_index.vocabulary.table
    )
    new_df = make_chunks_df(*unchanged, ("twice", "b"), ("twice", "b"), ("blanked", ""))
    report_df = StoredTermIndex(spark, str(tmp_path)).refresh(new_df)
    assert_same_rows(
        report_df.drop("page_index", "chunk_index"),
        [
            (None, "removed", None, None),
            (None, "added", 1, 1 + math.log(7 / 2)),
            ("null", "kept", 0, 0.0),
            ("empty", "kept", 0, 0.0),
            ("twice", "kept", 1, math.sqrt(2) * (1 + math.log(7 / 3))),
            ("gone", "removed", None, None),
            ("blanked", "changed", 0, 0.0),
        ],
    )


def test_bucket_count_increases_only_on_significant_input_growth(spark):
    small_df, medium_df, large_df = (spark.range(n * 10**8) for n in (10, 15, 100))
    num_buckets = estimate_bucket_count(small_df, 10)
    assert (
        estimate_bucket_count(medium_df, 10, num_buckets)
        == num_buckets
        < estimate_bucket_count(medium_df, 10)
    )
    assert estimate_bucket_count(large_df, 10, num_buckets) >= 10 * num_buckets
