"""Tests for cross-polytope LSH search, checked against brute-force nearest neighbours."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from spokework.llm import neighbours, queries
from spokework.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from spokework.llm.neighbours import build_index
from tests.llm.corpora import table, add_conflicting_columns
from tests.support import assert_same_rows

_VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def _find_exact_neighbours(matrix, query_ids, k):
    matrix = np.array(matrix, np.float32).astype(np.float64)
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        order = [
            n for n in np.argsort(distances, kind="stable").tolist() if n != query_id
        ]
        yield from (
            (query_id, rank, n, float(distances[n]))
            for rank, n in enumerate(order[:k], 1)
        )


def _compute_recall(hits, matrix, query_ids, k):
    """Validate the ranks and distances of the hits, then return recall@k."""
    distances = {
        (q, n): score
        for q, _, n, score in _find_exact_neighbours(matrix, query_ids, len(matrix))
    }
    assert sorted(row[:2] for row in hits) == [
        (q, i + 1) for q in query_ids for i in range(k)
    ]
    assert sorted(hits) == sorted(
        hits, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    exact_scores = [distances[row.query_id, row.vec_id] for row in hits]
    assert [row.score for row in hits] == pytest.approx(exact_scores, rel=1e-12)
    expected = {(q, n) for q, _, n, _ in _find_exact_neighbours(matrix, query_ids, k)}
    return len(expected & {(row.query_id, row.vec_id) for row in hits}) / len(expected)


def _make_vectors_df(spark, matrix):
    return table(
        spark, list(enumerate(np.array(matrix, np.float32).tolist())), _VECTORS_SCHEMA
    )


def test_hadamard_transform_matches_hadamard_matrix():
    matrix = np.ones((1, 1))
    for _ in range(4):
        assert np.allclose(
            hadamard_transform(np.eye(len(matrix))), matrix / np.sqrt(len(matrix))
        )
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (5, 4), (5, 9), (64, 8)])
def test_probing_starts_at_home_bucket_and_covers_all_buckets(dimensions, bits):
    lsh = CrossPolytopeLSH(np.zeros(dimensions), tables=3, bits=bits, seed=0)
    vectors = np.random.default_rng(1).normal(size=(20, dimensions))
    probed_buckets = lsh.probe(vectors, lsh.buckets)
    assert (probed_buckets[:, :, :1] == lsh.probe(4 * vectors, 1)).all()
    assert (np.sort(probed_buckets.reshape(20, -1)) == np.arange(3 * lsh.buckets)).all()


@pytest.mark.parametrize("shape", ["clustered", "uneven lengths"])
def test_recall_meets_target_and_probe_count_adapts_to_data(spark, shape):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(4_000, 24))
    if shape == "clustered":
        matrix = (
            0.2 * matrix + rng.normal(size=(60, 24))[rng.integers(60, size=4_000)] + 9
        )
    else:
        matrix *= rng.lognormal(0, 0.5, (4_000, 1))
    vectors_df = _make_vectors_df(spark, matrix)
    index = build_index(vectors_df, bucket_size=32)
    hits = index.search(vectors_df.where("vec_id % 100 = 0")).collect()
    assert _compute_recall(hits, matrix, range(0, 4_000, 100), 10) >= 0.9
    assert index.pilot_recall >= 0.97
    assert (
        index.probes == 1
        if shape == "clustered"
        else index.probes < index.hashes.buckets / 4
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_buckets_are_tiled_and_ties_break_by_smaller_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TILE_VECTORS", 16)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 8)
    matrix = np.random.default_rng(3).integers(1, 6, (600, 4))
    matrix[::3] = [2, 2, 2, 3]
    vectors_df = _make_vectors_df(spark, matrix)
    index = build_index(vectors_df, k=5, tables=2)
    duplicate_counts = np.unique(matrix, axis=0, return_counts=True)[1]
    assert index.rows.count() == 600
    assert index.rows.where("findable").count() == np.minimum(duplicate_counts, 6).sum()
    hits_df = replace(index, probes=index.hashes.buckets).search(
        vectors_df.where("vec_id % 20 = 0")
    )
    assert_same_rows(hits_df, _find_exact_neighbours(matrix, range(0, 600, 20), 5))


def test_sequential_hash_table_search_returns_top_k_of_all_candidates(spark):
    matrix = np.random.default_rng(4).integers(1, 4, (900, 12)).astype(float)
    vectors_df = _make_vectors_df(spark, matrix)
    index = replace(build_index(vectors_df, k=5, tables=3), probes=1)
    buckets = index.hashes.probe(matrix, 1)
    expected = []
    for query_id in range(0, 900, 30):
        by_distance = _find_exact_neighbours(matrix, [query_id], len(matrix))
        candidates = [
            (n, score)
            for _, _, n, score in by_distance
            if (buckets[n] == buckets[query_id]).any()
        ]
        expected += [
            (query_id, rank, *hit) for rank, hit in enumerate(candidates[:5], 1)
        ]
    assert_same_rows(index.search(vectors_df.where("vec_id % 30 = 0")), expected)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    matrix = [[1, 0], [-1, 0], [0, 3e38], [1, 0]]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [*enumerate([*np.array(matrix, float).tolist(), *invalid_vectors])]
    vectors_df = table(spark, [*rows, rows[1], (None, [1.0, 0.0])], _VECTORS_SCHEMA)
    vectors_df = add_conflicting_columns(vectors_df, "bucket", "score", "query_id")
    assert_same_rows(
        build_index(vectors_df).search(vectors_df),
        _find_exact_neighbours(matrix, range(4), 10),
    )


def test_recall_on_sample_data(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    hits_df = queries.nearest_neighbours(spark, sample_dir)
    assert [dtype for _, dtype in hits_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    matrix = embeddings["embedding"].to_pylist()
    assert (
        _compute_recall(hits_df.collect(), matrix, range(0, len(matrix), 100), 10)
        >= 0.9
    )
