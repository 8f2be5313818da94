"""Approximate nearest-neighbour search by Euclidean distance, using multiprobe cross-polytope LSH.

Vectors and the queries that probe their bucket are cogrouped into tiles of bounded size, which
spreads a skewed bucket across tasks. Each tile ranks its candidates exactly and emits only the top
hits. Hash tables are processed sequentially, so only one table's shuffle is on disk at a time, and
later tables prune candidates that are farther than the query's ``k``-th hit in the first table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.llm import ragged
from spokework.llm.cross_polytope import CrossPolytopeLSH
from spokework.llm.scratch import Materializer, scratch, stored
from spokework.operators.lookup import LookupTable
from spokework.operators.ranking import top_k_per_group
from spokework.plans import sizing

_HITS = "query_id long, vec_id long, score double"

# Approximate limits on the vectors and queries per tile, and on the rows a task holds at once.
_TILE_VECTORS = 2048
_TILE_QUERIES = 1024
_GROUP_ROWS = 32_768

# Vectors per brute-force batch, sized so that the matrices fit in the CPU cache.
_SCAN_VECTORS = 512

# Tolerance well above the relative rounding error of a double-precision matrix product.
_ROUNDING = 1e-12


@dataclass(frozen=True)
class NeighbourIndex:
    """An LSH index: each valid vector with its bucket per table, plus the probe count for queries.

    ``pilot_recall`` is the recall achieved on the pilot sample with that many probes. A row is
    ``findable`` unless ``k + 1`` rows with smaller ids have the same vector, since those always win
    the tie-break.
    """

    rows: DataFrame
    size: int
    hashes: CrossPolytopeLSH
    k: int
    probes: int = 1
    pilot_recall: float = 1.0

    def search(self, queries: DataFrame) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each (``vec_id``, ``embedding``) query.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in
        double precision. Ties are broken by the smaller id, and a query never matches its own id.
        Queries with fewer than ``k`` hits are retried with more probes, up to every bucket. Queries
        that ``build_index`` would reject return no rows. Each query's results are independent of
        the other queries.
        """
        with scratch(queries.sparkSession) as materialize:
            queries = materialize(
                _get_valid_vectors(queries).where(
                    F.size("embedding") == len(self.hashes.centre)
                )
            )
            completed_hits, probes = [], self.probes
            while True:
                hits = materialize(self._probe(queries, probes, materialize))
                completed_ids = hits.where(F.col("rank") == self.k).select("query_id")
                queries = materialize(
                    queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
                )
                if probes >= self.hashes.buckets or queries.isEmpty():
                    break
                completed_hits.append(hits.join(completed_ids, "query_id", "left_semi"))
                probes *= 4
            for previous_hits in completed_hits:
                hits = hits.unionByName(previous_hits)
            return stored(hits.select("query_id", "rank", "vec_id", "score"))

    def _probe(
        self, queries: DataFrame, probes: int, materialize: Materializer
    ) -> DataFrame:
        """Return the ranked hits from probing ``probes`` buckets in each table."""
        bucketed_queries = materialize(_with_buckets(queries, self.hashes, probes))
        findable = self.rows.where("findable")

        def count_splits(rows: DataFrame, max_rows: int, name: str) -> DataFrame:
            aggs = F.count("*").alias(f"in_{name}"), F.ceil(
                F.count("*") / max_rows
            ).alias(name)
            return (
                rows.select(F.explode("buckets").alias("bucket"))
                .groupBy("bucket")
                .agg(*aggs)
            )

        vector_splits = count_splits(findable, _TILE_VECTORS, "slices")
        grid = materialize(
            vector_splits.join(
                count_splits(bucketed_queries, _TILE_QUERIES, "blocks"), "bucket"
            )
        )
        n_shuffle_rows = (
            grid.agg(F.expr("sum(in_slices * blocks + in_blocks * slices)")).first()[0]
            or 0
        )
        n_groups = max(
            sizing.get_core_count(queries.sparkSession),
            n_shuffle_rows // self.hashes.tables // _GROUP_ROWS,
        )
        grid_lookup = LookupTable(
            grid.select("bucket", "slices", "blocks"), ["bucket"], stored=True
        )

        def group_into_tiles(
            rows: DataFrame, table: int, split_col: str, replicate_col: str
        ):
            buckets_per_table = F.expr(f"int(size(buckets) div {self.hashes.tables})")
            bucket = F.explode(
                F.slice("buckets", table * buckets_per_table + 1, buckets_per_table)
            )
            tiled = (
                grid_lookup.attach(
                    rows.withColumn("bucket", bucket).drop("buckets"), "inner"
                )
                .withColumn(split_col, F.pmod(F.xxhash64("vec_id"), split_col))
                .withColumn(
                    replicate_col,
                    F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1)),
                )
                .withColumn("tile", F.xxhash64("bucket", "slices", "blocks"))
                .drop("bucket", "slices", "blocks", "findable")
            )
            return tiled.withColumn("group", F.pmod("tile", F.lit(n_groups))).groupBy(
                "group"
            )

        k = self.k

        def search_table(table: int, table_queries: DataFrame) -> DataFrame:
            return (
                group_into_tiles(table_queries, table, "blocks", "slices")
                .cogroup(group_into_tiles(findable, table, "slices", "blocks"))
                .applyInArrow(
                    lambda query_group, vector_group: _rank_tiles(
                        query_group, vector_group, k
                    ),
                    _HITS,
                )
            )

        first_hits = materialize(
            _top_k_hits(
                search_table(0, bucketed_queries.withColumn("reach", F.lit(math.inf))),
                k,
            )
        )
        kth_distances = (
            first_hits.where(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "reach")
        )
        bounded_queries = bucketed_queries.join(
            kth_distances.hint("merge"), "vec_id", "left"
        ).fillna({"reach": math.inf})
        bounded_queries = materialize(bounded_queries)
        hits = first_hits.drop("rank")
        for table in range(1, self.hashes.tables):
            hits = hits.union(materialize(search_table(table, bounded_queries)))
        return _top_k_hits(hits, k)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    tables: int = 8,
    bucket_size: int = 128,
    pilot_size: int = 256,
    seed: int = 0,
) -> NeighbourIndex:
    """Index (``vec_id``, ``embedding``) rows and tune the probe count to reach ``recall``.

    Tuning uses a pilot sample of at most ``pilot_size`` rows. Its mean centres the hash functions,
    and its exact ``k`` nearest neighbours among all rows, found by brute force, are the ground truth
    for choosing the probe count.

    A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Duplicate ids keep the smallest
    vector. Other columns are ignored, and empty input produces an index that returns no hits.
    """
    if min(k, tables, bucket_size, pilot_size) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "recall must be above 0 and at most 1, and the other parameters positive"
        )
    with scratch(vectors.sparkSession) as materialize:
        valid_vectors = materialize(_get_valid_vectors(vectors))
        length_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        dimensions, size = length_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            0,
        )
        valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)
        pilot = (
            valid_vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(pilot_size)
            .toArrow()
        )

        centre = (
            _to_embedding_matrix(pilot).mean(axis=0) if size else np.zeros(dimensions)
        )
        lsh = CrossPolytopeLSH(
            centre, tables, max((size // bucket_size).bit_length(), 4), seed
        )
        rows = stored(_with_buckets(_flag_retrievable(valid_vectors, k), lsh, 1))
        index = NeighbourIndex(rows, size, lsh, k)
        return _tune_probes(index, pilot, recall) if size > 1 else index


def find_exact_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of a small set of queries by brute force."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_matrix, top_hits = (
            queries["vec_id"].to_numpy(),
            _to_embedding_matrix(queries),
            _best([], k),
        )
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_SCAN_VECTORS):
                vector_arrays = chunk["vec_id"].to_numpy(), _to_embedding_matrix(chunk)
                candidates = _find_candidate_pairs(
                    query_ids,
                    query_matrix,
                    _kth_distance(top_hits, query_ids, k),
                    *vector_arrays,
                    k,
                )
                top_hits = _best(
                    [[column.to_numpy() for column in top_hits.columns], candidates], k
                )
        yield from top_hits.to_batches()

    return _top_k_hits(
        vectors.select("vec_id", "embedding").mapInArrow(scan_partition, _HITS), k
    )


def _tune_probes(
    index: NeighbourIndex, pilot: pa.Table, recall: float
) -> NeighbourIndex:
    """Return the index with the fewest probes that reach ``recall``, searching in steps of 25%."""
    ground_truth = find_exact_neighbours(index.rows.where("findable"), pilot, index.k)
    neighbours = (
        ground_truth.join(index.rows, "vec_id").select("query_id", "buckets").toArrow()
    )
    query_ids = neighbours["query_id"].to_numpy()
    neighbour_buckets = ragged.from_lists(neighbours["buckets"])[0].reshape(
        len(neighbours), -1
    )
    pilot_ids, pilot_vectors, probes = (
        pilot["vec_id"].to_numpy(),
        _to_embedding_matrix(pilot),
        1,
    )
    while True:
        n_recalled = sum(
            np.isin(neighbour_buckets[query_ids == query_id], probed_buckets)
            .any(axis=1)
            .sum()
            for query_id, probed_buckets in zip(
                pilot_ids, _get_probe_buckets(index.hashes, pilot_vectors, probes)
            )
        )
        if n_recalled >= recall * len(neighbours):
            return replace(
                index, probes=probes, pilot_recall=n_recalled / len(neighbours)
            )
        probes = min(math.ceil(1.25 * probes), index.hashes.buckets)


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        # Spark orders NaN above infinity, so this comparison excludes both.
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    is_finite_nonzero = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    valid_vectors = vectors.where(is_finite_nonzero & F.col("vec_id").isNotNull())
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _flag_retrievable(vectors: DataFrame, k: int) -> DataFrame:
    """Flag the first ``k + 1`` ids per distinct vector as ``findable``: ``k`` hits plus the query."""
    lowest_ids = top_k_per_group(vectors, ["embedding"], k + 1, F.col("vec_id"))
    cutoff_ids = lowest_ids.where(F.col("rank") > k).select(
        "embedding", F.col("vec_id").alias("last")
    )
    findable = F.coalesce(F.col("vec_id") <= F.col("last"), F.lit(True)).alias(
        "findable"
    )
    return (
        LookupTable(cutoff_ids, ["embedding"])
        .attach(vectors)
        .select("vec_id", "embedding", findable)
    )


def _with_buckets(vectors: DataFrame, lsh: CrossPolytopeLSH, probes: int) -> DataFrame:
    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_rows_per_batch(probes)):
                buckets = _get_probe_buckets(lsh, _to_embedding_matrix(chunk), probes)
                offsets = np.arange(len(chunk) + 1) * buckets.shape[1]
                yield chunk.append_column(
                    "buckets", ragged.to_lists(buckets.ravel(), offsets)
                )

    return vectors.mapInArrow(
        assign_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
    )


def _get_probe_buckets(
    lsh: CrossPolytopeLSH, vectors: np.ndarray, probes: int
) -> np.ndarray:
    """Return one row per vector with its probe buckets across all tables."""
    batch_size = _rows_per_batch(probes)
    chunks = [
        lsh.probe(vectors[start : start + batch_size], probes)
        for start in range(0, len(vectors), batch_size)
    ]
    return np.concatenate(chunks).reshape(len(vectors), -1)


def _rows_per_batch(probes: int) -> int:
    return max(2048 // probes, 1)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    distinct_hits = hits.repartition("query_id").distinct()
    return top_k_per_group(
        distinct_hits, ["query_id"], k, F.col("score"), F.col("vec_id")
    )


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        ragged.from_lists(rows["embedding"])[0]
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _rank_tiles(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits per query. Every tile must contain both queries and vectors."""

    def split_by_tile(
        rows: pa.Table, *extra_cols: str
    ) -> Iterator[tuple[np.ndarray, ...]]:
        rows = rows.sort_by("tile")
        split_points = ragged.run_offsets(rows["tile"].to_numpy())[1:-1]
        columns = (
            rows["vec_id"].to_numpy(),
            _to_embedding_matrix(rows),
            *(rows[n].to_numpy() for n in extra_cols),
        )
        return zip(*(np.split(column, split_points) for column in columns))

    tile_pairs = zip(
        split_by_tile(queries, "reach"), split_by_tile(vectors), strict=True
    )
    return _best(
        [
            _find_candidate_pairs(*query_tile, *vector_tile, k)
            for query_tile, vector_tile in tile_pairs
        ],
        k,
    )


def _find_candidate_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    reach: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> list[np.ndarray]:
    """Return query ids, vector ids and exact distances for a superset of each query's top ``k``
    within its search radius, ``reach``.

    Pairs are prefiltered with a matrix product, allowing for its rounding error.
    """
    vector_sq_norms = np.square(vectors).sum(axis=1)
    query_sq_norms = np.square(queries).sum(axis=1, keepdims=True)
    # Lower bound on the squared distance, omitting the query's squared norm.
    lower_bounds = -2 * queries @ vectors.T
    lower_bounds += (1 - _ROUNDING) * vector_sq_norms
    is_candidate = (
        lower_bounds <= np.square(reach)[:, None] - (1 - _ROUNDING) * query_sq_norms
    )
    is_candidate &= query_ids[:, None] != ids
    if len(rows_over_k := np.flatnonzero(is_candidate.sum(axis=1) > k)):
        upper_bounds = np.where(
            is_candidate[rows_over_k],
            lower_bounds[rows_over_k] + 2 * _ROUNDING * vector_sq_norms,
            np.inf,
        )
        upper_bounds.partition(k - 1)
        is_candidate[rows_over_k] &= (
            lower_bounds[rows_over_k]
            <= upper_bounds[:, [k - 1]] + 2 * _ROUNDING * query_sq_norms[rows_over_k]
        )
    query_indices, vector_indices = np.nonzero(is_candidate)
    distances = np.sqrt(
        np.square(queries[query_indices] - vectors[vector_indices]).sum(axis=1)
    )
    return [query_ids[query_indices], ids[vector_indices], distances]


def _kth_distance(top_hits: pa.Table, query_ids: np.ndarray, k: int) -> np.ndarray:
    """Return each query's ``k``-th distance in a ``_best`` result, or infinity if it has fewer hits."""
    hit_query_ids = top_hits["query_id"].to_numpy()
    scores = np.append(top_hits["score"].to_numpy(), np.inf)
    starts, ends = (
        np.searchsorted(hit_query_ids, query_ids, side) for side in ("left", "right")
    )
    return np.where(ends - starts == k, scores[ends - 1], np.inf)


def _best(parts: list[list[np.ndarray]], k: int) -> pa.Table:
    """Merge ``_find_candidate_pairs`` results into the top ``k`` distinct hits per query."""
    empty_columns = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    query_ids, ids, scores = map(np.concatenate, zip(empty_columns, *parts))
    order = np.lexsort([ids, scores, query_ids])
    order = order[ragged.run_offsets(query_ids[order], ids[order])[:-1]]
    order = order[
        ragged.concat_ranges(0, np.diff(ragged.run_offsets(query_ids[order]))) < k
    ]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": ids[order], "score": scores[order]}
    )
