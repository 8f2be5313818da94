"""Dense chunk embeddings and exact search by cosine similarity."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.documents.chunks import CHUNK_KEY
from spokework.functions.arrays import is_valid_vector, unit_vector
from spokework.functions.text import has_text
from spokework.operators.clustering import fit_approximate_centres
from spokework.operators.cones import (
    ConeIndex,
    assign_cell,
    ring_id,
    normalize_embeddings,
)
from spokework.operators.inference import Model, call_model
from spokework.operators.lookup import compute_per_distinct_value
from spokework.operators.nearest import TASK_PAIRS, TopKMatcher, Scores, in_slices
from spokework.plans.sizing import checkpoint_counted, get_core_count
from spokework.plans.workspace import checkpoint

DIMENSIONS = 64

# Number of hash cells used to co-locate filtered questions with the chunks matching their filter.
_SCOPE_CELLS = 256

# A stored chunk's file and row index, which identify it even if its key is null or duplicated.
_ADDRESS = ["stored_file", "stored_row"]


def with_embedding(
    rows: DataFrame,
    text: Column,
    model: Model,
    memo_folder: str | None = None,
    *,
    unique: bool = False,
) -> DataFrame:
    """Add the model's ``embedding`` of each text, or an ``error`` if embedding it failed.

    Null and empty texts are skipped. ``memo_folder`` caches results so that later runs embed only
    new texts. Set ``unique`` if the texts contain no duplicates.
    """
    responses_df = call_model(
        rows,
        F.nullif(text, F.lit("")),
        model,
        response_type="array<double>",
        accept=lambda values: [float(value) for value in values],
        memo_folder=memo_folder,
        unique=unique,
    )
    return responses_df.select(
        *rows.columns, F.col("response").alias("embedding"), "error"
    )


def normalized_embedding() -> Column:
    """Return ``embedding`` scaled to unit length, as the ``vector`` column used in job outputs."""
    return unit_vector(F.col("embedding")).cast("array<float>").alias("vector")


def make_stub_embedding_model(dimensions: int = 8) -> Model:
    """Create a stub embedding model for dry runs that counts code points modulo ``dimensions``."""

    def embed(texts: list[str]) -> list[np.ndarray]:
        code_points = (
            np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts
        )
        return [
            np.bincount(p % dimensions, minlength=dimensions).astype(float)
            for p in code_points
        ]

    return Model(f"code_points_{dimensions}", embed)


def filter_valid_embeddings(rows: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Keep rows whose ``embedding`` has the expected length, finite values and a non-zero norm."""
    return rows.where(is_valid_vector(F.col("embedding"), dimensions))


def filter_searchable_questions(
    questions: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Keep non-blank questions that have a valid embedding."""
    return filter_valid_embeddings(
        questions.where(has_text(F.col("question"))), dimensions
    )


def fit_centroids(valid_df: DataFrame, cells: int) -> np.ndarray:
    """Fit at most ``cells`` centroids to the normalized embeddings. Requires at least one row."""
    return fit_approximate_centres(
        valid_df.select(unit_vector(F.col("embedding")).alias("vector")), cells
    )


class VectorCorpus:
    """Chunks with valid embeddings and selected attributes, prepared once for exact search.

    Once brute-force comparison would cost more than building a ``ConeIndex``, the index is built
    and questions prune the rings that cannot contain a hit. Pruning does not change the results.
    ``pairs_scored`` counts the (distinct question, chunk) pairs compared so far.
    """

    def __init__(
        self,
        chunks: DataFrame,
        attributes: Sequence[str] = (),
        dimensions: int = DIMENSIONS,
        cone_index: ConeIndex | None = None,
    ) -> None:
        """If ``cone_index`` is given, ``chunks`` must be read from Parquet and include ``cell``.

        In that case chunks are scored without their attributes, which are joined to the hits later.
        """
        self._attributes = list(attributes)
        self._fetches_later = cone_index is not None and bool(attributes)
        self._dimensions = dimensions
        self._cones = cone_index
        self.pairs_scored = 0
        columns = [
            *CHUNK_KEY,
            *attributes,
            "embedding",
            F.xxhash64("embedding").alias("content"),
        ]
        if cone_index is None:
            valid_df = filter_valid_embeddings(chunks, dimensions)
            self._chunks, self._count = checkpoint_counted(valid_df.select(*columns))
        else:
            self._chunks = chunks.select(
                *columns,
                "cell",
                "angle",
                F.col("cell").alias("found_in"),
                F.col("_metadata.file_name").alias("stored_file"),
                F.col("_metadata.row_index").alias("stored_row"),
            ).dropna(subset="cell")
            self._count = int(cone_index.sizes.sum())

    def search(
        self, questions: DataFrame, k: int = 5, filters: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return the ``k`` nearest chunks for each question.

        The result has ``question_id``, ``rank``, the chunk key, the attributes and ``score``.
        ``filters`` maps question columns to chunk columns. A question with a non-null filter value
        is compared only with the chunks that have the same value in the mapped column.
        """
        filters = filters or {}
        passthrough_cols = (
            [*_ADDRESS, "found_in"] if self._fetches_later else self._attributes
        )
        matcher = TopKMatcher(cosine_scores, k, CHUNK_KEY, passthrough_cols)
        filter_markers = [F.when(F.col(name).isNotNull(), name) for name in filters]
        active_filters = F.array_compact(F.array(*filter_markers)).cast("array<string>")

        def find_hits(probes: DataFrame) -> DataFrame:
            probes = checkpoint(probes)
            hit_dfs = []
            cells = []
            for filter_names, count in probes.groupBy(
                active_filters
            ).count().collect() or [([], 0)]:
                group_df = probes.where(
                    active_filters == F.lit(filter_names).cast("array<string>")
                )
                if filter_names:
                    hit_dfs.append(
                        self._in_scope(
                            matcher, group_df, {n: filters[n] for n in filter_names}
                        )
                    )
                    cells.append(
                        _routing_columns([filters[n] for n in filter_names])["cell"]
                    )
                else:
                    hit_dfs.append(
                        self._anywhere(
                            matcher, group_df.select("probe", "embedding"), count
                        )
                    )
                    cells.append(F.col("cell"))
            if self._fetches_later:
                return self._with_attributes(hit_dfs, cells)
            return reduce(DataFrame.unionByName, hit_dfs)

        input_cols = ["embedding", *filters]
        searchable_df = filter_searchable_questions(questions, self._dimensions).select(
            "question_id", *input_cols
        )
        return compute_per_distinct_value(
            searchable_df, input_cols, "probe", find_hits
        ).drop(*input_cols)

    def match_in_cells(
        self, matcher: TopKMatcher, probes: DataFrame, cells: Column
    ) -> DataFrame:
        """Return each probe's top chunks from the cells listed in the array column ``cells``."""
        return self._match(
            matcher,
            _route_probes_to_cells(cells, probes),
            self._chunks,
            self._cones.sizes,
        )

    def _anywhere(
        self, matcher: TopKMatcher, probes: DataFrame, count: int
    ) -> DataFrame:
        if self._cones is None:
            cells = math.isqrt(self._count)
            indexing_cost = 8 * (
                cells * self._count + TASK_PAIRS * get_core_count(probes.sparkSession)
            )
            if self.pairs_scored + count * self._count <= indexing_cost:
                self.pairs_scored += count * self._count
                return matcher.match(probes, self._chunks, self._count)
            self._divide(cells)

        embedding = F.col("embedding")
        k = matcher.k
        cone_index = self._cones
        initial_hits_df = checkpoint(
            self.match_in_cells(matcher, probes, cone_index.nearest_cells(embedding, k))
        )
        thresholds_df = (
            initial_hits_df.where(F.col("rank") == k)
            .select("probe", "score")
            .hint("merge")
        )
        candidate_rings = cone_index.contending_rings(
            embedding, k, F.coalesce("score", F.lit(-1))
        )
        routed_probes_df = _route_probes_to_cells(
            candidate_rings, probes.join(thresholds_df, "probe", "left")
        )
        chunks_by_ring_df = self._chunks.withColumn("cell", ring_id())
        ring_hits_df = self._match(
            matcher, routed_probes_df, chunks_by_ring_df, cone_index.ring_sizes.ravel()
        )
        return matcher.best_of(initial_hits_df.unionByName(ring_hits_df))

    def _in_scope(
        self, matcher: TopKMatcher, probes: DataFrame, filters: Mapping[str, str]
    ) -> DataFrame:
        chunks = self._chunks.withColumns(_routing_columns(list(filters.values())))
        chunks = chunks.withColumn("found_in", F.col("cell"))
        chunk_counts = dict(chunks.groupBy("cell").count().collect())
        cell_sizes = [chunk_counts.get(cell, 0) for cell in range(_SCOPE_CELLS)]
        return self._match(
            matcher,
            probes.withColumns(_routing_columns(list(filters))),
            chunks,
            cell_sizes,
        )

    def _with_attributes(
        self, hit_dfs: Sequence[DataFrame], cells: Sequence[Column]
    ) -> DataFrame:
        """Union the hits of several searches and join attributes from only the cells with a hit.

        ``cells`` contains, for each search, the expression it used to assign chunks to cells.
        """
        hit_dfs = list(map(checkpoint, hit_dfs))
        is_in_hit_cell = F.lit(False)
        for hits_df, cell in zip(hit_dfs, cells):
            is_in_hit_cell |= cell.isin(
                [row[0] for row in hits_df.select("found_in").distinct().collect()]
            )
        attributes_df = self._chunks.where(is_in_hit_cell).select(
            *_ADDRESS, *self._attributes
        )
        joined_df = reduce(DataFrame.unionByName, hit_dfs).join(
            attributes_df.hint("merge"), _ADDRESS
        )
        return joined_df.select("probe", "rank", *CHUNK_KEY, *self._attributes, "score")

    def _match(
        self,
        matcher: TopKMatcher,
        routed_probes_df: DataFrame,
        chunks: DataFrame,
        cell_sizes: Sequence[int],
    ) -> DataFrame:
        routed_probes_df = checkpoint(routed_probes_df).dropna(subset="cell")
        probe_counts = dict(routed_probes_df.groupBy("cell").count().collect())
        cell_shapes = [
            (probe_counts.get(cell, 0), int(size))
            for cell, size in enumerate(cell_sizes)
        ]
        self.pairs_scored += sum(map(math.prod, cell_shapes))
        candidates_df = chunks.where(
            f"cell IN ({', '.join(map(str, [-1, *probe_counts]))})"
        )
        unused_cols = {*self._attributes, *_ADDRESS, "found_in", "angle"} - set(
            matcher.attributes
        )
        return matcher.match_in_cells(
            routed_probes_df, candidates_df.drop(*unused_cols), cell_shapes
        )

    def _divide(self, cells: int) -> None:
        centroids = fit_centroids(self._chunks, cells)
        assigned_df = self._chunks.withColumn(
            "place", assign_cell(F.col("embedding"), centroids)
        )
        self._chunks = checkpoint(assigned_df.select(*self._chunks.columns, "place.*"))
        self._cones = ConeIndex.measure(self._chunks, centroids)


def cosine_scores(questions: pa.Table, chunks: pa.Table) -> Iterator[Scores]:
    """Yield a tile's cosine similarities between each question and the chunks in its ``scope``."""
    query_vectors = normalize_embeddings(questions["embedding"])
    chunk_vectors = normalize_embeddings(chunks["embedding"])
    for question_indices, chunk_indices in _iter_scope_indices(questions, chunks):
        candidates = chunk_vectors[chunk_indices].T
        for batch in in_slices(question_indices, len(chunk_indices)):
            yield batch, chunk_indices, query_vectors[batch] @ candidates


def _routing_columns(column_names: Sequence[str]) -> dict[str, Column]:
    """Return ``scope`` and ``cell`` columns that co-locate rows with equal ``column_names`` values."""
    scope = F.to_json(F.array(*(F.col(name).cast("string") for name in column_names)))
    return {"scope": scope, "cell": F.pmod(F.hash(scope), _SCOPE_CELLS)}


def _route_probes_to_cells(cells: Column, probes: DataFrame) -> DataFrame:
    return probes.select("probe", "embedding", F.explode_outer(cells).alias("cell"))


def _iter_scope_indices(
    questions: pa.Table, chunks: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if "scope" not in questions.column_names:
        yield np.arange(len(questions)), np.arange(len(chunks))
        return
    for scope in questions["scope"].unique():
        yield tuple(
            np.flatnonzero(pc.equal(table["scope"], scope))
            for table in (questions, chunks)
        )
