"""A persisted vector index of chunks, with text and keyword, for later jobs to search and refresh.

k-means clusters ``n`` chunks into about ``sqrt(n)`` cells. Exact search prunes the regions that
cannot contain a hit; approximate search prunes the cells that are unlikely to contain one.
"""

import math
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.documents.chunks import CHUNK_KEY
from spokework.functions.arrays import is_valid_vector
from spokework.functions.text import has_text, text_digest
from spokework.operators import cones
from spokework.operators.cones import ConeIndex, assign_cell, normalize_embeddings
from spokework.operators.inference import Model
from spokework.operators.lookup import LookupTable, compute_per_distinct_value
from spokework.operators.nearest import TopKMatcher, in_slices
from spokework.plans.workspace import checkpoint
from spokework.search import refreshing, vectors
from spokework.search.vectors import VectorCorpus
from spokework.sources.snapshots import (
    SnapshotStore,
    write_and_read,
    write_snapshot_metadata,
)

ATTRIBUTES = ("chunk_text", "keyword")


class VectorIndex:
    """A vector index in a folder. ``cells`` overrides the target cell count on build or refresh."""

    def __init__(
        self, spark: SparkSession, folder: str, cells: int | None = None
    ) -> None:
        self._snapshots = SnapshotStore(spark, folder)
        self._cells = cells

    def exists(self) -> bool:
        """Return whether an index has been built in this folder."""
        return self._snapshots.exists()

    def entries(self) -> DataFrame:
        """Return every chunk with its ``ATTRIBUTES``, ``embedding`` or ``error``, and ``cell``.

        Chunks without a valid embedding have a null cell and never appear in search results.
        """
        return self._snapshots.read()

    def build(
        self,
        chunks: DataFrame,
        model: Model | None = None,
        as_of: datetime | None = None,
    ) -> None:
        """Rebuild the index from ``chunks``, which are current at ``as_of`` (default: now).

        ``model`` embeds the chunk text. Without it, ``chunks`` must have an ``embedding`` column.
        """
        if model is None:
            precomputed_df = _select_chunk_attributes(
                chunks, "embedding", F.lit(None).cast("string").alias("error")
            )
            self._publish(precomputed_df, None, as_of)
        else:
            self._publish(
                _embed_incrementally(None, chunks, model).drop("embedded"), model, as_of
            )

    def refresh(
        self,
        chunks: DataFrame,
        model: Model,
        freshness: timedelta = timedelta(hours=5),
        now: datetime | None = None,
    ) -> DataFrame:
        """Incrementally update the index from ``chunks``, unless it is newer than ``freshness``.

        Only texts with no stored embedding under any chunk key are sent to the model.
        Returns, for each old or new chunk, its ``action``, whether this call ``embedded`` it, and
        its attributes and unit ``vector`` after the refresh.
        """
        self._check(model)
        old_df = self.entries()
        new_df, was_embedded = old_df, F.lit(False)
        if refreshing.is_stale(self._snapshots, freshness, now):
            self._publish(
                _embed_incrementally(old_df, chunks, model),
                model,
                now,
                self._cones().centres,
            )
            new_df = self.entries()
            was_embedded = F.col("embedded")
        detail_cols = (
            was_embedded.alias("embedded"),
            *ATTRIBUTES,
            vectors.normalized_embedding(),
        )
        return refreshing.diff_chunks(old_df, new_df, *detail_cols).fillna(
            False, "embedded"
        )

    def embed_questions(
        self, questions: DataFrame, model: Model, memo_folder: str | None = None
    ) -> DataFrame:
        """Add ``embedding`` or ``error`` to each non-blank question, using the index's model."""
        self._check(model)
        text = F.when(has_text(F.col("question")), F.col("question"))
        return vectors.with_embedding(
            questions.drop("embedding"), text, model, memo_folder
        )

    def corpus(self) -> VectorCorpus:
        """Return the stored chunks as a corpus for exact search."""
        cone_index = self._cones()
        return VectorCorpus(
            self.entries(), ATTRIBUTES, cone_index.centres.shape[1], cone_index
        )

    def search_nearly(
        self,
        questions: DataFrame,
        k: int = 5,
        coverage: float = 0.995,
        min_cells: int = 4,
    ) -> DataFrame:
        """Return each question's approximate ``k`` nearest chunks, with exact cosine as ``score``.

        ``coverage`` is the target recall: a question probes the cells expected to contain that
        fraction of its nearest chunks. That means few cells for a question inside a cluster and
        many for one far from every cluster.
        """
        cone_index = self._cones()
        dimensions = cone_index.centres.shape[1]
        corpus = VectorCorpus(self.entries(), (), dimensions, cone_index)
        matcher = TopKMatcher(vectors.cosine_scores, k, CHUNK_KEY)
        cells = _select_probe_cells(
            cone_index.centres, cone_index.sizes, k, coverage, min_cells
        )
        searchable_df = vectors.filter_searchable_questions(questions, dimensions)
        return compute_per_distinct_value(
            searchable_df.select("question_id", "embedding"),
            ["embedding"],
            "probe",
            lambda probes: corpus.match_in_cells(matcher, probes, cells),
        ).drop("embedding")

    def _cones(self) -> ConeIndex:
        return ConeIndex.from_rows(self._snapshots.read("centres", cones.SCHEMA))

    def _check(self, model: Model) -> None:
        if (index_model_name := self._snapshots.notes()["model"]) != model.name:
            raise ValueError(
                f"the index holds vectors of the model {index_model_name}, not of {model.name}"
            )

    def _publish(
        self,
        df: DataFrame,
        model: Model | None,
        as_of: datetime | None,
        centroids: np.ndarray | None = None,
    ) -> None:
        spark = df.sparkSession
        df = checkpoint(df)
        embedding = F.col("embedding")
        dimensions = vectors.DIMENSIONS
        if model is not None:
            dimensions = df.agg(F.mode(F.array_size(embedding), True)).first()[0] or 1
        valid_df = vectors.filter_valid_embeddings(df, dimensions)
        valid_count = valid_df.count()
        target_cells = self._cells or math.isqrt(valid_count)
        if valid_count == 0:
            centroids = np.zeros((1, dimensions))
        elif (
            centroids is None
            or not centroids.any()
            or not target_cells / 2 < len(centroids) < target_cells * 2
        ):
            centroids = vectors.fit_centroids(valid_df, target_cells)

        assignment = assign_cell(
            F.when(is_valid_vector(embedding, dimensions), embedding), centroids
        )
        assigned_df = df.withColumn("place", assignment).select(*df.columns, "place.*")
        with self._snapshots.publishing(
            refreshing.get_snapshot_version(self._snapshots, as_of)
        ) as path:
            # Cluster the files by cell so that a search can skip the cells it does not probe.
            sorted_df = assigned_df.hint("rebalance", "cell").sortWithinPartitions(
                "cell"
            )
            stored_df = write_and_read(sorted_df, f"{path}/rows")
            ConeIndex.measure(stored_df, centroids).to_rows(spark).write.parquet(
                f"{path}/centres"
            )
            write_snapshot_metadata(spark, path, {"model": model and model.name})


def _select_chunk_attributes(chunks: DataFrame, *extra_cols: Column | str) -> DataFrame:
    keyword = (
        F.col("keyword")
        if "keyword" in chunks.columns
        else F.expr("NULL::string AS keyword")
    )
    return chunks.select(*CHUNK_KEY, "chunk_text", keyword, *extra_cols)


def _embed_incrementally(
    entries: DataFrame | None, chunks: DataFrame, model: Model
) -> DataFrame:
    """Add an ``embedding`` to each chunk, reusing any that ``entries`` has for the same text.

    The remaining texts are sent to the model. A chunk with unique text keeps its columns through
    the model call, so only chunks with duplicate text need a join.
    """
    text = F.col("chunk_text")
    cached_embedding = F.col("held")
    chunks = checkpoint(
        _select_chunk_attributes(chunks, text_digest(text).alias("digest"))
    )
    distinct_texts_df = _deduplicate_by_text(chunks, entries)
    responses_df = vectors.with_embedding(
        distinct_texts_df, F.when(cached_embedding.isNull(), text), model, unique=True
    )
    is_sent = cached_embedding.isNull() & (text != "")
    embedding_cols = {
        "embedding": F.coalesce(cached_embedding, "embedding"),
        "embedded": is_sent,
    }
    embedded_df = responses_df.withColumns(embedding_cols).drop("held")

    duplicate_lookup = LookupTable(
        embedded_df.where("copies > 1").drop(*CHUNK_KEY, "keyword"), ["digest"]
    )
    duplicates_df = duplicate_lookup.attach_shuffled(chunks.drop("chunk_text"))
    return (
        embedded_df.where("copies = 1")
        .unionByName(duplicates_df)
        .drop("digest", "copies")
    )


def _deduplicate_by_text(chunks: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Return one row per text with its count (``copies``) and any cached embedding (``held``)."""
    df = chunks.selectExpr("*", "NULL::array<double> AS held", "1 AS copies")
    if entries is not None:
        cached_df = entries.select(
            "chunk_text", F.col("embedding").alias("held")
        ).dropna()
        cached_df = cached_df.select(
            text_digest(F.col("chunk_text")).alias("digest"), "held"
        )
        df = df.unionByName(cached_df, allowMissingColumns=True)
    first_values = [
        F.first(name, True).alias(name) for name in df.drop("digest", "copies").columns
    ]
    return (
        df.groupBy("digest")
        .agg(*first_values, F.sum("copies").alias("copies"))
        .where("copies > 0")
    )


def _select_probe_cells(
    centroids: np.ndarray,
    cell_sizes: np.ndarray,
    k: int,
    coverage: float,
    min_cells: int,
) -> Column:
    """Return the cells to probe for each ``embedding``, covering at least ``k`` chunks in total."""

    @F.arrow_udf("array<int>")
    def choose_cells(embeddings: pa.Array) -> pa.Array:
        query_vectors = normalize_embeddings(embeddings)
        selected_cells = []
        for batch in in_slices(np.arange(len(query_vectors)), len(centroids)):
            expected_hits = _estimate_hits_per_cell(
                query_vectors[batch], centroids, cell_sizes, k
            )
            ranked_cells = (-expected_hits).argsort(axis=1, kind="stable")
            cumulative_hits = np.take_along_axis(
                expected_hits, ranked_cells, axis=1
            ).cumsum(axis=1)
            below_target = (cumulative_hits < coverage * cumulative_hits[:, -1:]) | (
                cell_sizes[ranked_cells].cumsum(axis=1) < k
            )
            probe_counts = np.maximum(below_target.sum(axis=1) + 1, min_cells)
            selected_cells += [
                cells[:n].tolist() for cells, n in zip(ranked_cells, probe_counts)
            ]
        return pa.array(selected_cells, pa.list_(pa.int32()))

    return choose_cells("embedding")


def _estimate_hits_per_cell(
    query_vectors: np.ndarray, centroids: np.ndarray, cell_sizes: np.ndarray, k: int
) -> np.ndarray:
    """Estimate how many of each question's ``k`` nearest chunks fall in each cell.

    A cell's scores are modelled as a logistic distribution around its centroid's score, with a
    spread that grows as the centroid's norm shrinks. Bisection finds the score threshold that ``k``
    chunks are expected to exceed.
    """
    means = query_vectors @ centroids.T
    spread = np.sqrt(
        np.maximum(1 - (centroids * centroids).sum(axis=1), 1e-4) / centroids.shape[1]
    )
    steepness = math.pi / (math.sqrt(12) * spread)
    threshold = np.zeros((len(query_vectors), 1))
    for step in 0.5 ** np.arange(12):
        expected_hits = cell_sizes * (1 + np.tanh((means - threshold) * steepness)) / 2
        threshold += np.where(expected_hits.sum(axis=1, keepdims=True) > k, step, -step)
    return expected_hits
