"""k-means over a ``vector`` column of doubles. Only the centres are collected to the driver."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.operators.nearest import in_slices
from spokework.plans.sizing import checkpoint_counted
from spokework.plans.workspace import checkpoint

_TRAINING_ROWS_PER_TASK = 100_000
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Clusters:
    """A clustering that assigns each vector to the Voronoi cell of its nearest seed.

    ``centres`` and ``sizes`` are the mean and count of the vectors assigned to each cell.
    """

    seeds: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def place(self, vectors: DataFrame) -> DataFrame:
        """Assign each vector to a cell.

        Adds ``cell``, ``cell_size``, ``distance`` (to that cell's centre) and ``least_distance``
        (to the nearest centre).
        """
        seeds = self.seeds
        centres = self.centres
        sizes = self.sizes

        @F.arrow_udf(
            "cell int, cell_size bigint, distance double, least_distance double"
        )
        def assign_cell_udf(column: pa.Array) -> pa.Array:
            points = as_matrix(column)
            cell_ids = nearest_centres(points, seeds)
            assigned_distances, min_distances = (
                np.linalg.norm(points - centres[indices], axis=1)
                for indices in (cell_ids, nearest_centres(points, centres))
            )
            field_names = ["cell", "cell_size", "distance", "least_distance"]
            return pa.StructArray.from_arrays(
                [cell_ids, sizes[cell_ids], assigned_distances, min_distances],
                field_names,
            )

        assigned_df = vectors.withColumn("_place", assign_cell_udf("vector"))
        return assigned_df.select(*vectors.columns, "_place.*")


def fit_k_means(vectors: DataFrame, n_vectors: int, k: int) -> Clusters:
    """Cluster ``n_vectors`` vectors (at least one) into at most ``k`` cells.

    Intended for ``k`` up to a few hundred. MLlib fits the seeds on all distinct vectors, weighted
    by frequency. These are partitioned and sorted by hash, so the seeds are reproducible.
    """
    weighted_df = vectors.groupBy("vector").agg(F.count("*").alias("weight"))
    n_partitions = 1 + n_vectors // _TRAINING_ROWS_PER_TASK
    sorted_df = weighted_df.repartition(n_partitions, "vector").sortWithinPartitions(
        F.xxhash64("vector")
    )
    training_df, n_distinct = checkpoint_counted(sorted_df)
    if n_distinct <= k or k == 1:
        return _build_clusters(vectors, _sample_seeds(training_df, k))
    features_df = training_df.withColumn("features", array_to_vector(F.col("vector")))
    model = KMeans(weightCol="weight", k=k, seed=1).fit(features_df)
    return _build_clusters(vectors, np.array(model.clusterCenters()))


def fit_approximate_centres(vectors: DataFrame, k: int, steps: int = 4) -> np.ndarray:
    """Fit at most ``k`` approximate centres. Intended for ``k`` in the thousands.

    MLlib's initialization compares all pairs of centres in a single process. To avoid that, this
    starts from ``k`` sampled vectors and runs ``steps`` iterations of Lloyd's algorithm.
    """
    vectors = checkpoint(vectors.select("vector"))
    centres = _sample_seeds(vectors, k)
    for _ in range(steps):
        centres = _build_clusters(vectors, centres).centres
    return centres


def refine_clusters(
    vectors: DataFrame, clusters: Clusters, min_fraction: float
) -> Clusters:
    """Iterate until at least ``min_fraction`` of vectors are assigned to their nearest centre."""
    is_converged = F.col("distance") <= F.col("least_distance") + _DISTANCE_TOLERANCE
    while (
        clusters.place(vectors).agg(F.avg(is_converged.cast("int"))).first()[0]
        < min_fraction
    ):
        clusters = _build_clusters(vectors, clusters.centres)
    return clusters


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centre for each point."""
    half_squared_norms = (centres * centres).sum(axis=1) / 2
    batch_scores = (
        batch @ centres.T - half_squared_norms
        for batch in in_slices(points, len(centres))
    )
    return np.concatenate([scores.argmax(axis=1) for scores in batch_scores]).astype(
        np.int32
    )


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix of doubles."""
    return (
        pc.list_flatten(column).to_numpy().astype(np.float64).reshape(len(column), -1)
    )


def _sample_seeds(vectors: DataFrame, k: int) -> np.ndarray:
    """Return the ``k`` distinct vectors with the lowest hashes, shuffling only the rest's hashes."""
    vector_hash = F.xxhash64("vector")
    lowest_hashes = (
        vectors.select(vector_hash.alias("hash")).distinct().orderBy("hash").take(k)
    )
    threshold = max((row.hash for row in lowest_hashes), default=0)
    candidates_df = vectors.select("vector").where(vector_hash <= threshold).distinct()
    return np.array([row.vector for row in candidates_df.orderBy(vector_hash).take(k)])


def _build_clusters(vectors: DataFrame, seeds: np.ndarray) -> Clusters:
    @F.arrow_udf("int")
    def nearest_seed_udf(column: pa.Array) -> pa.Array:
        return pa.array(nearest_centres(as_matrix(column), seeds))

    grouped = vectors.withColumn("cell", nearest_seed_udf("vector")).groupBy("cell")
    stats_df = grouped.agg(
        Summarizer.mean(array_to_vector(F.col("vector"))), F.count("*")
    )
    cell_ids, centres, sizes = zip(
        *sorted(stats_df.collect(), key=lambda row: row.cell)
    )
    return Clusters(
        seeds[list(cell_ids)], np.array([c.toArray() for c in centres]), np.array(sizes)
    )
