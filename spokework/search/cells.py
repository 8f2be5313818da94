"""K-means clustering of chunk embeddings into a small number of cells."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.documents.chunks import CHUNK_KEY
from spokework.functions.arrays import unit_vector
from spokework.operators.clustering import fit_k_means, refine_clusters
from spokework.plans.sizing import checkpoint_counted
from spokework.search.vectors import filter_valid_embeddings
from spokework.sources.snapshots import SnapshotStore

_CENTROIDS_SCHEMA = "cell int, centre array<double>, cell_size bigint"


def cluster_chunks(
    chunks: DataFrame, folder: str, k: int = 16, convergence_threshold: float = 0.99
) -> DataFrame:
    """Store k-means centroids and each chunk's ``cell``, ``cell_size`` and centroid ``distance``.

    Clusters are refined until the fraction of chunks assigned to their nearest centroid reaches
    ``convergence_threshold``.
    """
    spark = chunks.sparkSession
    vector = unit_vector(F.col("embedding")).alias("vector")
    vectors, count = checkpoint_counted(
        filter_valid_embeddings(chunks).select(*CHUNK_KEY, vector)
    )
    if count == 0:
        centroids, sizes = [], []
        assignments = vectors.selectExpr(
            "*", "0 AS cell", "0L AS cell_size", "0D AS distance"
        )
    else:
        clusters = refine_clusters(
            vectors, fit_k_means(vectors, count, k), convergence_threshold
        )
        centroids = clusters.centres.tolist()
        sizes = clusters.sizes.tolist()
        assignments = clusters.place(vectors)
    centroid_table = pa.table(
        {"cell": list(range(len(sizes))), "centre": centroids, "cell_size": sizes}
    )
    return SnapshotStore(spark, folder).write(
        assignments.select(*CHUNK_KEY, "cell", "cell_size", "distance"),
        centres=spark.createDataFrame(centroid_table, _CENTROIDS_SCHEMA).coalesce(1),
    )
