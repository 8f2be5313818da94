"""Dense text embeddings learned from the chunk corpus by latent semantic analysis (LSA).

Terms that occur in similar chunks get similar vectors, so a question can match a chunk that
paraphrases it. The top singular vectors of the TF-IDF matrix are computed by subspace iteration
(Halko, Martinsson and Tropp, "Finding Structure with Randomness", 2011). Each pass multiplies the
whole corpus on the executors. Terms are hashed into a fixed number of slots, so the model that is
broadcast and collected has the same size, 16 MB by default, for any corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.operators.clustering import as_matrix
from spokework.plans.reuse import cached, with_column_no_pushdown
from spokework.search.vectors import DIMENSIONS

NUM_TERM_SLOTS = 1 << 15

_TEXTS_PER_MATRIX = 256


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model with one vector per term slot. Slots unused by the corpus are zero."""

    basis: np.ndarray

    @classmethod
    def fit(
        cls, weighted_texts: DataFrame, dimensions: int = DIMENSIONS, passes: int = 3
    ) -> Self:
        """Fit the model to texts with weighted ``terms``, as returned by ``TermIndex.weigh``."""
        basis = np.random.default_rng(1).standard_normal((NUM_TERM_SLOTS, dimensions))
        with cached(weighted_texts.select(*_slots_and_weights())) as texts:
            for _ in range(passes):
                slots, product = _multiply_by_gram_matrix(texts, basis)
                basis = np.zeros_like(basis)
                if len(slots):
                    left_vectors, singular_values, _ = np.linalg.svd(
                        product, full_matrices=False
                    )
                    basis[slots, : len(singular_values)] = left_vectors * (
                        singular_values > 1e-9 * singular_values[0]
                    )
        return cls(basis)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow()
        term_vectors = as_matrix(table["direction"])
        basis = np.zeros((NUM_TERM_SLOTS, term_vectors.shape[1]))
        basis[table["slot"].to_numpy()] = term_vectors
        return cls(basis)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table of ``slot`` and ``direction``."""
        slots = np.union1d([0], np.flatnonzero(self.basis.any(axis=1)))
        table = pa.Table.from_batches([_to_record_batch(slots, self.basis)])
        spark.createDataFrame(table).coalesce(1).write.parquet(path)

    def embed(self, weighted_texts: DataFrame) -> DataFrame:
        """Add an ``embedding`` from weighted ``terms``. Rows without terms get a zero vector."""
        broadcast_basis = weighted_texts.sparkSession.sparkContext.broadcast(self.basis)

        @F.arrow_udf("array<float>")
        def project_terms(slots: pa.Array, weights: pa.Array) -> pa.Array:
            projections = [
                matrix @ broadcast_basis.value[used_slots]
                for used_slots, matrix in _iter_dense_matrices(slots, weights)
            ]
            return _to_list_array(np.vstack(projections).astype(np.float32))

        return with_column_no_pushdown(
            weighted_texts, "embedding", project_terms(*_slots_and_weights())
        )


def _slots_and_weights() -> list[Column]:
    slots = F.transform("terms.term", lambda term: F.pmod(F.hash(term), NUM_TERM_SLOTS))
    return [slots.alias("slots"), F.col("terms.weight").alias("weights")]


def _multiply_by_gram_matrix(
    texts: DataFrame, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the used slots and their rows of ``X.T @ X @ basis``; ``X`` has one row per text."""
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(broadcast_basis.value.shape)
        for batch in batches:
            for used_slots, matrix in _iter_dense_matrices(
                batch["slots"], batch["weights"]
            ):
                total[used_slots] += matrix.T @ (
                    matrix @ broadcast_basis.value[used_slots]
                )
        yield _to_record_batch(np.flatnonzero(total.any(axis=1)), total)

    partials = texts.mapInArrow(
        compute_partial_products, "slot bigint, direction array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("direction"))))
    product = partials.groupBy("slot").agg(vector_sum.alias("direction")).toArrow()
    broadcast_basis.unpersist()
    if len(product) == 0:
        return np.empty(0, int), np.empty((0, basis.shape[1]))
    product = product.sort_by("slot")
    return product["slot"].to_numpy(), as_matrix(product["direction"])


def _iter_dense_matrices(
    slots: pa.Array, weights: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each batch of texts, yield the slots it uses and a dense matrix over only those slots."""
    for start in range(0, len(slots), _TEXTS_PER_MATRIX):
        batch_slots, batch_weights = (
            a.slice(start, _TEXTS_PER_MATRIX) for a in (slots, weights)
        )
        used_slots, columns = np.unique(
            batch_slots.flatten().to_numpy(), return_inverse=True
        )
        rows = pc.list_parent_indices(batch_slots).to_numpy()
        matrix = np.zeros((len(batch_slots), len(used_slots)))
        np.add.at(matrix, (rows, columns), batch_weights.flatten().to_numpy())
        yield used_slots, matrix


def _to_record_batch(slots: np.ndarray, basis: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"slot": slots, "direction": _to_list_array(basis[slots])})


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
