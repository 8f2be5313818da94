"""A cone index for pruning exact cosine similarity search.

Vectors are clustered into cells, and each cell is bucketed into rings by angle to the cell's axis.
By the triangle inequality, the angle between a query and a vector is at least the difference of
their angles to the axis. A ring whose lower bound is too large has no matches and can be skipped.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokework.operators.clustering import as_matrix, nearest_centres
from spokework.operators.nearest import in_slices

SCHEMA = "cell int, centre array<double>, ring_sizes array<bigint>"

# The last ring is open-ended and covers all larger angles.
_RINGS, _RING_ANGLE = 12, math.radians(7.5)

# Well above both the rounding error of a bound and the precision at which scores are ranked.
_TOLERANCE = 1e-6


def normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid embeddings to a matrix of L2-normalized rows."""
    return _l2_normalize(as_matrix(embeddings))


def assign_cell(embedding: Column, centres: np.ndarray) -> Column:
    """Return a valid embedding's ``cell`` and ``angle`` to the cell's axis; null for null input."""
    axes = _l2_normalize(centres)

    @F.arrow_udf("cell int, angle double")
    def assign_cell_udf(embeddings: pa.Array) -> pa.Array:
        null_mask = embeddings.is_null().to_numpy(zero_copy_only=False)
        cell_ids = np.zeros(len(null_mask), np.int32)
        angles = np.zeros(len(null_mask))
        if not null_mask.all():
            points = normalize_embeddings(embeddings.drop_null())
            cell_ids[~null_mask] = nearest_centres(points, centres)
            angles[~null_mask] = _cosine_to_angle(
                (points * axes[cell_ids[~null_mask]]).sum(axis=1)
            )
        columns = [pa.array(values, mask=null_mask) for values in (cell_ids, angles)]
        return pa.StructArray.from_arrays(columns, ["cell", "angle"])

    return assign_cell_udf(embedding)


def ring_id() -> Column:
    """Return a row's global ring id from the ``cell`` and ``angle`` set by ``assign_cell``."""
    ring_in_cell = F.least(F.floor(F.col("angle") / _RING_ANGLE), F.lit(_RINGS - 1))
    return (F.col("cell") * _RINGS + ring_in_cell).cast("int")


@dataclass(frozen=True)
class ConeIndex:
    """Each cell's centre, whose direction is its axis, and the number of rows in each ring."""

    centres: np.ndarray
    ring_sizes: np.ndarray

    @classmethod
    def measure(cls, assigned_df: DataFrame, centres: np.ndarray) -> Self:
        """Build the index from rows assigned to ``centres`` by ``assign_cell``."""
        ring_ids, counts = (
            assigned_df.dropna(subset="cell")
            .groupBy(ring_id())
            .count()
            .toArrow()
            .columns
        )
        sizes = np.zeros(len(centres) * _RINGS, np.int64)
        sizes[ring_ids.to_numpy()] = counts.to_numpy()
        return cls(centres, sizes.reshape(-1, _RINGS))

    @classmethod
    def from_rows(cls, df: DataFrame) -> Self:
        """Deserialize an index from the output of ``to_rows``."""
        _, centres, ring_sizes = df.toArrow().sort_by("cell").columns
        return cls(as_matrix(centres), as_matrix(ring_sizes).astype(np.int64))

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the index to a DataFrame with ``SCHEMA`` and one row per cell."""
        columns = [
            np.arange(len(self.centres)),
            self.centres.tolist(),
            self.ring_sizes.tolist(),
        ]
        arrow_table = pa.table(columns, ["cell", "centre", "ring_sizes"])
        return spark.createDataFrame(arrow_table, SCHEMA).coalesce(1)

    @property
    def sizes(self) -> np.ndarray:
        """The number of rows in each cell."""
        return self.ring_sizes.sum(axis=1)

    def nearest_cells(self, embedding: Column, k: int) -> Column:
        """Return the cells nearest to a query that together hold at least ``k`` rows."""
        return self._choose(
            embedding, F.lit(0.0), lambda angles, _: self._is_nearest(angles, k)
        )

    def contending_rings(self, embedding: Column, k: int, min_score: Column) -> Column:
        """Return the rings outside ``nearest_cells`` whose rows could reach ``min_score``."""
        inner_angles = np.arange(_RINGS) * _RING_ANGLE
        outer_angles = np.append(inner_angles[1:], np.pi)

        def is_candidate(angles: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
            angle_gaps = angles[:, :, None] - angles[:, :, None].clip(
                inner_angles, outer_angles
            )
            may_match = (
                np.cos(angle_gaps) >= thresholds[:, None, None] - _TOLERANCE
            ) & (self.ring_sizes > 0)
            return may_match & ~self._is_nearest(angles, k)[:, :, None]

        return self._choose(embedding, min_score, is_candidate)

    def _choose(
        self, embedding: Column, threshold: Column, predicate: Callable
    ) -> Column:
        """Return each query's cell or ring ids selected by ``predicate(angles, thresholds)``."""

        @F.arrow_udf("array<int>")
        def select_ids_udf(embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
            queries = normalize_embeddings(embeddings)
            axes = _l2_normalize(self.centres)
            selected_ids = []
            for batch_indices in in_slices(
                np.arange(len(queries)), self.ring_sizes.size
            ):
                masks = predicate(
                    _cosine_to_angle(queries[batch_indices] @ axes.T),
                    thresholds.to_numpy()[batch_indices],
                )
                selected_ids += [
                    np.flatnonzero(mask).astype(np.int32) for mask in masks
                ]
            return pa.array(selected_ids, pa.list_(pa.int32()))

        return select_ids_udf(embedding, threshold)

    def _is_nearest(self, angles: np.ndarray, k: int) -> np.ndarray:
        # Round so that both search passes rank the cells in the same order for a query.
        order = angles.round(6).argsort(axis=1, kind="stable")
        sizes = self.sizes[order]
        is_nearest = np.zeros(angles.shape, bool)
        np.put_along_axis(is_nearest, order, sizes.cumsum(axis=1) - sizes < k, axis=1)
        return is_nearest


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _cosine_to_angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
