"""Top-k search of a corpus for many probes (queries), without materializing the cross join.

A *tile* pairs a block of probes with a block of corpus rows, both of bounded size. A task scores it
as a matrix and emits only ``k`` rows per probe, and a top-k window merges the tiles. Probes that
are small enough to broadcast form a single block, and the corpus is not shuffled. Otherwise both
sides are hash-partitioned into blocks by key. Either way, frequent terms, vectors or documents
cannot cause skew.

An index can narrow the search by assigning both sides to *cells*. Only tiles within a cell are
scored, and larger cells are split into more tiles.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokework.operators.ranking import top_k_per_group
from spokework.plans.sizing import (
    checkpoint_with_stats,
    get_core_count,
    should_broadcast,
)

# Target rows per side of a tile, and the minimum number of pairs that justifies a separate task.
BLOCK_ROWS = 32_768
TASK_PAIRS = 4_000_000

# Scores are rounded to this many decimals for ranking, so summation order cannot break a tie.
RANKING_DECIMALS = 9

_MATRIX_CELLS = 1 << 20

# Probe row indices, ascending corpus row indices, and their score matrix. A scorer yields these
# for a tile's probes and corpus, and may prune pairs that cannot reach the top k.
Scores = tuple[np.ndarray, np.ndarray, np.ndarray]
Scorer = Callable[[pa.Table, pa.Table], Iterator[Scores]]


@dataclass(frozen=True)
class TopKMatcher:
    """Finds each probe's top ``k`` corpus rows: ``probe``, ``rank``, key, attributes and ``score``.

    Probes have a binary ``probe`` ID. Corpus rows have a unique ``key``, which also breaks ties. If
    the corpus has a ``content`` hash column, each tile scores only the first ``k`` rows per hash.
    """

    scorer: Scorer
    k: int
    key: Sequence[str]
    attributes: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    def match(
        self, probes: DataFrame, corpus: DataFrame, max_corpus_rows: int
    ) -> DataFrame:
        """Return the top matches in the whole corpus, which has at most ``max_corpus_rows`` rows."""
        probes, probe_stats = checkpoint_with_stats(probes)
        if not should_broadcast(probe_stats, corpus):
            return self.match_in_cells(
                probes, corpus, [(probe_stats.rows, max_corpus_rows)]
            )
        broadcast_probes = probes.sparkSession.sparkContext.broadcast(probes.toArrow())

        def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                yield from self._score_tile(broadcast_probes.value, block).to_batches()

        return self.best_of(corpus.mapInArrow(score_blocks, self._hit_schema(corpus)))

    def match_in_cells(
        self,
        probes: DataFrame,
        corpus: DataFrame,
        cell_sizes: Sequence[tuple[int, int]],
    ) -> DataFrame:
        """Return the top matches within the cells that each probe is assigned to.

        ``cell_sizes`` holds the probe count and corpus row count of each cell. With more than one
        cell, both sides need a zero-based ``cell`` column.
        """

        def score_tile(probe_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
            return self._score_tile(probe_block, corpus_block)

        probe_tiles, corpus_tiles = _assign_tiles(probes, corpus, self.key, cell_sizes)
        tiles = probe_tiles.groupBy("tile").cogroup(corpus_tiles.groupBy("tile"))
        return self.best_of(tiles.applyInArrow(score_tile, self._hit_schema(corpus)))

    def best_of(self, hits_df: DataFrame) -> DataFrame:
        """Merge hits from different parts of the corpus into the top ``k`` per probe."""
        order_by = [
            F.rint(F.col("score") * 10**RANKING_DECIMALS).desc(),
            *map(F.asc, self.key),
        ]
        top_df = top_k_per_group(hits_df, ["probe"], self.k, *order_by)
        return top_df.select("probe", "rank", *self.key, *self.attributes, "score")

    def _score_tile(self, probe_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        corpus_block = corpus_block.sort_by([(name, "ascending") for name in self.key])
        if "content" in corpus_block.column_names:
            corpus_block = _limit_duplicates(corpus_block, self.k)
        partial_hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(probe_block) and len(corpus_block):
            for chunk in self.scorer(probe_block, corpus_block):
                partial_hits.append(_select_top_k_per_row(*chunk, self.k))
        probe_idx, corpus_idx, scores = map(np.concatenate, zip(*partial_hits))
        hits = corpus_block.select([*self.key, *self.attributes]).take(corpus_idx)
        hits = hits.append_column("score", [scores])
        return hits.append_column("probe", probe_block["probe"].take(probe_idx))

    def _hit_schema(self, corpus: DataFrame) -> StructType:
        schema = corpus.select(*self.key, *self.attributes).schema.toNullable()
        return schema.add("score", "double").add("probe", "binary")


def in_slices(rows: np.ndarray, num_columns: int) -> list[np.ndarray]:
    """Split ``rows`` into chunks so that a matrix with ``num_columns`` takes a few megabytes."""
    return np.array_split(
        rows, max(1, min(len(rows), len(rows) * num_columns // _MATRIX_CELLS))
    )


def cumcount_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return, for each element of a sorted array, the number of equal elements before it."""
    return np.arange(len(sorted_values)) - sorted_values.searchsorted(sorted_values)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of about ``BLOCK_ROWS`` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_tiles(
    probes: DataFrame,
    corpus: DataFrame,
    key: Sequence[str],
    cell_sizes: Sequence[tuple[int, int]],
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` column to both sides, replicating each row once per block of the other side."""
    num_cores = get_core_count(probes.sparkSession)
    grid_shapes = [_compute_grid_shape(*sizes, num_cores) for sizes in cell_sizes]
    tile_offsets = [0, *accumulate(map(math.prod, grid_shapes))]
    height, width = (
        _lookup_by_cell(block_counts) for block_counts in zip(*grid_shapes)
    )
    num_pairs = sum(map(math.prod, cell_sizes))
    num_corpus_rows = sum(n for _, n in cell_sizes)
    target_tasks = max(1, num_pairs // TASK_PAIRS, num_corpus_rows // BLOCK_ROWS)
    num_tasks = min(tile_offsets[-1], target_tasks, 16 * num_cores)

    def partition_by_tile(
        rows: DataFrame, grid_row: Column, grid_column: Column
    ) -> DataFrame:
        tile_id = (
            _lookup_by_cell(tile_offsets[:-1])
            + F.col("_row") * width
            + F.col("_column")
        )
        replicated_df = rows.withColumn("_row", grid_row).withColumn(
            "_column", grid_column
        )
        return replicated_df.select(
            *rows.columns, tile_id.alias("tile")
        ).repartitionById(num_tasks, "tile")

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    return (
        partition_by_tile(
            probes, F.pmod(F.hash("probe"), height), explode_range(width)
        ),
        partition_by_tile(corpus, explode_range(height), F.pmod(F.hash(*key), width)),
    )


def _compute_grid_shape(
    probes: int, num_corpus_rows: int, num_cores: int
) -> tuple[int, int]:
    """Return the number of probe blocks and corpus blocks in a cell."""
    height = max(1, math.ceil(probes / BLOCK_ROWS))
    width_for_parallelism = (
        min(num_cores, probes * num_corpus_rows // TASK_PAIRS) // height
    )
    return height, max(
        1, math.ceil(num_corpus_rows / BLOCK_ROWS), width_for_parallelism
    )


def _lookup_by_cell(values: Sequence[int]) -> Column:
    if len(values) == 1:
        return F.lit(values[0])
    return F.expr(f"array({', '.join(map(str, values))})[cell]")


def _limit_duplicates(corpus_block: pa.Table, k: int) -> pa.Table:
    """Keep the first ``k`` rows per ``content``, within each ``scope`` if that column exists."""
    group_ids = (
        corpus_block["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    if "scope" in corpus_block.column_names:
        scope_ids = (
            corpus_block["scope"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        group_ids = group_ids + len(corpus_block) * scope_ids.astype(np.int64)
    sort_idx = group_ids.argsort(kind="stable")
    return corpus_block.take(
        np.sort(sort_idx[cumcount_sorted(group_ids[sort_idx]) < k])
    )


def _select_top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> Scores:
    """Return row, column and score of each row's top ``k`` matches; ties go to the earlier column."""
    rounded_scores = np.rint(scores * 10**RANKING_DECIMALS)
    threshold = (
        np.partition(rounded_scores, -k, axis=1)[:, [-k]]
        if len(columns) > k
        else -np.inf
    )
    row_idx, col_idx = np.nonzero(rounded_scores >= threshold)
    top_idx = np.lexsort([-rounded_scores[row_idx, col_idx], row_idx])[
        cumcount_sorted(row_idx) < k
    ]
    return (
        rows[row_idx[top_idx]],
        columns[col_idx[top_idx]],
        scores[row_idx[top_idx], col_idx[top_idx]],
    )
