"""Length-bucketed batching, with bucket boundaries chosen to minimise padding."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokework.llm import ragged
from spokework.llm.scratch import (
    select_id_and_text,
    ensure_materialized,
    repartition_small_input,
)
from spokework.llm.tokenizer import SLICE_BYTES, Tokenizer
from spokework.operators.ranking import with_running_total

_SEQUENCES = "doc_id long, piece int, n_tokens int, tokens binary"

# Approximate padded tokens per lane, a hash partition of a bucket that is numbered in one task.
_LANE_TOKENS = 1 << 16


def split_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int = 2048
) -> DataFrame:
    """Tokenise each text, append end-of-text and split into chunks of up to ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``n_tokens`` and ``tokens`` (the token ids as bytes of
    ``tokenizer.dtype``). Long texts are never truncated. A null or empty text yields only the
    end-of-text token. Every row is processed regardless of its id, and other columns are ignored.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(tokenizer.ranks)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Tokenizer(broadcast_ranks.value)
        for batch in ragged.slice_text_batches(batches, SLICE_BYTES):
            tokens, offsets = encoder.encode(batch["text"])
            counts = -(-np.diff(offsets) // max_length)
            row_indices = ragged.parent_indices(counts)
            pieces = ragged.concat_ranges(0, counts)
            piece_offsets = np.append(
                offsets[row_indices] + pieces * max_length, len(tokens)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": pieces.astype(np.int32),
                    "n_tokens": np.diff(piece_offsets).astype(np.int32),
                    "tokens": ragged.to_binary(tokens, piece_offsets),
                }
            )

    return repartition_small_input(select_id_and_text(docs)).mapInArrow(
        tokenize_and_split, _SEQUENCES
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket boundaries that minimise total padding.

    ``histogram`` maps each length to its sequence count, and sequences are padded up to the next
    boundary. Uses dynamic programming: the optimum for ``b`` buckets up to a given length is the
    optimum for ``b - 1`` buckets up to some shorter length, plus one bucket for the remainder. Ties
    are broken in favour of the earlier boundary.
    """
    if buckets < 1:
        raise ValueError("buckets must be positive")
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = ragged.counts_to_offsets([histogram[length] for length in lengths])
    cost = np.append(0, lengths) * cum_counts
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        prev_cost, cost, best_split = cost, cost.copy(), np.zeros(len(cost), np.int64)
        for end, length in enumerate(lengths, 1):
            split_costs = prev_cost[:end] + length * (
                cum_counts[end] - cum_counts[:end]
            )
            best_split[end] = split_costs.argmin()
            cost[end] = split_costs[best_split[end]]
        backpointers.append(best_split)

    ends = [len(lengths)]
    for best_split in reversed(backpointers):
        ends.append(best_split[ends[-1]])
    return [int(lengths[end - 1]) for end in reversed(ends) if end]


def form_batches(
    sequences: DataFrame, buckets: int = 16, token_budget: int = 65_536
) -> DataFrame:
    """Assign the rows of ``split_sequences`` to batches of at most ``token_budget`` padded tokens.

    Adds ``bucket`` (0-based), ``padded_length`` (the bucket boundary), ``batch_id`` (consecutive
    from 0, in bucket order) and ``batch_row`` (0-based). Only the last batch of a bucket can be
    partial. Rows within a bucket are ordered by a hash of id and piece, so the result is
    independent of input partitioning. Duplicate rows each get their own position. Other columns are
    dropped, and empty input returns no rows. Raises ``ValueError`` if a sequence exceeds the budget.
    """
    sequences = ensure_materialized(
        sequences.select("doc_id", "piece", "n_tokens", "tokens")
    )
    # Clamp over-budget lengths into a single bin to bound the size of the histogram.
    clamped_length = F.least("n_tokens", F.lit(token_budget + 1))
    histogram = dict(sequences.groupBy(clamped_length).count().collect())
    if token_budget + 1 in histogram or min(histogram, default=1) < 1:
        raise ValueError(f"every sequence must have from 1 to {token_budget} tokens")

    boundaries = np.array(optimal_boundaries(histogram, buckets) or [1])
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // boundaries
    batch_offsets = ragged.counts_to_offsets(-(-bucket_sizes // batch_sizes))
    lane_counts = bucket_sizes * boundaries // _LANE_TOKENS + 1

    bucket = sum(
        (F.col("n_tokens") > int(boundary)).cast("int") for boundary in boundaries
    )
    numbered = _with_bucket_row_number(
        sequences.withColumn("bucket", bucket), _lookup_by_bucket(lane_counts)
    )
    row_number = F.col("number")
    batch_size = _lookup_by_bucket(batch_sizes)
    return numbered.select(
        *sequences.columns,
        "bucket",
        _lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
        (
            _lookup_by_bucket(batch_offsets)
            + F.call_function("div", row_number, batch_size)
        ).alias("batch_id"),
        (row_number % batch_size).cast("int").alias("batch_row"),
    )


def pad_batches(batched_sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Collate the output of ``form_batches`` into one padded, training-ready row per batch.

    ``tokens`` is a row-major matrix with ``padded_length`` columns, padded with end-of-text tokens,
    and ``lengths`` holds the unpadded length of each row. No batch exceeds its token budget.
    """
    pad_token = np.array(tokenizer.end_of_text, tokenizer.dtype).tobytes()
    padded = F.rpad(
        "tokens", F.col("padded_length") * len(pad_token), F.lit(pad_token)
    ).alias("tokens")
    rows = F.sort_array(
        F.collect_list(F.struct("batch_row", "n_tokens", padded))
    ).alias("rows")
    matrix = F.aggregate("rows.tokens", F.lit(b""), lambda acc, row: F.concat(acc, row))
    batch_keys = ["batch_id", "bucket", "padded_length"]
    return (
        batched_sequences.groupBy(*batch_keys)
        .agg(rows)
        .select(
            *batch_keys, F.col("rows.n_tokens").alias("lengths"), matrix.alias("tokens")
        )
    )


def _with_bucket_row_number(sequences: DataFrame, n_lanes: Column) -> DataFrame:
    """Add ``number``, a 0-based row number per bucket, with one shuffle and no single-task bucket."""
    sort_key = F.xxhash64("doc_id", "piece")
    lane_keys = ["bucket", "lane"]
    salted = sequences.withColumn("lane", F.pmod(sort_key, n_lanes))
    lane_offsets = with_running_total(
        salted.groupBy(*lane_keys).count(),
        "reached",
        F.col("count"),
        F.col("lane"),
        F.shiftright("lane", 12),
        ["bucket"],
    ).select(*lane_keys, (F.col("reached") - F.col("count")).alias("start"))
    lane_row_number = F.row_number().over(
        Window.partitionBy(*lane_keys).orderBy(sort_key, "tokens")
    )
    return salted.join(lane_offsets.hint("shuffle_hash"), lane_keys).withColumn(
        "number", F.col("start") + lane_row_number - 1
    )


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return F.array(*(F.lit(int(value)).cast("long") for value in values))[
        F.col("bucket")
    ]
