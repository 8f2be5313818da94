"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

The documents, each followed by an end-of-text token, are concatenated into one token stream and
split into fixed-length sequences. A keyed permutation assigns each sequence a *slot*, its position
in the training order. Each shard holds a contiguous range of slots at a fixed stride, so a reader
scans the files sequentially and needs only the next slot number to resume.

The texts are tokenised twice, once to count and once to write, so that the tokens are shuffled only
once and never materialized in between.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.llm import ragged
from spokework.llm.feistel import FeistelPermutation
from spokework.llm.scratch import select_id_and_text, ensure_materialized, stored
from spokework.llm.tokenizer import SLICE_BYTES, Tokenizer
from spokework.sources import folders, stores

_LAYOUT_FILE = "layout.json"
_INDEX_SCHEMA = (
    "slot long, position int, sequence_id long, doc_id long, doc_position long"
)


@dataclass(frozen=True)
class Layout:
    """Metadata required to read a folder of shards."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: str

    @classmethod
    def read(cls, folder: str) -> "Layout":
        """Read a folder's layout file. It is written last, so incomplete output has none."""
        return cls(
            **json.loads(
                stores.read_file(
                    *stores.resolve_file_system(f"{folder}/{_LAYOUT_FILE}")
                )
            )
        )

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_training_shards(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    shuffle_key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> DataFrame:
    """Write the shards, their index and their ``Layout`` to a new folder, and return the index.

    The index has one row per document part within a sequence: ``slot``, ``position`` (in the
    sequence), ``sequence_id`` (before the shuffle), ``doc_id``, ``doc_position`` (in the
    document's tokens), ``shard``, ``byte_offset`` (in the shard), ``n_tokens`` and ``crc32``.

    The token stream is ordered by input file path and row, so the same files and ``shuffle_key``
    produce identical bytes on any cluster. Every row is included regardless of its id. A null or
    empty text produces only an end-of-text token, a long text spans multiple sequences, and other
    columns are ignored. The last sequence is padded with end-of-text tokens that have a null
    ``doc_position``. An empty input produces a layout and no shards.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("sequence_length and shard_sequences must be positive")
    spark = docs.sparkSession
    uri = folders.qualify_path(spark, folder)
    broadcast_ranks = spark.sparkContext.broadcast(tokenizer.ranks)
    split_columns = {"file": F.input_file_name(), "byte": F.input_file_block_start()}
    texts = ensure_materialized(select_id_and_text(docs)).withColumns(split_columns)
    texts = texts.withColumn("split", F.xxhash64(*split_columns))

    spans = _compute_split_spans(texts, broadcast_ranks)
    n_tokens = max((end for _, end in spans.values()), default=0)
    dtype = tokenizer.dtype
    layout = Layout(
        n_tokens,
        sequence_length,
        sequences_per_shard,
        dtype.str,
        tokenizer.end_of_text,
        shuffle_key,
    )
    broadcast_spans = spark.sparkContext.broadcast(spans)
    parts_df = texts.drop(*split_columns).mapInArrow(
        lambda batches: _iter_document_parts(
            batches, Tokenizer(broadcast_ranks.value), broadcast_spans.value, layout
        ),
        f"{_INDEX_SCHEMA}, tokens binary",
    )
    token_offset = F.col("slot") % sequences_per_shard * sequence_length + F.col(
        "position"
    )
    sharded_df = parts_df.withColumns(
        {
            "shard": F.expr(f"int(slot div {sequences_per_shard})"),
            "byte_offset": token_offset * dtype.itemsize,
            "n_tokens": F.expr(f"int(length(tokens) div {dtype.itemsize})"),
            "crc32": F.crc32("tokens"),
        }
    )
    # Slots are dense, so the range partition bounds are known without a sampling pass.
    partitioned_df = sharded_df.repartitionById(max(layout.n_shards, 1), "shard")
    index_df = partitioned_df.sortWithinPartitions("slot", "position").mapInArrow(
        lambda batches: _write_shard(batches, uri), sharded_df.drop("tokens").schema
    )
    index_df = stored(index_df, f"{folder}/index")
    with stores.new_file(
        *stores.resolve_file_system(f"{uri}/{_LAYOUT_FILE}")
    ) as stream:
        stream.write(json.dumps(asdict(layout)).encode())
    return index_df


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Needs no Spark session."""
    layout = Layout.read(folder)
    slots = range(first_slot, layout.n_sequences)
    for shard, shard_slots in groupby(
        slots, lambda slot: slot // layout.shard_sequences
    ):
        file_system, path = stores.resolve_file_system(_shard_path(folder, shard))
        with file_system.open_input_file(path) as stream:
            stream.seek(
                max(first_slot - shard * layout.shard_sequences, 0) * layout.stride
            )
            for _ in shard_slots:
                record = stream.read(layout.stride)
                yield np.frombuffer(record, layout.dtype, layout.sequence_length)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _compute_split_spans(
    texts: DataFrame, broadcast_ranks: Broadcast
) -> dict[int, tuple[int, int]]:
    """Return the start and end offsets of each input split in the token stream."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(broadcast_ranks.value)
        for batch in ragged.slice_text_batches(batches, SLICE_BYTES):
            counts = pa.array(tokenizer.count(batch["text"]))
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    split_columns = ["file", "byte", "split"]
    counts_df = texts.select(*split_columns, "text").mapInArrow(
        count_tokens, "file string, byte long, split long, n_tokens long"
    )
    # Safe to collect: one row per split, no more than the driver already holds to plan the scan.
    totals = sorted(
        counts_df.groupBy(*split_columns)
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .collect()
    )
    ends = accumulate(total.n_tokens for total in totals)
    return {
        total.split: (end - total.n_tokens, end) for total, end in zip(totals, ends)
    }


def _iter_document_parts(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    spans: dict[int, tuple[int, int]],
    layout: Layout,
) -> Iterator[pa.RecordBatch]:
    """Tokenise the documents, split them at sequence boundaries and assign each part a slot."""
    for split_id, split_batches in groupby(
        _slice_by_split(batches), lambda batch: batch["split"][0].as_py()
    ):
        stream_offset, end = spans[split_id]
        for batch in split_batches:
            tokens, offsets = tokenizer.encode(batch["text"])
            yield _cut_at_sequence_boundaries(
                tokens, offsets, batch["doc_id"], stream_offset, layout
            )
            stream_offset += len(tokens)
        if stream_offset != end:
            raise RuntimeError("the input changed while its shards were being written")
        if end == layout.n_tokens and (pad_length := -end % layout.sequence_length):
            padding = np.full(pad_length, layout.end_of_text, layout.dtype)
            null_array = pa.nulls(1, pa.int64())
            padding_batch = _cut_at_sequence_boundaries(
                padding, np.array([0, pad_length]), null_array, end, layout
            )
            field_index = padding_batch.schema.get_field_index("doc_position")
            yield padding_batch.set_column(field_index, "doc_position", null_array)


def _slice_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in ragged.slice_text_batches(batches, SLICE_BYTES):
        offsets = ragged.run_offsets(batch["split"].to_numpy())
        for start, end in zip(offsets, offsets[1:]):
            yield batch.slice(start, end - start)


def _cut_at_sequence_boundaries(
    tokens: np.ndarray,
    offsets: np.ndarray,
    doc_ids: pa.Array,
    stream_offset: int,
    layout: Layout,
) -> pa.RecordBatch:
    """Return one row per document part, for tokens that start at ``stream_offset``."""
    length = layout.sequence_length
    boundaries = np.union1d(
        offsets, np.arange(-stream_offset % length, len(tokens), length)
    )
    sequence_ids, positions = np.divmod(stream_offset + boundaries[:-1], length)
    doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return pa.record_batch(
        {
            "slot": FeistelPermutation(layout.n_sequences, layout.key).forward(
                sequence_ids
            ),
            "position": positions.astype(np.int32),
            "sequence_id": sequence_ids,
            "doc_id": doc_ids.take(doc_indices),
            "doc_position": boundaries[:-1] - offsets[doc_indices],
            "tokens": ragged.to_binary(tokens, boundaries),
        }
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to its shard file. Idempotent: a retried task writes the same bytes."""
    for shard, shard_batches in groupby(
        batches, lambda batch: batch["shard"][0].as_py()
    ):
        with stores.new_file(
            *stores.resolve_file_system(_shard_path(folder, shard))
        ) as stream:
            for batch in shard_batches:
                stream.write(b"".join(batch["tokens"].to_pylist()))
                yield batch.drop_columns("tokens")
