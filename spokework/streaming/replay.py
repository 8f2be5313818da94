"""Replay stored data to a streaming job in batches, for backfills and restart testing."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokework.functions.times import timestamp_ntz_literal
from spokework.plans.workspace import new_scratch_path
from spokework.sources import files, folders


class RowReplaySource:
    """Replay source that splits a table's rows round-robin into batches of Parquet files.

    Every batch spans the whole table, so the job sees late, duplicate and out-of-order rows.
    """

    def __init__(self, rows: DataFrame, count: int = 3) -> None:
        self.count = count
        self._spark = rows.sparkSession
        self._rows = rows
        self._folder = new_scratch_path(self._spark, "deliveries")
        batched_df = rows.withColumn(
            "delivery", F.pmod(F.monotonically_increasing_id(), count)
        )
        batched_df.write.partitionBy("delivery").parquet(f"{self._folder}/waiting")
        folders.make_dirs(self._spark, f"{self._folder}/inbox")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the delivered rows."""
        reader = self._spark.readStream.schema(self._rows.schema)
        return reader.parquet(f"{self._folder}/inbox", recursiveFileLookup=True)

    def deliver(self, batch_index: int) -> None:
        """Move one batch to the inbox. An empty batch writes an empty file so the job still runs."""
        staging_path = f"{self._folder}/waiting/delivery={batch_index}"
        target_path = f"{self._folder}/inbox/{batch_index}"
        if folders.exists(self._spark, staging_path):
            folders.move(self._spark, staging_path, target_path)
        else:
            self._rows.limit(0).write.parquet(target_path)


class FileReplaySource:
    """Replay source that writes files to ``inbox`` in batches ordered by modification time.

    Each input row describes one file with ``file_path``, ``content`` and ``modified_at``.
    """

    def __init__(self, staged_files: DataFrame, count: int = 2) -> None:
        self.count = count
        self.inbox = new_scratch_path(staged_files.sparkSession, "inbox")
        self._staged = staged_files
        quantiles = [(batch_index + 1) / count for batch_index in range(count)]
        self._cut_offs = staged_files.agg(
            F.percentile_approx("modified_at", quantiles)
        ).first()[0]
        folders.make_dirs(staged_files.sparkSession, self.inbox)

    def deliver(self, batch_index: int) -> None:
        """Write one batch to the inbox. An empty source writes an empty file so the job still runs."""
        if self._cut_offs is None:
            folders.write_text(
                self._staged.sparkSession, f"{self.inbox}/empty-{batch_index}", ""
            )
            return
        batch_df = self._staged
        if batch_index < self.count - 1:
            batch_df = batch_df.where(
                F.col("modified_at")
                <= timestamp_ntz_literal(self._cut_offs[batch_index])
            )
        if batch_index > 0:
            batch_df = batch_df.where(
                F.col("modified_at")
                > timestamp_ntz_literal(self._cut_offs[batch_index - 1])
            )
        files.write_files(batch_df, self.inbox)


def replay(
    start_query: Callable[[], StreamingQuery],
    *sources: RowReplaySource | FileReplaySource,
) -> None:
    """After delivering each batch, restart the query from its checkpoint and await termination."""
    for batch_index in range(max(source.count for source in sources)):
        for source in sources:
            if batch_index < source.count:
                source.deliver(batch_index)
        start_query().awaitTermination()
