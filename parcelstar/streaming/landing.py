"""Streaming ingestion from a landing directory of Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelstar.filesystem import FileSystem
from parcelstar.operators.batches import split_into_batches
from parcelstar.scratch import new_scratch_path
from parcelstar.session import configure
from parcelstar.sources.store import TableStore

ApplyBatch = Callable[[TableStore, DataFrame, int], None]


@dataclass(frozen=True)
class Landing:
    """Input directory and trigger settings for a streaming job.

    Without ``poll_seconds``, the job processes all available files and exits, which suits a daily schedule. With it,
    the job keeps polling. ``max_files_per_batch`` limits the micro-batch size, and the oldest files are read first.
    """

    folder: str
    max_files_per_batch: int | None = None
    poll_seconds: int | None = None

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the landing directory."""
        df.write.mode("append").parquet(self.folder)

    def follow(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the landing directory as a stream. Columns missing from a file are NULL."""
        FileSystem(spark, self.folder).make_folder(self.folder)
        reader = configure(spark).readStream.schema(schema)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.folder)

    def apply_batches(
        self, stream: DataFrame, store: TableStore, apply_batch: ApplyBatch
    ) -> None:
        """Run a streaming query, checkpointed in the store's directory, and apply each micro-batch exactly once.

        ``apply_batch`` must commit the batch ID atomically with its output, so that a replayed batch can be skipped.
        """

        def apply_idempotently(batch: DataFrame, batch_id: int) -> None:
            if store.has_applied(batch_id):
                # Spark only commits streaming state if the micro-batch is fully consumed.
                batch.write.format("noop").mode("append").save()
            else:
                apply_batch(store, batch, batch_id)

        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(apply_idempotently)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", f"{store.root}/_progress").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def replay(
    archive: DataFrame, order_by: str, job: Callable[[Landing, TableStore], None]
) -> TableStore:
    """Backfill a new job by landing archived rows in ordered batches and restarting the job after each batch."""
    spark = archive.sparkSession
    landing = Landing(new_scratch_path(spark, "landing"))
    output_dir = new_scratch_path(spark, "stream")
    for batch in split_into_batches(archive, order_by):
        landing.deliver(batch)
        job(landing, TableStore(spark, output_dir))
    return TableStore(spark, output_dir)
