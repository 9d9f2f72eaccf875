"""Base class for streaming jobs, providing a storage directory and exactly-once batch commits."""

import abc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemill.plans.scratch import scratch_path, scratch_scope
from tastemill.sources.incremental import IncrementalTable


class StreamJob(abc.ABC):
    """A streaming job that stores its checkpoint and tables under `store_path`.

    On restart, Spark replays the unfinished micro-batch with the same ID, and each table skips IDs
    it has already committed. No job sets a watermark, so late rows are never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        self.spark = spark
        self.store = store_path.rstrip("/")

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    @abc.abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows and write the results."""

    @abc.abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume with trigger interval `every` (e.g. '1 minute'), else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._process)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, *keys: str) -> IncrementalTable:
        """Return an incremental table in the job's storage directory."""
        return IncrementalTable(self.spark, f"{self.store}/{name}", schema, keys)

    def log(self, name: str, schema: str) -> IncrementalTable:
        """Return an append-only table. Compaction is disabled because the job never reads it."""
        return IncrementalTable(
            self.spark, f"{self.store}/{name}", schema, compact_every=None
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so stateful operators run exactly once, even if every table has
        # already committed it. Read it back in the caller's session, where AQE applies.
        with scratch_scope(self.spark):
            path = scratch_path(self.spark, "batch")
            batch_df.write.parquet(path)
            self.commit(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)
