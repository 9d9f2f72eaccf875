"""Streaming ingestion of `::`-delimited ratings files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from tastemill.functions.stats import total
from tastemill.sources.lines import DAT_RATINGS, OK
from tastemill.sources.tables import SCHEMAS
from tastemill.streaming.job import StreamJob


class RatingsIngest(StreamJob):
    """Appends valid lines from `stream_lines` to `ratings` and rejected lines to `quarantine`.

    The result contains ingestion statistics per file.
    """

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        super().__init__(spark, store_path)
        self.ratings = self.log("ratings", SCHEMAS["star_ratings"])
        self.quarantine = self.log(
            "quarantine", "file_name string, line string, status string"
        )
        schema = "file_name string, n_good bigint, n_rejected bigint, rating_sum bigint"
        self._tallies = self.table("tallies", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        rejected_text = when(col("status") != OK, col("line"))
        return DAT_RATINGS.parse(stream).withColumn("line", rejected_text)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("status") == OK
        self.ratings.write(batch_id, batch_df.filter(is_valid))
        self.quarantine.write(batch_id, batch_df.filter(~is_valid))
        # A file is never split across batches, so its statistics never need updating.
        file_stats = batch_df.groupBy("file_name").agg(
            count_if(is_valid).alias("n_good"),
            count_if(~is_valid).alias("n_rejected"),
            total("rating").alias("rating_sum"),
        )
        self._tallies.write(batch_id, file_stats)

    def result(self) -> DataFrame:
        return self._tallies.read()
