"""Streaming centroid aggregation for labeled points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.functions.stats import round_for_comparison
from tastemill.operators.clustering.clusters import (
    compute_centroids,
    measurement_columns,
    specimens_to_points,
)
from tastemill.sources.tables import MEASUREMENTS
from tastemill.streaming.job import StreamJob


class SpeciesCentroids(StreamJob):
    """Maintains the centroid and within-cluster sum of squares of specimens by plot and species."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, store_path: str) -> None:
        super().__init__(spark, store_path)
        schema = "plot_id bigint, label string, size bigint, vector array<double>, within_ss double"
        self._centroids = self.table("centroids", schema, "plot_id", "label")

    def prepare(self, stream: DataFrame) -> DataFrame:
        labeled_points = specimens_to_points(stream).dropna(subset=["plot_id", "label"])
        return compute_centroids(labeled_points, len(MEASUREMENTS), "plot_id", "label")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._centroids.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._centroids.read().select(
            "plot_id",
            col("label").alias("species"),
            col("size").alias("n_specimens"),
            *measurement_columns(),
            round_for_comparison(col("within_ss")).alias("within_ss"),
        )
