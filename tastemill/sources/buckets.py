"""A Parquet folder bucketed by its first column, so joins on that key do not shuffle it.

Each bucket is written and joined by a single task. To avoid skew, hot keys such as a popular
movie's id are stored separately in unbucketed files that many tasks can process in parallel.

Spark reads bucketing metadata only from its catalog. The folder is registered as a uniquely named
external table just long enough to plan a write or a scan, so no persistent metastore is needed.
"""

import contextlib
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, regexp_extract
from pyspark.sql.types import StructType

from tastemill.plans.skew import HotKeys
from tastemill.sources import filesystem

_BUCKETED, _CROWDED = "bucketed", "crowded"
# Prefix of an empty marker file whose name ends with the bucket count.
_COUNT_MARKER = "_buckets-"
# Matches the bucket id that Spark embeds in bucket file names.
_BUCKET_IN_FILE_NAME = r"_(\d+)\."


@dataclass(frozen=True)
class BucketedFolder:
    """A dataset at `path`, hash-bucketed by its first column into `n_buckets` sorted files."""

    spark: SparkSession
    path: str
    schema: StructType
    n_buckets: int

    @staticmethod
    def write(
        df: DataFrame, path: str, n_buckets: int, options: Mapping[str, int]
    ) -> None:
        """Write `df` in the bucketed layout, creating the `_SUCCESS` marker last.

        `df` is evaluated several times, so it should be cheap to scan.
        """
        spark, key_col = df.sparkSession, df.columns[0]
        n_buckets = min(
            n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        )
        hot_keys = [
            value for value in HotKeys.find(df, key_col).shards if value is not None
        ]
        is_skewed = col(key_col).isNull() | col(key_col).isin(hot_keys)

        skewed_rows = df.filter(is_skewed).repartitionByRange(*df.columns[:2])
        writer = skewed_rows.sortWithinPartitions(key_col).write.options(**options)
        writer.parquet(f"{path}/{_CROWDED}", mode="overwrite")
        writer = (
            df.filter(~is_skewed)
            .repartition(n_buckets, key_col)
            .write.options(**options)
        )
        writer = writer.bucketBy(n_buckets, key_col).sortBy(key_col)
        with _temp_table_name(spark) as name:
            location = filesystem.qualify_path(spark, f"{path}/{_BUCKETED}")
            writer.saveAsTable(name, "parquet", "overwrite", path=location)
        for marker in (f"{_BUCKETED}/{_COUNT_MARKER}{n_buckets}", "_SUCCESS"):
            filesystem.touch(spark, f"{path}/{marker}")

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> "BucketedFolder | None":
        """Open a folder created by `write`. Return None if the folder is not bucketed."""
        markers = filesystem.glob(spark, f"{path}/{_BUCKETED}/{_COUNT_MARKER}*")
        return (
            cls(spark, path, schema, int(markers[0].rpartition("-")[2]))
            if markers
            else None
        )

    def files_holding(self, keys: DataFrame) -> DataFrame:
        """Return a plain Parquet scan, pruned to the files that may contain `keys`."""
        bucket = pmod(F.hash(self._first), lit(self.n_buckets)).alias("bucket")
        bucket_ids = (
            self._values(keys).select(bucket).distinct().toArrow()["bucket"].to_pylist()
        )
        file_bucket = regexp_extract(
            "_metadata.file_name", _BUCKET_IN_FILE_NAME, 1
        ).cast("int")
        return (
            self._scan(_BUCKETED)
            .filter(file_bucket.isin(bucket_ids))
            .union(self._scan(_CROWDED))
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows whose bucket key occurs in `keys`. Only `keys` is shuffled."""
        key_col = self._first
        distinct_keys = self._values(keys).distinct()
        partitioned_keys = distinct_keys.repartition(self.n_buckets, key_col).hint(
            "merge"
        )
        skewed_rows = self._scan(_CROWDED)
        # Safe to broadcast: `HotKeys` returns at most `MAX_HOT_KEYS` values.
        hot_keys = broadcast(
            skewed_rows.select(key_col).distinct().join(distinct_keys, key_col)
        )
        bucketed_matches = self._bucketed_scan().join(
            partitioned_keys, key_col, "left_semi"
        )
        return bucketed_matches.union(skewed_rows.join(hot_keys, key_col, "left_semi"))

    @property
    def _first(self) -> str:
        return self.schema[0].name

    def _values(self, keys: DataFrame) -> DataFrame:
        # Cast to the bucket key's type, since equal numbers of different types hash differently.
        return keys.select(col(self._first).cast(self.schema[0].dataType))

    def _scan(self, subdir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{subdir}")

    def _bucketed_scan(self) -> DataFrame:
        with _temp_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema.toDDL()}) USING parquet"
                f" CLUSTERED BY (`{self._first}`) INTO {self.n_buckets} BUCKETS LOCATION {{path}}",
                path=filesystem.qualify_path(self.spark, f"{self.path}/{_BUCKETED}"),
            )
            return self.spark.table(name)


@contextlib.contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    name = f"tastemill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
