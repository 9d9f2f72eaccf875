"""SparkSession setup for the CLI. Library callers may supply their own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

FORCE_SKEW_JOIN = "spark.sql.adaptive.forceOptimizeSkewedJoin"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These must be set before Spark starts. The jobs run many short plans, so per-plan and
# per-expression overhead adds up: recompilation, class loader creation and call site capture.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Applied only when not already set by the cluster or the user.
DEFAULT_SETTINGS = {
    # Splitting a join partition skewed by a popular movie is worth a possible extra shuffle.
    FORCE_SKEW_JOIN: "true",
    # Streaming state holds every event id, which makes it too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the library's default settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("tastemill")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = dict(DEFAULT_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults[SHUFFLE_PARTITIONS] = str(spark.sparkContext.defaultParallelism)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
