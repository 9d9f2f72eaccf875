"""Size thresholds at which an operator switches from its default plan to one that splits the work.

Each is a session config. They affect only the choice of plan, never the resulting rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class SessionLimit:
    """An integer session config with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of `df`."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Max rows per key that a single task sorts or joins; larger keys are split across tasks.
KEY_ROWS = SessionLimit("spark.tastemill.keyRows", 1_000_000)

# Compressed input bytes per aggregation task. The rows take about 20 times as much in memory.
TASK_BYTES = SessionLimit("spark.tastemill.taskBytes", 4 << 20)

# Max sets containing an element before the pair-finding operators avoid using it as a join key.
CROWD_SIZE = SessionLimit("spark.tastemill.crowdSize", 300)

# Max co-ratings (a user paired with another rater of a movie) per block of a neighbor search.
# A user who exceeds this alone falls back to a join-based search.
BLOCK_MEETINGS = SessionLimit("spark.tastemill.blockMeetings", 2_000_000)

# Rows on each side of one tile of a many-to-many join.
TILE_ROWS = SessionLimit("spark.tastemill.tileRows", 1_000)

# Max items of a basket to collect into one array.
BASKET_ITEMS = SessionLimit("spark.tastemill.basketItems", 256)

# Max item occurrences in a projected database that a task mines in memory.
MINING_CELLS = SessionLimit("spark.tastemill.miningCells", 2_000_000)

# Max edges in a connected component that a task holds in memory.
COMPONENT_EDGES = SessionLimit("spark.tastemill.componentEdges", 1_000_000)

# Edge count above which a component is split into its blocks before the all-pairs path search.
UNSPLIT_EDGES = SessionLimit("spark.tastemill.unsplitEdges", 50_000)

# Max edges in a block that a task holds as arrays, at about 150 bytes each during a search.
ADJACENCY_EDGES = SessionLimit("spark.tastemill.adjacencyEdges", 4_000_000)

# Max (source, vertex) pairs that the join-based search of larger blocks stores at one time.
SEARCH_PAIRS = SessionLimit("spark.tastemill.searchPairs", 2_000_000_000)

# Max clusters per group that a single task merges; a larger group is merged region by region.
LINKAGE_CLUSTERS = SessionLimit("spark.tastemill.linkageClusters", 20_000)

# Stored table size in bytes above which a lookup first determines which parts it can prune.
LOOKUP_SCAN_BYTES = SessionLimit("spark.tastemill.lookupScanBytes", 64 << 20)

# Bytes per bucket in the snapshot of a stored table.
BUCKET_BYTES = SessionLimit("spark.tastemill.bucketBytes", 32 << 20)

# Vectors on each side of one block of a matrix product.
BLOCK_VECTORS = SessionLimit("spark.tastemill.blockVectors", 8_192)

# Max bytes of a listing, or of a lookup's keys, to broadcast to every executor.
BROADCAST_BYTES = SessionLimit("spark.tastemill.broadcastBytes", 64 << 20)
