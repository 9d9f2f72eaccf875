"""Distance, nearest-neighbor and hierarchical clustering queries on specimens and embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.functions.vectors import is_valid_vector
from tastemill.jobs.clustering import cluster_specimens
from tastemill.operators.clustering import clusters, linkage, spatial
from tastemill.operators.clustering.embeddings import find_approximate_neighbors
from tastemill.plans.ordering import with_group_position
from tastemill.plans.scratch import materialize, scratch_path
from tastemill.queries.sql_parts import USABLE_SPECIMENS
from tastemill.sources.sinks import write_text
from tastemill.sources.tables import MEASUREMENTS, load_table

N_CLUSTERS = 3
CLOSE_RADIUS = 0.2
EMBEDDING_DIMENSIONS = 64

_DIMENSIONS = len(MEASUREMENTS)
_AS_SPECIMENS = {"id": "specimen_id", "label": "species"}


def _load_specimen_points(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.specimens_to_points(load_table(spark, folder, "specimens"))


def _load_plot_points(spark: SparkSession, folder: str) -> DataFrame:
    return _load_specimen_points(spark, folder).dropna(subset=["plot_id"])


def _cluster_plot_points(
    spark: SparkSession, folder: str, counts: Sequence[int] = (N_CLUSTERS,)
) -> DataFrame:
    return linkage.cluster_by_group(
        _load_plot_points(spark, folder), _DIMENSIONS, ["plot_id"], counts
    )


def _load_embedding_points(spark: SparkSession, folder: str) -> DataFrame:
    vector = col("embedding").cast("array<double>").alias("vector")
    embeddings = load_table(spark, folder, "embeddings")
    points = embeddings.select(col("vec_id").alias("id"), vector, "label")
    return points.filter(is_valid_vector(col("vector"), EMBEDDING_DIMENSIONS))


def specimen_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Group all specimens into three labeled clusters and flag misassigned specimens."""
    specimens = load_table(spark, folder, "specimens")
    result = cluster_specimens(
        spark, specimens, N_CLUSTERS, scratch_path(spark, "report")
    )
    return result.members.withColumnsRenamed(_AS_SPECIMENS)


def plot_pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise distances between specimens within each plot."""
    distances = spatial.compute_pairwise_distances(
        _load_plot_points(spark, folder), _DIMENSIONS, "plot_id"
    )
    return distances.withColumnsRenamed({"a": "specimen_a", "b": "specimen_b"})


PLOT_PAIR_DISTANCES_SQL = f"""
WITH {USABLE_SPECIMENS}
SELECT a.specimen_id AS specimen_a, b.specimen_id AS specimen_b, plot_id,
    list_distance(a.point, b.point) AS distance
FROM usable a JOIN usable b USING (plot_id) WHERE a.specimen_id < b.specimen_id"""


def close_point_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of deduplicated points within 0.2 cm and count the specimen pairs for each."""
    pairs = spatial.find_close_pairs(
        _load_specimen_points(spark, folder), CLOSE_RADIUS, _DIMENSIONS
    )
    return pairs.withColumnsRenamed({"a": "point_a", "b": "point_b"})


CLOSE_POINT_PAIRS_SQL = f"""
WITH {USABLE_SPECIMENS},
sites AS (SELECT point, min(specimen_id) AS id, count(*) AS n FROM usable GROUP BY point)
SELECT a.id AS point_a, b.id AS point_b, round(list_distance(a.point, b.point), 9) AS distance,
    if(a.id = b.id, a.n * (a.n - 1) // 2, a.n * b.n) AS n_pairs
FROM sites a JOIN sites b ON a.id <= b.id WHERE distance <= {CLOSE_RADIUS} AND n_pairs > 0"""


def closest_plots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plot's centroid and its nearest neighboring plot by centroid distance."""
    centroids = clusters.compute_centroids(
        _load_plot_points(spark, folder), _DIMENSIONS, "plot_id"
    )
    points = materialize(centroids.select(col("plot_id").alias("id"), "size", "vector"))
    return spatial.find_nearest_neighbors(points, _DIMENSIONS).select(
        col("id").alias("plot_id"),
        col("size").alias("n_specimens"),
        *clusters.measurement_columns(),
        col("nearest_id").alias("nearest_plot_id"),
        "distance",
    )


CLOSEST_PLOTS_SQL = f"""
WITH {USABLE_SPECIMENS},
plots AS (
    SELECT plot_id, count(*) AS n_specimens,
        [avg(sepal_length), avg(sepal_width), avg(petal_length), avg(petal_width)] AS point
    FROM usable WHERE plot_id IS NOT NULL GROUP BY plot_id)
SELECT a.plot_id, a.n_specimens, a.point[1] AS sepal_length, a.point[2] AS sepal_width,
    a.point[3] AS petal_length, a.point[4] AS petal_width, b.plot_id AS nearest_plot_id,
    round(list_distance(a.point, b.point), 9) AS distance
FROM plots a LEFT JOIN plots b ON a.plot_id <> b.plot_id
QUALIFY row_number() OVER (PARTITION BY a.plot_id ORDER BY distance, b.plot_id) = 1"""


def nearest_specimen(spark: SparkSession, folder: str) -> DataFrame:
    """Find each specimen's nearest neighbor in the full table and flag mutual neighbors."""
    neighbors = spatial.find_nearest_neighbors(
        _load_specimen_points(spark, folder).select("id", "vector"), _DIMENSIONS
    )
    return spatial.with_mutual_flag(neighbors.drop("vector")).withColumnsRenamed(
        _AS_SPECIMENS
    )


NEAREST_SPECIMEN_SQL = f"""
WITH {USABLE_SPECIMENS},
nearest AS (
    SELECT a.specimen_id,
        min({{'distance': round(list_distance(a.point, b.point), 9), 'id': b.specimen_id}}) AS best
    FROM usable a LEFT JOIN usable b ON a.specimen_id <> b.specimen_id GROUP BY ALL)
SELECT a.specimen_id, a.best.id AS nearest_id, a.best.distance AS distance,
    coalesce(b.best.id = a.specimen_id, false) AS is_mutual
FROM nearest a LEFT JOIN nearest b ON b.specimen_id = a.best.id"""


def nearest_centroid_species(spark: SparkSession, folder: str) -> DataFrame:
    """Find each specimen's nearest species centroid, to impute labels and spot suspect ones."""
    return (
        clusters.with_nearest_label(_load_specimen_points(spark, folder), _DIMENSIONS)
        .select("id", "label", "nearest_label", "distance")
        .toDF("specimen_id", "species", "nearest_species", "distance")
    )


NEAREST_CENTROID_SPECIES_SQL = f"""
WITH {USABLE_SPECIMENS},
centers AS (
    SELECT species AS nearest_species,
        [avg(sepal_length), avg(sepal_width), avg(petal_length), avg(petal_width)] AS center
    FROM usable WHERE species IS NOT NULL
    GROUP BY species HAVING count(*) * 100 >= (SELECT count(species) FROM usable))
SELECT specimen_id, species, nearest_species, round(list_distance(point, center), 9) AS distance
FROM usable LEFT JOIN centers ON true
QUALIFY row_number() OVER (PARTITION BY specimen_id ORDER BY distance, nearest_species) = 1"""


def plot_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Group each plot's specimens into three clusters using agglomerative clustering."""
    members = _cluster_plot_points(spark, folder)
    return members.select("id", "plot_id", "cluster_id").withColumnsRenamed(
        _AS_SPECIMENS
    )


def plot_merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plot's full dendrogram, which can be cut at any number of clusters."""
    history = linkage.compute_merge_history(
        _load_plot_points(spark, folder), _DIMENSIONS, ["plot_id"]
    )
    return history.withColumn("merge_no", col("merge_no").cast("int"))


def plot_cluster_species(spark: SparkSession, folder: str) -> DataFrame:
    """Count specimens by plot, cluster and species, naming clusters by their majority species."""
    label_counts = materialize(
        clusters.count_labels(_cluster_plot_points(spark, folder), "plot_id")
    )
    return (
        label_counts.dropna(subset=["label"])
        .join(clusters.assign_majority_labels(label_counts), "cluster_id")
        .select("cluster_id", "label", "plot_id", "n", "cluster_size", "cluster_name")
        .withColumnsRenamed({**_AS_SPECIMENS, "n": "n_specimens"})
    )


def cluster_silhouettes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each specimen's silhouette coefficient within its plot."""
    silhouettes = clusters.with_silhouette(
        materialize(_cluster_plot_points(spark, folder)), _DIMENSIONS, "plot_id"
    )
    return silhouettes.select(
        col("id").alias("specimen_id"), "plot_id", "cluster_id", "silhouette"
    )


def misassigned_by_cluster_count(spark: SparkSession, folder: str) -> DataFrame:
    """Report misassignments and compactness for 1 to 6 clusters per plot, to help choose k."""
    k_values = range(1, 7)
    return clusters.compute_errors_by_k(
        _cluster_plot_points(spark, folder, k_values), _DIMENSIONS, k_values
    )


def cluster_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a text report of each plot's clusters and return its lines."""
    members = materialize(_cluster_plot_points(spark, folder))
    label_counts = clusters.count_labels(members, "plot_id")
    cluster_names = materialize(
        clusters.assign_majority_labels(label_counts, "plot_id")
    )
    lines = clusters.build_report_lines(members, cluster_names, "plot_id")
    numbered_lines = with_group_position(
        lines, ["plot_id"], clusters.REPORT_ORDER, "line_no", "n_lines"
    )
    report = materialize(numbered_lines.select("plot_id", "line_no", "line"))
    write_text(report, scratch_path(spark, "report"), ["plot_id", "line_no"])
    return report


def embedding_label_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dendrogram of the per-label embedding centroids."""
    labeled_points = _load_embedding_points(spark, folder).dropna(subset=["label"])
    centroids = clusters.compute_centroids(
        labeled_points, EMBEDDING_DIMENSIONS, "label"
    )
    points = materialize(
        centroids.select(col("label").cast("long").alias("id"), "vector", "size")
    )
    history = linkage.compute_merge_history(points, EMBEDDING_DIMENSIONS)
    int_columns = ("merge_no", "cluster_a", "cluster_b")
    return history.withColumns({name: col(name).cast("int") for name in int_columns})


def approx_embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbors per embedding, with about 90% recall."""
    return find_approximate_neighbors(
        _load_embedding_points(spark, folder)
    ).withColumnRenamed("id", "vec_id")
