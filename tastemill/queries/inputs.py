"""Input loaders shared across query modules."""

from pyspark.sql import SparkSession

from tastemill.operators.ratings import Holdout
from tastemill.sources.tables import load_table


def load_holdout(spark: SparkSession, folder: str) -> Holdout:
    """Load the half-star ratings and split them into train and test sets using `holdout_pairs`."""
    ratings = load_table(spark, folder, "half_star_ratings")
    return Holdout.split(ratings, load_table(spark, folder, "holdout_pairs"))
