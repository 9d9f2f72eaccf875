"""Ratings analytics on Spark: means, itemsets, rating prediction, clustering and communities."""

__version__ = "0.1.0"
