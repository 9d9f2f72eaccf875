"""Nearest-neighbor search and hierarchical clustering of points."""
