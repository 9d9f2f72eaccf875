"""The user co-rating graph: connected components, shortest paths and communities.

Edges are undirected, with one row of `src` and `dst` per pair. A labeling assigns vertices to groups
in rows of `id` and `label`; a community's final label is its smallest vertex id.
"""
