"""Exact Jaccard similarity join on word n-gram sets, computed as a blocked sparse matrix product.

If A is the document-by-n-gram incidence matrix, A times its transpose holds all pairwise
intersection sizes. `incidence` builds A and prunes rows and columns that cannot affect the result,
`product` multiplies it tile by tile, and `join` turns the result into edges and equivalence classes.
"""
