"""Dense linear algebra on blocks of vectors: batched linear solves and top-k search per row."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tastemill.kernels.arrow import column_to_numpy, build_keyed_table, column_to_matrix

# Target number of score matrix cells held in memory at once.
_CHUNK_CELLS = 1 << 19

MATCHES_SCHEMA = pa.schema(
    {"id": pa.int64(), "match_id": pa.int64(), "value": pa.float64()}
)
FITS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_ratings": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "blocks": pa.list_(pa.int32()),
        "squared_error": pa.float64(),
        "sums": pa.list_(pa.float64()),
    }
)
RESIDUALS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "n_ratings": pa.int64(),
        "is_split": pa.bool_(),
        "blocks": pa.list_(pa.int32()),
        "residual": pa.float64(),
    }
)


def solve_systems(gram: pa.Array, moments: pa.Array) -> pa.Array:
    """Solve one symmetric system per row, given its upper triangle and right-hand side."""
    systems = pa.table({"gram": gram, "moments": moments})
    return _to_list_array(
        _solve_symmetric(
            column_to_matrix(systems, "gram"), column_to_matrix(systems, "moments")
        )
    )


def pack_block(ratings: pa.Table) -> pa.Table:
    """Pack a block of ratings into a single row of arrays, indexed once for all later fits.

    `counts`, `is_split` and `blocks` (the blocks that need the id's vector) align with `ids`.
    `ratings` is sorted by id, and `places` holds the index of each rating's counterpart in `others`.
    """
    ratings = ratings.sort_by("id")
    ids, first_rows, counts = np.unique(
        column_to_numpy(ratings, "id"), return_index=True, return_counts=True
    )
    id_indices = np.arange(len(ids)).repeat(counts)
    other_ids, other_indices = np.unique(
        column_to_numpy(ratings, "other"), return_inverse=True
    )
    source_indices, blocks = np.divmod(
        np.unique((id_indices << 32) + column_to_numpy(ratings, "other_block")), 1 << 32
    )
    offsets = np.searchsorted(source_indices, np.arange(len(ids) + 1))
    arrays = {
        "ids": ids,
        "counts": counts,
        "is_split": column_to_numpy(ratings, "is_split")[first_rows],
        "blocks": pa.ListArray.from_arrays(offsets, blocks.astype(np.int32)),
        "others": other_ids,
        "places": other_indices.astype(np.int32),
        "ratings": column_to_numpy(ratings, "rating"),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return build_keyed_table(ratings, ["block"], **list_columns)


def fit_block(
    regularization: float, step: float, block: pa.Table, fixed_factors: pa.Table
) -> pa.Table:
    """Fit a ridge regression per id of a packed block, given `fixed_factors` for all its `others`.

    Factors are rounded to multiples of `step`. An id that is split across blocks gets partial
    `sums` instead of a vector, to be aggregated and passed to `solve_normal_equations`.
    """
    if not block.num_rows:
        return FITS_SCHEMA.empty_table()
    ids, counts, is_split, other_ids, other_indices, ratings = (
        block[name][0].values.to_numpy(zero_copy_only=False)
        for name in ("ids", "counts", "is_split", "others", "places", "ratings")
    )
    fixed_factors = fixed_factors.sort_by("id")
    other_indices = np.searchsorted(column_to_numpy(fixed_factors, "id"), other_ids)[
        other_indices
    ]
    factors = [
        factor[other_indices]
        for factor in column_to_matrix(fixed_factors, "vector").T.copy()
    ]
    operand_pairs = [
        *itertools.combinations_with_replacement(factors, 2),
        *[(column, ratings) for column in (*factors, ratings)],
    ]
    starts = counts.cumsum() - counts
    sums = np.column_stack([np.add.reduceat(a * b, starts) for a, b in operand_pairs])
    rows = pa.table(
        {"id": ids, "n_ratings": counts, "blocks": block["blocks"][0].values}
    )
    rows = rows.append_column("sums", _to_list_array(sums))
    fits = solve_normal_equations(regularization, step, rows.filter(~is_split))
    return pa.concat_tables(
        [fits, _conform_to_fits_schema(rows.filter(is_split))]
    ).combine_chunks()


def sum_residuals(
    global_mean: float, block: pa.Table, fixed_biases: pa.Table
) -> pa.Table:
    """Sum the rating residuals per id of a packed block, after subtracting `global_mean` and
    each counterpart's `offset` in `fixed_biases`."""
    if not block.num_rows:
        return RESIDUALS_SCHEMA.empty_table()
    counts, other_ids, other_indices, ratings = (
        block[name][0].values.to_numpy(zero_copy_only=False)
        for name in ("counts", "others", "places", "ratings")
    )
    fixed_biases = fixed_biases.sort_by("id")
    biases = column_to_numpy(fixed_biases, "offset")[
        np.searchsorted(column_to_numpy(fixed_biases, "id"), other_ids)
    ]
    sums = np.add.reduceat(
        ratings - global_mean - biases[other_indices], counts.cumsum() - counts
    )
    metadata_columns = [
        block[name][0].values for name in ("ids", "counts", "is_split", "blocks")
    ]
    return pa.table([*metadata_columns, sums], schema=RESIDUALS_SCHEMA)


def solve_normal_equations(
    regularization: float, step: float, rows: pa.Table
) -> pa.Table:
    """Compute each id's `vector` and the resulting `squared_error` from its `sums`.

    `sums` holds the Gram matrix's upper triangle, the moments and the sum of squared ratings.
    """
    if not rows.num_rows:
        return FITS_SCHEMA.empty_table()
    sums = column_to_matrix(rows, "sums")
    rank = math.isqrt(2 * sums.shape[1]) - 1
    gram = sums[:, : -rank - 1]
    moments = sums[:, -rank - 1 : -1]
    sum_squares = sums[:, -1]
    i, j = np.triu_indices(rank)
    penalty = np.outer(column_to_numpy(rows, "n_ratings") * regularization, i == j)
    vectors = np.rint(_solve_symmetric(gram + penalty, moments) / step) * step
    quadratic_terms = (gram * vectors[:, i] * vectors[:, j]) @ np.where(
        i == j, 1.0, 2.0
    )
    errors = (sum_squares - 2 * np.vecdot(vectors, moments) + quadratic_terms).clip(0)
    rows = rows.drop_columns("sums").append_column("vector", _to_list_array(vectors))
    return _conform_to_fits_schema(
        rows.append_column("squared_error", pa.array(errors))
    )


def _conform_to_fits_schema(rows: pa.Table) -> pa.Table:
    """Conform the rows to `FITS_SCHEMA`, filling missing columns with nulls."""
    columns = dict(zip(rows.column_names, rows.columns))
    return pa.table(
        [columns.get(f.name, pa.nulls(len(rows), f.type)) for f in FITS_SCHEMA],
        schema=FITS_SCHEMA,
    )


def _solve_symmetric(upper: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    n_systems, rank = rhs.shape
    rows, columns = np.triu_indices(rank)
    lhs = np.empty((n_systems, rank, rank))
    lhs[:, rows, columns] = lhs[:, columns, rows] = upper
    return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def highest_products(k: int, probes: pa.Table, targets: pa.Table) -> pa.Table:
    """Return each probe's top `k` targets by dot product, excluding the ids in its `seen` array
    and, if the probes have a `bar` column, products below that threshold."""
    matches = [MATCHES_SCHEMA.empty_table()]
    for chunk, target_ids, vectors in _iter_probe_chunks(probes, targets):
        scores = column_to_matrix(chunk, "vector") @ vectors.T
        seen = chunk["seen"].combine_chunks()
        seen_columns = np.searchsorted(target_ids, seen.flatten().to_numpy())
        scores[seen.value_parent_indices().to_numpy(), seen_columns] = -np.inf
        thresholds = (
            column_to_numpy(chunk, "bar") if "bar" in chunk.column_names else -np.inf
        )
        for rows, best in _iter_top_k_columns(scores, k, thresholds):
            values = [
                column_to_numpy(chunk, "id")[rows],
                target_ids[best],
                scores[rows, best],
            ]
            matches.append(pa.table(values, schema=MATCHES_SCHEMA))
    return pa.concat_tables(matches).combine_chunks()


def smallest_distances(k: int, probes: pa.Table, targets: pa.Table) -> pa.Table:
    """Return each probe's `k` nearest targets, excluding itself, with their Euclidean distances."""
    matches = [MATCHES_SCHEMA.empty_table()]
    for chunk, target_ids, vectors in _iter_probe_chunks(probes, targets):
        ids = column_to_numpy(chunk, "id")
        points = column_to_matrix(chunk, "vector")
        scores = proximity_scores(points, vectors)
        scores[ids[:, None] == target_ids] = -np.inf
        for rows, best in _iter_top_k_columns(scores, k):
            distances = np.linalg.norm(points[rows] - vectors[best], axis=1)
            matches.append(
                pa.table(
                    [ids[rows], target_ids[best], distances], schema=MATCHES_SCHEMA
                )
            )
    return pa.concat_tables(matches).combine_chunks()


def introductions(members: pa.Table) -> pa.Table:
    """Self-join the members of each group (`circle`) and return the deduplicated pairs of distinct
    members whose distance is below the first member's threshold (`bar`)."""
    members = members.sort_by("circle")
    ids = column_to_numpy(members, "id")
    points = column_to_matrix(members, "vector")
    thresholds = column_to_numpy(members, "bar")
    _, starts, groups = np.unique(
        column_to_numpy(members, "circle"), return_index=True, return_inverse=True
    )
    positions = np.arange(len(ids)) - starts[groups]
    padded = np.full((len(starts), positions.max() + 1, points.shape[1]), np.nan)
    padded[groups, positions] = points - points[starts[groups]]
    products = padded @ padded.mT
    sq_norms = products.diagonal(axis1=1, axis2=2)
    sq_distances = (sq_norms[:, :, None] + sq_norms[:, None] - 2 * products)[
        groups, positions
    ]
    sq_distances[np.arange(len(ids)), positions] = np.nan
    rows, match_positions = np.nonzero(sq_distances < np.square(thresholds)[:, None])
    match_rows = starts[groups[rows]] + match_positions
    dense_ids = np.unique(ids, return_inverse=True)[1]
    unique_pairs = np.unique(
        dense_ids[rows] * len(ids) + dense_ids[match_rows], return_index=True
    )[1]
    distances = np.linalg.norm(
        points[rows[unique_pairs]] - points[match_rows[unique_pairs]], axis=1
    )
    return pa.table(
        [ids[rows[unique_pairs]], ids[match_rows[unique_pairs]], distances],
        schema=MATCHES_SCHEMA,
    )


def proximity_scores(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Score each point against each target; a point's nearer targets score higher."""
    scores = points @ targets.T
    scores -= 0.5 * np.einsum("ij,ij->i", targets, targets)
    return scores


def cross_polytope_hashes(
    vectors: pa.Array, means: pa.Array, seeds: pa.Array, n_axes: pa.Array
) -> pa.Array:
    """Hash each mean-centered vector to the axis and sign of its largest absolute projection onto
    the first `n_axes` random axes generated from its seed."""
    rows = pa.table({"vector": vectors, "mean": means})
    points = column_to_matrix(rows, "vector") - column_to_matrix(rows, "mean")
    seeds = seeds.to_numpy()
    n_axes = n_axes.to_numpy()
    hashes = np.empty(len(points), np.int64)
    for seed in np.unique(seeds):
        seed_rows = np.flatnonzero(seeds == seed)
        axes = np.random.default_rng(abs(int(seed))).normal(
            size=(n_axes.max(), points.shape[1])
        )
        projections = points[seed_rows] @ (axes.T / np.linalg.norm(axes, axis=1))
        projections[np.arange(len(axes)) >= n_axes[seed_rows, None]] = 0
        best_axes = np.abs(projections).argmax(axis=1)
        hashes[seed_rows] = 2 * best_axes + (
            projections[np.arange(len(seed_rows)), best_axes] > 0
        )
    return pa.array(hashes)


def _iter_probe_chunks(
    probes: pa.Table, targets: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield chunks of the probes, each with the sorted target ids and their vectors."""
    if not targets.num_rows:
        return
    targets = targets.sort_by("id")
    ids = column_to_numpy(targets, "id")
    vectors = column_to_matrix(targets, "vector")
    chunk_size = max(1, _CHUNK_CELLS // len(ids))
    for start in range(0, probes.num_rows, chunk_size):
        yield probes.slice(start, chunk_size), ids, vectors


def _iter_top_k_columns(
    scores: np.ndarray, k: int, thresholds: np.ndarray | float = -np.inf
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, up to `k` times, the rows whose best remaining score meets their threshold and that
    score's column. Each yielded score is then set to -inf in place."""
    for _ in range(k):
        best = scores.argmax(axis=1)
        max_scores = scores[np.arange(len(scores)), best]
        rows = np.flatnonzero((max_scores > -np.inf) & (max_scores >= thresholds))
        if not len(rows):
            return
        yield rows, best[rows]
        scores[rows, best[rows]] = -np.inf
