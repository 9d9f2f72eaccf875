"""Correlate the users of one block with all raters of their niche movies and rank the neighbors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.kernels.arrow import column_to_numpy

# Values of a block's `kind` column.
RATING, NICHE_TARGET, POPULAR_TARGET = range(3)

SUM_COLUMNS = ("sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")

# Permutation of the count and the sums that swaps the two users (x and y) of a pair.
_SWAP_XY_INDICES = [0, 2, 1, 4, 3, 5]

# Co-ratings held in memory at once. A chunk can exceed this by one user's co-ratings.
_CHUNK_CO_RATINGS = 1 << 17

# Spark might round a scaled weight the other way if it is this close to a rounding midpoint.
_ROUNDING_TOLERANCE = 1e-5


class SelectionRule(NamedTuple):
    """How to select the top `k` neighbors: by highest weight or, with `by_id`, by largest id above
    the user's. With `by_id`, duplicate pairs of rating values count once in the sums.
    """

    k: int
    by_id: bool = False
    positive_only: bool = False
    min_shared: int = 1


class Tolerances(NamedTuple):
    """Weights tie when equal to `decimals` places; relative variance up to `no_spread` is zero."""

    decimals: int
    no_spread: float


def shortlist_neighbors(
    rule: SelectionRule, tolerances: Tolerances, per_target: bool, rows: pa.Table
) -> Iterator[pa.Table]:
    """Yield the top-`k` neighbor candidates for each niche target if `per_target`, else per user.

    Each candidate has the sums over the shared niche movies, where `x` is the smaller id's rating.
    Users with overlapping `mask`s may also share popular movies, which are not in this block, so
    `neighbor_rank` is null throughout any candidate list with such a neighbor. It is also null for
    neighbors who may have rated one of the user's popular targets; those have a null `movie_id`.
    """
    block = _IndexedBlock(rows)
    for query_rows in block.chunks(per_target):
        user_rows, neighbor_rows = block.meetings(
            query_rows[block.kinds[query_rows] == RATING]
        )
        ratings = block.ratings[user_rows], block.ratings[neighbor_rows]
        pair_keys, sums = _aggregate_pair_sums(
            block.pairs(user_rows, neighbor_rows), *ratings, distinct=rule.by_id
        )
        users, neighbors = np.divmod(pair_keys, len(block.user_ids))
        if not per_target:
            selected, ranks = _select_candidates(
                rule, tolerances, block, users, users, neighbors, sums[:-1]
            )
            yield block.listed(
                users[selected],
                neighbors[selected],
                sums[selected],
                neighbor_rank=ranks,
            )
            continue

        popular_matches = np.flatnonzero(block.wanted[users] & block.masks[neighbors])
        yield block.listed(
            users[popular_matches], neighbors[popular_matches], sums[popular_matches]
        )

        target_rows, neighbor_rows = block.meetings(
            query_rows[block.kinds[query_rows] == NICHE_TARGET]
        )
        lookup_keys = block.pairs(target_rows, neighbor_rows)
        positions = np.searchsorted(pair_keys, lookup_keys)
        sums = sums[
            np.where(np.append(pair_keys, -1)[positions] == lookup_keys, positions, -1)
        ]
        users = block.users[target_rows]
        neighbors = block.users[neighbor_rows]
        selected, ranks = _select_candidates(
            rule, tolerances, block, target_rows, users, neighbors, sums
        )
        yield block.listed(
            users[selected],
            neighbors[selected],
            sums[selected],
            neighbor_rank=ranks,
            movie_id=block.movie_ids[block.movies[target_rows[selected]]],
            neighbor_rating=block.ratings[neighbor_rows[selected]],
        )


class _IndexedBlock:
    """A block's rows with dense user and movie indices, and ratings sorted by movie and user."""

    def __init__(self, rows: pa.Table) -> None:
        self.user_ids, self.users = np.unique(
            column_to_numpy(rows, "user_id"), return_inverse=True
        )
        self.movie_ids, self.movies = np.unique(
            column_to_numpy(rows, "movie_id"), return_inverse=True
        )
        self.kinds = column_to_numpy(rows, "kind")
        self.ratings = column_to_numpy(rows, "rating")
        self._is_home = column_to_numpy(rows, "is_home")
        self.masks, self.wanted = np.zeros((2, len(self.user_ids)), np.int64)
        is_popular_target = self.kinds == POPULAR_TARGET
        for bitmasks, row_filter in (
            (self.masks, ~is_popular_target),
            (self.wanted, is_popular_target),
        ):
            np.bitwise_or.at(
                bitmasks,
                self.users[row_filter],
                column_to_numpy(rows, "mask")[row_filter],
            )
        rating_rows = np.flatnonzero(self.kinds == RATING)
        self._rated = rating_rows[
            np.argsort((self.movies[rating_rows] << 32) + self.users[rating_rows])
        ]
        self._audiences = np.bincount(
            self.movies[rating_rows], minlength=len(self.movie_ids)
        )
        self._starts = self._audiences.cumsum() - self._audiences

    def chunks(self, per_target: bool) -> list[np.ndarray]:
        """Return the row indices of this block's query users, in chunks that never split a user."""
        is_query = self._is_home
        if per_target:
            is_query = is_query & np.isin(self.users, self.users[self.kinds != RATING])
        rows = np.flatnonzero(is_query)
        rows = rows[np.argsort((self.users[rows] << 32) + self.movies[rows])]
        user_offsets = _exclusive_cumsum(self._audiences[self.movies[rows]])[
            _first_occurrence_indices(self.users[rows])
        ]
        return np.split(
            rows, np.flatnonzero(np.diff(user_offsets // _CHUNK_CO_RATINGS)) + 1
        )

    def meetings(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join each of `rows` to all other users' ratings of the same movie, ordered by user."""
        counts = self._audiences[self.movies[rows]]
        starts = self._starts[self.movies[rows]]
        user_rows = rows.repeat(counts)
        neighbor_rows = self._rated[
            (starts - _exclusive_cumsum(counts)).repeat(counts)
            + np.arange(len(user_rows))
        ]
        is_other_user = self.users[user_rows] != self.users[neighbor_rows]
        return user_rows[is_other_user], neighbor_rows[is_other_user]

    def pairs(self, user_rows: np.ndarray, neighbor_rows: np.ndarray) -> np.ndarray:
        """Encode the users of each pair of rows as a single integer key."""
        return self.users[user_rows] * len(self.user_ids) + self.users[neighbor_rows]

    def listed(
        self,
        users: np.ndarray,
        neighbors: np.ndarray,
        sums: np.ndarray,
        **overrides: np.ndarray | pa.Array
    ) -> pa.Table:
        """Build the output table; optional columns are null unless given in `overrides`."""
        sums = np.where(
            (users < neighbors)[:, None], sums, sums[:, _SWAP_XY_INDICES]
        ).T.copy()
        columns = {
            "user_id": self.user_ids[users],
            "movie_id": pa.nulls(len(users), pa.int64()),
            "neighbor_id": self.user_ids[neighbors],
            "neighbor_rating": pa.nulls(len(users), pa.float64()),
            "neighbor_rank": pa.nulls(len(users), pa.int32()),
            "n_common": sums[0].astype(np.int64),
        }
        return pa.table(columns | dict(zip(SUM_COLUMNS, sums[1:])) | overrides)


def _aggregate_pair_sums(
    pair_keys: np.ndarray, x: np.ndarray, y: np.ndarray, distinct: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique pair keys, and their counts and `SUM_COLUMNS` plus a last zero row."""
    pair_keys, pair_indices = np.unique(pair_keys, return_inverse=True)
    if distinct:
        codes = pair_indices
        for values in (x, y):
            composite_keys = (codes << 32) + np.searchsorted(np.unique(values), values)
            _, first_rows, codes = np.unique(
                composite_keys, return_index=True, return_inverse=True
            )
        pair_indices, x, y = pair_indices[first_rows], x[first_rows], y[first_rows]
    terms = (None, x, y, x * x, y * y, x * y)
    sums = np.column_stack(
        [np.bincount(pair_indices, term, len(pair_keys) + 1) for term in terms]
    )
    return pair_keys, sums.astype(np.float64, copy=False)


def _select_candidates(
    rule: SelectionRule,
    tolerances: Tolerances,
    block: _IndexedBlock,
    group_ids: np.ndarray,
    users: np.ndarray,
    neighbors: np.ndarray,
    sums: np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Return the selected candidates' indices and ranks (null if any in the group is uncertain).

    Within each group of `group_ids`, the candidates must be sorted by id.
    """
    is_uncertain = (block.masks[users] & block.masks[neighbors]) != 0
    is_confirmed = sums[:, 0] >= rule.min_shared
    if rule.by_id:
        indices = np.flatnonzero((is_confirmed | is_uncertain) & (neighbors > users))
        scores = neighbors
    else:
        scale = 10**tolerances.decimals
        weights = _pearson_from_sums(sums, tolerances.no_spread) * scale
        is_uncertain |= ~(np.abs(weights % 1 - 0.5) > _ROUNDING_TOLERANCE)
        scores = np.where(is_uncertain, scale + 1, np.rint(weights).clip(-scale, scale))
        is_confirmed &= ~is_uncertain & ((scores > 0) | (not rule.positive_only))
        indices = np.flatnonzero(is_confirmed | is_uncertain)
    indices = indices[np.lexsort((-scores[indices], group_ids[indices]))]
    n_ahead = _exclusive_cumsum(is_confirmed[indices].astype(np.int64))
    n_ahead -= n_ahead[_first_occurrence_indices(group_ids[indices])]
    selected = indices[n_ahead < rule.k]
    ranks = n_ahead[n_ahead < rule.k] + 1
    is_unranked = np.isin(
        group_ids[selected], group_ids[selected[is_uncertain[selected]]]
    )
    return selected, pa.array(ranks.astype(np.int32), mask=is_unranked)


def _pearson_from_sums(sums: np.ndarray, variance_tolerance: float) -> np.ndarray:
    """Return unrounded Pearson correlations, or 0 where either side is constant."""
    n, x, y, xx, yy, xy = sums.T
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    is_constant = (scaled_var_x <= n * xx * variance_tolerance) | (
        scaled_var_y <= n * yy * variance_tolerance
    )
    return (n * xy - x * y) / np.sqrt(
        np.where(is_constant, np.inf, scaled_var_x * scaled_var_y)
    )


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    return values.cumsum() - values


def _first_occurrence_indices(sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in a sorted array."""
    return np.searchsorted(sorted_values, sorted_values)
