"""Frequent itemset mining in one projected database: the baskets containing a given prefix."""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.kernels.arrow import column_to_numpy, build_keyed_table

# Number of itemset families that a task buffers per output batch.
_BATCH_FAMILIES = 10_000


class ItemsetFamily(NamedTuple):
    """The itemsets made of `items` plus any subset of their perfect extensions, `optional`."""

    items: list
    optional: list
    support: int
    is_maximal: bool


class _SearchNode(NamedTuple):
    """An unexpanded family and its projected database, as parallel arrays of basket indices and
    item codes (`cells`). Only items with a code of at least `first` may extend it."""

    family: ItemsetFamily
    baskets: np.ndarray
    cells: np.ndarray
    first: int


def mine_projection(
    keys: Sequence[str], closed: bool, group: pa.Table
) -> Iterator[pa.Table]:
    """Yield the itemset families of the group's `prefix` and its frequent extensions in batches."""
    families = _mine_families(group, closed)
    item_list_type = group["tail"].type
    types = item_list_type, item_list_type, pa.int64(), pa.bool_()
    while batch := list(itertools.islice(families, _BATCH_FAMILIES)):
        columns = map(pa.array, zip(*batch), types)
        yield build_keyed_table(
            group, keys, **dict(zip(ItemsetFamily._fields, columns))
        )


def _mine_families(group: pa.Table, closed: bool) -> Iterator[ItemsetFamily]:
    """Mine itemset families depth-first with perfect extension pruning (Borgelt, 2012).

    With `closed`, items that the search has already `passed` are still counted. If one occurs in
    every supporting basket, the branch has no closed itemsets (Uno, Kiyomi and Arimura, 2004).
    """
    passed, tails = (group[name].combine_chunks() for name in ("passed", "tail"))
    baskets = np.concatenate(
        [column.value_parent_indices() for column in (passed, tails)]
    )
    encoded = pa.concat_arrays([passed.flatten(), tails.flatten()]).dictionary_encode()
    weights = column_to_numpy(group, "weight")
    n_passed = pc.count_distinct(passed.flatten()).as_py()
    counts = np.bincount(encoded.indices, weights[baskets])
    item_order = np.lexsort((counts, np.arange(len(counts)) >= n_passed))
    item_values = encoded.dictionary.take(item_order).to_numpy(zero_copy_only=False)
    header = group.take([column_to_numpy(group, "support").argmax()]).to_pylist()[0]

    def expand_node(
        node: _SearchNode,
    ) -> tuple[ItemsetFamily | None, Iterator[_SearchNode]]:
        family, baskets, item_codes, first_item = node
        supports = np.bincount(item_codes, weights[baskets], len(item_values))
        is_perfect = supports == family.support
        if is_perfect[:first_item].any():
            return None, iter(())
        is_candidate = (supports >= header["min_support"]) & ~is_perfect
        optional = family.optional + item_values[is_perfect].tolist()
        baskets, item_codes = (
            baskets[is_candidate[item_codes]],
            item_codes[is_candidate[item_codes]],
        )

        def build_child(item: int) -> _SearchNode:
            contains_item = np.zeros(len(weights), bool)
            contains_item[baskets[item_codes == item]] = True
            mask = contains_item[baskets] & (
                item_codes != item if closed else item_codes > item
            )
            child_family = ItemsetFamily(
                [*family.items, item_values[item]], optional, int(supports[item]), False
            )
            return _SearchNode(child_family, baskets[mask], item_codes[mask], item)

        completed_family = family._replace(
            optional=optional, is_maximal=closed and not is_candidate.any()
        )
        return completed_family, map(
            build_child, np.flatnonzero(is_candidate[first_item:]) + first_item
        )

    root = ItemsetFamily(header["prefix"], header["optional"], header["support"], False)
    stack = [
        iter(
            [
                _SearchNode(
                    root, baskets, item_order.argsort()[encoded.indices], n_passed
                )
            ]
        )
    ]
    while stack:
        if (node := next(stack[-1], None)) is None:
            stack.pop()
            continue
        family, children = expand_node(node)
        stack.append(children)
        if family:
            yield family
