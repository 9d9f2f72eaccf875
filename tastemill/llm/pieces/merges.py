"""Determine which pieces can be adjacent in a byte-pair encoding (BPE).

BPE scores are merge priorities, so the highest-scoring path is not necessarily the BPE encoding.
However, a piece sequence is the encoding of its text if and only if every adjacent pair is the
encoding of its own text (Berglund and van der Merwe, 2023). Disallowing all other transitions
leaves that sequence as the only path for a Viterbi search.
"""

import itertools
import math
from collections.abc import Mapping, Sequence

import numpy as np

from tastemill.llm.pieces.index import KEY_BASE, PieceIndex, key_of

_MEMO_BITS = 20
# Sentinel for unknown characters and the start of a word. Surrogates never occur in a piece.
_BARRIER_CHAR = "\ud800"


class Transitions:
    """Validates adjacent piece pairs using the merge order of each piece.

    Each piece has one state before each merge and one after the last. A state holds the cost of the
    next merge and the hash keys of the first and last symbols. `reachable` flags the pieces that
    are the encoding of their own text; no other piece can appear in an encoding.
    """

    def __init__(
        self, pieces: Sequence[str | None], scores: Sequence[float], index: PieceIndex
    ):
        """Build the state tables. `pieces` contains None for pieces that never match text."""
        costs = {
            piece: -score for piece, score in zip(pieces, scores) if piece is not None
        }
        histories = [_merge_history(piece or _BARRIER_CHAR, costs) for piece in pieces]
        next_costs, heads, tails = zip(*itertools.chain.from_iterable(histories))
        keys = {symbol: key_of(symbol) for symbol in {*heads, *tails}}
        self.reachable = np.array(
            [states[-1][1] == piece for states, piece in zip(histories, pieces)]
        )
        self._index = index
        self._costs = np.array(
            [*(costs.get(piece, math.inf) for piece in pieces), math.inf]
        )
        self._first_state = np.cumsum([0, *map(len, histories)])
        self._next_cost = np.array(next_costs)
        self._head_key = np.array([keys[head] for head in heads], np.uint64)
        self._head_power = np.uint64(KEY_BASE) ** np.array(
            [*map(len, heads)], np.uint64
        )
        self._tail_key = np.array([keys[tail] for tail in tails], np.uint64)
        self._memo: np.ndarray | None = None

    def allowed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair can be adjacent, using a fixed-size cache of recent results."""
        if self._memo is None:
            self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)
        pairs = left.astype(np.int64) << 31 | right
        slots = (pairs.view(np.uint64) * KEY_BASE >> (64 - _MEMO_BITS)).view(np.int64)
        entries = self._memo[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            uncached, inverse = np.unique(pairs[misses], return_inverse=True)
            entries[misses] = (
                uncached << 1 | self._stay_apart(*np.divmod(uncached, 1 << 31))
            )[inverse]
            self._memo[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return True for pairs that never merge across their boundary when both pieces' merges
        are replayed in order (lowest cost first, then leftmost)."""
        is_allowed = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_state = self._first_state[left]
        right_state = self._first_state[right]
        while len(pending):
            merged_keys = (
                self._tail_key[left_state] * self._head_power[right_state]
                + self._head_key[right_state]
            )
            boundary_cost = self._costs[self._index.find(merged_keys)]
            left_cost = self._next_cost[left_state]
            right_cost = self._next_cost[right_state]
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            is_allowed[pending[crosses_boundary]] = False
            active = ~crosses_boundary & np.isfinite(np.minimum(left_cost, right_cost))
            left_first = left_cost <= right_cost
            left_state = (left_state + left_first)[active]
            right_state = (right_state + ~left_first)[active]
            pending = pending[active]
        return is_allowed


def _merge_history(
    text: str, costs: Mapping[str, float]
) -> list[tuple[float, str, str]]:
    """Run BPE on `text` and return (next merge cost, first symbol, last symbol) for each state."""
    symbols, history = list(text), []
    while True:
        pair_costs = [
            costs.get(a + b, math.inf) for a, b in itertools.pairwise(symbols)
        ]
        min_cost = min(pair_costs, default=math.inf)
        history.append((min_cost, symbols[0], symbols[-1]))
        if min_cost == math.inf:
            return history
        pos = pair_costs.index(min_cost)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
