"""Vectorized backward Viterbi search for the minimum-cost edits of a batch of chunks.

A well-formed conversation is empty, or an optional system turn followed by user/assistant pairs.
This is modeled as a state machine with four states. A cost vector holds the minimum remaining cost
from each state. Adding a constant to a vector shifts all earlier vectors by the same constant and
changes no decision, so vectors that differ only by a constant are called parallel.
"""

from dataclasses import astuple, dataclass

import numpy as np

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Initials of the valid roles. A turn's role id is its 1-based position in this string.
ROLE_INITIALS = "sua"
# Bit flags added to the role id to form a turn's code. DOOMED marks turns that must be deleted.
TRUNCATED, DOOMED = 4, 8
INFINITE_COST = 1 << 40

# Next state after relabeling or inserting a turn. Each state allows one role, user or assistant.
_EXPECTED_NEXT_STATE = np.array([AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER])
# Next state after keeping a turn, indexed by role id and state; -1 marks an invalid transition.
_KEEP_TRANSITIONS = np.array(
    [
        [-1, -1, -1, -1],
        [AFTER_SYSTEM, -1, -1, -1],
        [AFTER_USER, AFTER_USER, -1, AFTER_USER],
        [-1, -1, AFTER_ASSISTANT, -1],
    ]
)
# A third consecutive insertion would only return to the state reached by the first.
MAX_INSERTIONS = 2


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, but retaining a `truncated` one adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost at least 1, and a truncated turn at least 0"
            )
        if max(astuple(self)) > 1_000_000:
            raise ValueError("no cost may exceed a million")

    def with_insertions(self, vectors: np.ndarray) -> np.ndarray:
        """Relax the cost vectors wherever inserting turns first is cheaper."""
        for _ in range(MAX_INSERTIONS):
            vectors = np.minimum(
                vectors, vectors[..., _EXPECTED_NEXT_STATE] + self.insert
            )
        return vectors

    def at_the_end(self) -> list[int]:
        """Return the terminal cost vector, which applies after a conversation's last turn."""
        terminal_costs = np.where(
            np.isin(STATES, (START, AFTER_ASSISTANT)), 0, INFINITE_COST
        )
        return self.with_insertions(terminal_costs).tolist()


@dataclass(frozen=True)
class Edits:
    """Unordered edits in columnar form. Each is the `slot`-th edit at turn `index` of a `chunk`,
    with a `letter` (K, R, D or I, as a byte), a `cost` and a resulting `state`."""

    chunk: np.ndarray
    index: np.ndarray
    slot: np.ndarray
    letter: np.ndarray
    cost: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class Trellis:
    """A batch of chunks, where chunk i has the turn codes `codes[offsets[i]:offsets[i + 1]]`."""

    codes: np.ndarray
    offsets: np.ndarray
    costs: EditCosts

    def backward(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the backward pass from `ends`. Return each chunk's head vector and the vector after each turn."""
        vectors = ends.copy()
        costs_after = np.empty((len(self.codes), len(STATES)), np.int64)
        chunks = np.arange(len(ends))
        turns = self.offsets[1:] - 1
        while len(chunks):
            costs_after[turns] = vectors[chunks]
            vectors[chunks] = self._before(turns, vectors[chunks])
            has_previous = turns > self.offsets[chunks]
            chunks = chunks[has_previous]
            turns = turns[has_previous] - 1
        return vectors, costs_after

    def rerun(
        self, ends: np.ndarray, old_ends: np.ndarray, old_heads: np.ndarray
    ) -> np.ndarray:
        """Recompute the head vectors for new `ends`. Each chunk stops early once its vector is
        parallel to the previous run's, since the difference stays constant from there on.
        """
        heads, new, old = old_heads.copy(), ends, old_ends
        chunks = np.arange(len(ends))
        turns = self.offsets[1:] - 1
        while len(chunks):
            new = self._before(turns, new)
            old = self._before(turns, old)
            done = (np.ptp(new - old, axis=1) == 0) | (turns == self.offsets[chunks])
            heads[chunks[done]] += (new - old)[done]
            chunks = chunks[~done]
            turns = turns[~done] - 1
            new = new[~done]
            old = old[~done]
        return heads

    def crossings(self) -> np.ndarray:
        """Return each chunk's matrix of minimum costs from every entry state to every exit state."""
        identity = np.where(np.eye(len(STATES), dtype=bool), 0, INFINITE_COST)
        heads = [
            self.backward(np.tile(end, (len(self.offsets) - 1, 1)))[0]
            for end in identity
        ]
        return np.minimum(np.stack(heads, axis=2), INFINITE_COST)

    def trace(
        self, ends: np.ndarray, entry_states: np.ndarray, is_last: np.ndarray
    ) -> tuple[Edits, np.ndarray]:
        """Trace each chunk's minimum-cost path from its entry state, breaking ties alphabetically
        by edit letter. Return the edits and the state after each chunk's last turn."""
        states = entry_states.copy()
        lengths = np.diff(self.offsets)
        edit_batches = []
        _, costs_after = self.backward(ends)

        def record_edits(chunks: np.ndarray, *fields: np.ndarray | int) -> None:
            edit_batches.append(
                np.stack(np.broadcast_arrays(chunks, *fields, states[chunks]))
            )

        for index in range(lengths.max()):
            chunks = np.flatnonzero(lengths > index)
            for slot in range(MAX_INSERTIONS + 1):
                turns, rows = self.offsets[chunks] + index, np.arange(len(chunks))
                move_costs, next_states = (
                    table[:, rows, states[chunks]] for table in self._moves(turns)
                )
                delete_cost, keep_cost, rerole_cost = (
                    move_costs + costs_after[turns, next_states]
                )
                insert_cost = (
                    self.costs.insert
                    + self._before(turns, costs_after[turns])[rows, next_states[2]]
                )
                choice = np.argmin(
                    [delete_cost, insert_cost, keep_cost, rerole_cost], axis=0
                )
                is_insert = choice == 1
                move = np.array([0, 2, 1, 2])[choice]
                states[chunks] = next_states[move, rows]
                step_costs = np.where(
                    is_insert, self.costs.insert, move_costs[move, rows]
                )
                record_edits(
                    chunks,
                    index,
                    slot,
                    np.frombuffer(b"DIKR", np.uint8)[choice],
                    step_costs,
                )
                if not len(chunks := chunks[is_insert]):
                    break
        exit_states = states.copy()
        for slot in range(MAX_INSERTIONS):
            chunks = np.flatnonzero(
                is_last & np.isin(states, (AFTER_SYSTEM, AFTER_USER))
            )
            states[chunks] = _EXPECTED_NEXT_STATE[states[chunks]]
            record_edits(chunks, lengths[chunks], slot, ord("I"), self.costs.insert)
        return Edits(*np.concatenate(edit_batches, axis=1)), exit_states

    def _moves(self, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the costs and next states for delete, keep and rerole, indexed by move, turn and state."""
        codes = self.codes[turns, None]
        keep_states = _KEEP_TRANSITIONS[codes[:, 0] % TRUNCATED]
        penalty = np.where(codes & TRUNCATED, self.costs.truncated, 0)
        retain_cost = np.where(codes & DOOMED, INFINITE_COST, penalty)
        move_costs = (
            self.costs.delete,
            np.where(keep_states < 0, INFINITE_COST, retain_cost),
            retain_cost + self.costs.rerole,
        )
        next_states = np.array(STATES), keep_states, _EXPECTED_NEXT_STATE
        return np.stack(np.broadcast_arrays(*move_costs)), np.stack(
            np.broadcast_arrays(*next_states)
        )

    def _before(self, turns: np.ndarray, costs_after: np.ndarray) -> np.ndarray:
        move_costs, next_states = self._moves(turns)
        totals = move_costs + costs_after[np.arange(len(turns))[:, None], next_states]
        return self.costs.with_insertions(totals.min(axis=0))
