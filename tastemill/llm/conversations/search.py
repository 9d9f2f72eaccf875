"""Viterbi search over whole conversations, parallelized by rank convergence (Maleki, Musuvathi
and Mytkowicz, 2014).

Each chunk is first searched from a guessed end cost vector. A fix-up pass compares that guess with
the next chunk's head vector, and reruns the chunk unless the two are parallel (differ by a constant).
Costs usually become independent of the guess within a few turns, so one pass is typically enough for
a conversation of any length. After convergence, each chunk can be traced from its entry state.

Each chunk is a row with `id`, a zero-based `chunk`, `n_chunks`, and the `codes` of its turns. Its
edit script has the edit letters (`audit`), their total `cost`, and one `staying` entry per output
turn: its `index` in the chunk (-1 if inserted), its `edit` and the next `state`.
"""

import functools
import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    col,
    lit,
    transform,
    when,
)

from tastemill.llm.arrays import binary_array, flatten_lists, list_array
from tastemill.llm.conversations.trellis import (
    INFINITE_COST,
    START,
    STATES,
    EditCosts,
    Edits,
    Trellis,
)
from tastemill.llm.frames import int_divide
from tastemill.plans.groups import map_groups, build_schema_ddl
from tastemill.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

CHUNK = ["id", "chunk"]

_SCRIPT_SCHEMA = "audit string, cost long, staying array<struct<index: int, edit: string, state: int>>"
# Number of fix-up passes before computing exact end vectors for conversations with stale chunks.
_PATIENCE = 2
# Maximum number of matrices multiplied in one task.
_FAN_IN = 4_096


def single_chunk_edit_script(codes: Column, costs: EditCosts) -> Column:
    """Return the edit script for a single-chunk conversation, whose end vector and entry state are known."""
    return _trace_edit_script(
        codes, lit(costs.at_the_end()).cast("array<long>"), lit(START), True, costs
    )


def multi_chunk_edit_scripts(chunks: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute and materialize each chunk's edit `script`. `chunks` should already be materialized."""
    is_last = col("chunk") == col("n_chunks") - 1
    initial_end = when(is_last, lit(costs.at_the_end())).otherwise(
        lit([0] * len(STATES))
    )
    backward_udf = _make_trellis_udf(
        costs, lambda trellis, ends: trellis.backward(ends)[0]
    )
    initial_df = chunks.withColumn("end", initial_end.cast("array<long>"))
    chunks, metrics = materialize_with_metrics(
        initial_df.withColumn("head", backward_udf("codes", "end")),
        longest=F.max("n_chunks"),
    )
    max_chunks = metrics["longest"] or 0
    with_entry_df = _with_entry_states(
        _converge_end_vectors(chunks, costs, max_chunks), costs, max_chunks
    )
    script = _trace_edit_script(col("codes"), col("end"), col("entry"), is_last, costs)
    return materialize(with_entry_df.select(*CHUNK, script.alias("script")))


def _converge_end_vectors(
    chunks: DataFrame, costs: EditCosts, longest: int
) -> DataFrame:
    """Run fix-up passes until every chunk's `end` vector is parallel to the exact one."""
    for n_passes in itertools.count():
        stale, n_stale = materialize_with_count(_find_stale_chunks(chunks))
        if not n_stale:
            return chunks.drop("head")
        if n_passes == _PATIENCE:
            stale = _compute_exact_ends(
                chunks.join(stale.select("id").distinct(), "id"), costs, longest
            )
        chunks = _fix_up(chunks, stale, costs)


def _find_stale_chunks(chunks: DataFrame) -> DataFrame:
    """Return chunks whose `end` is not parallel to the next chunk's `head`, with that head as `new_end`."""
    next_heads_df = chunks.select(
        "id",
        (col("chunk") - 1).alias("chunk"),
        _normalize_cost_vector("head", "new_end"),
    )
    joined_df = chunks.select(*CHUNK, _normalize_cost_vector("end", "end")).join(
        next_heads_df, CHUNK
    )
    return joined_df.filter("end != new_end").drop("end")


def _fix_up(chunks: DataFrame, stale: DataFrame, costs: EditCosts) -> DataFrame:
    new_head = _make_trellis_udf(costs, Trellis.rerun)(
        "codes", "new_end", "end", "head"
    )
    updated_df = chunks.join(stale, CHUNK).withColumns(
        {"head": new_head, "end": col("new_end")}
    )
    return materialize(
        chunks.join(stale, CHUNK, "left_anti").unionByName(updated_df.drop("new_end"))
    )


def _compute_exact_ends(chunks: DataFrame, costs: EditCosts, longest: int) -> DataFrame:
    """Compute the exact `new_end` for every chunk of the given conversations.

    A run of same-role turns never becomes independent of the initial guess, because its cost depends
    on the parity of its length. Neither does a run of deleted turns. Fix-up passes would advance only
    one chunk at a time through such runs, so multiply the state-to-state cost matrices instead.
    """
    matrices_df = chunks.select(
        *CHUNK,
        (col("n_chunks") - 1 - col("chunk")).alias("place"),
        _make_trellis_udf(costs, Trellis.crossings)("codes").alias("matrix"),
    )
    return _min_plus_scan(matrices_df, costs.at_the_end(), longest).select(
        *CHUNK, _normalize_cost_vector("given", "new_end")
    )


def _with_entry_states(chunks: DataFrame, costs: EditCosts, longest: int) -> DataFrame:
    """Add each chunk's `entry` state by computing its exit state for every possible entry state and
    composing those transitions with a prefix scan."""

    def build_transition_matrices(trellis: Trellis, ends: np.ndarray) -> np.ndarray:
        is_last = np.zeros(len(ends), bool)
        exit_states = [
            trellis.trace(ends, np.full(len(ends), state), is_last)[1]
            for state in STATES
        ]
        return np.where(
            np.stack(exit_states, axis=1)[:, None] == np.array(STATES)[:, None],
            0,
            INFINITE_COST,
        )

    matrix = _make_trellis_udf(costs, build_transition_matrices)("codes", "end").alias(
        "matrix"
    )
    matrices_df = chunks.select(*CHUNK, col("chunk").alias("place"), matrix)
    scanned_df = _min_plus_scan(
        matrices_df,
        [0 if state == START else INFINITE_COST for state in STATES],
        longest,
    )
    entry_state = (array_position("given", 0) - 1).cast("int").alias("entry")
    return chunks.join(scanned_df.select(*CHUNK, entry_state), CHUNK)


def _min_plus_scan(matrices_df: DataFrame, first: list[int], longest: int) -> DataFrame:
    """Run an exclusive min-plus prefix scan over each `id`'s matrices in `place` order, starting
    from the vector `first`. Each row's input vector is added as `given`.

    Long sequences are split into segments, whose products are scanned recursively.
    """
    matrices_df = materialize(
        matrices_df.withColumn("stretch", int_divide(col("place"), _FAN_IN))
    )
    segment_keys = ["id", "stretch"]
    if longest <= _FAN_IN:
        matrices_df = matrices_df.withColumn("given", lit(first).cast("array<long>"))
    else:
        products_df = map_groups(
            matrices_df,
            segment_keys,
            _reduce_segment,
            build_schema_ddl(matrices_df, [*segment_keys, "matrix"]),
        )
        segments_df = products_df.withColumnRenamed("stretch", "place")
        segment_inputs = _min_plus_scan(segments_df, first, -(-longest // _FAN_IN))
        matrices_df = matrices_df.join(
            segment_inputs.select("id", col("place").alias("stretch"), "given"),
            segment_keys,
        )
    return map_groups(
        matrices_df,
        segment_keys,
        _scan_segment,
        build_schema_ddl(matrices_df, matrices_df.columns),
    )


def _reduce_segment(stretch: pa.Table) -> pa.Table:
    matrices = _read_cost_matrices(stretch.sort_by("place"))
    product = functools.reduce(
        lambda acc, matrix: _min_plus_product(matrix, acc), matrices
    )
    return stretch.select(["id", "stretch"])[:1].append_column(
        "matrix", _to_list_array(product[None])
    )


def _scan_segment(stretch: pa.Table) -> pa.Table:
    stretch = stretch.sort_by("place")
    vectors = [np.array(stretch["given"][0].as_py())[:, None]]
    for matrix in _read_cost_matrices(stretch)[:-1]:
        vectors.append(_min_plus_product(matrix, vectors[-1]))
    return stretch.drop_columns("given").append_column(
        "given", _to_list_array(np.array(vectors))
    )


def _min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the min-plus product of two cost matrices, normalized by subtracting its minimum."""
    product = (left[:, :, None] + right).min(axis=1)
    return np.where(product >= INFINITE_COST, INFINITE_COST, product - product.min())


def _trace_edit_script(
    codes: Column,
    end: Column,
    entry_state: Column,
    is_last: Column | bool,
    costs: EditCosts,
) -> Column:
    @arrow_udf(_SCRIPT_SCHEMA)
    def trace(
        codes: pa.Array, ends: pa.Array, entry_states: pa.Array, last_flags: pa.Array
    ) -> pa.Array:
        boundary_args = entry_states.to_numpy(), last_flags.to_numpy(
            zero_copy_only=False
        )
        edits, _ = Trellis(*flatten_lists(codes), costs).trace(
            _vectors(ends), *boundary_args
        )
        return _group_edits_by_chunk(edits, len(codes))

    return trace(codes, end, entry_state, lit(is_last))


def _group_edits_by_chunk(edits: Edits, n_chunks: int) -> pa.Array:
    order = np.lexsort((edits.slot, edits.index, edits.chunk))
    bounds = np.arange(n_chunks + 1)
    letters = edits.letter.astype(np.uint8)
    offsets = np.searchsorted(edits.chunk[order], bounds)
    output_indices = order[letters[order] != ord("D")]
    steps = {
        "index": np.where(
            letters[output_indices] == ord("I"), -1, edits.index[output_indices]
        ).astype(np.int32),
        "edit": binary_array(
            letters[output_indices], np.arange(len(output_indices) + 1)
        ).cast(pa.string()),
        "state": edits.state[output_indices].astype(np.int32),
    }
    output_offsets = np.searchsorted(edits.chunk[output_indices], bounds).astype(
        np.int32
    )
    script = {
        "audit": binary_array(letters[order], offsets).cast(pa.string()),
        "cost": np.add.reduceat(edits.cost[order], offsets[:-1]),
        "staying": pa.ListArray.from_arrays(
            output_offsets, pa.record_batch(steps).to_struct_array()
        ),
    }
    return pa.record_batch(script).to_struct_array()


def _make_trellis_udf(
    costs: EditCosts, func: Callable[..., np.ndarray]
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that takes a codes column and any number of cost vector columns."""

    @arrow_udf("array<long>")
    def search_chunks(*columns: pa.Array) -> pa.Array:
        return _to_list_array(
            func(
                Trellis(*flatten_lists(columns[0]), costs), *map(_vectors, columns[1:])
            )
        )

    return search_chunks


def _normalize_cost_vector(vector: str, output_col: str) -> Column:
    """Shift a cost vector so that its minimum is 0."""
    return transform(vector, lambda cost: cost - array_min(vector)).alias(output_col)


def _vectors(lists: pa.Array) -> np.ndarray:
    return flatten_lists(lists)[0].reshape(-1, len(STATES))


def _read_cost_matrices(table: pa.Table) -> np.ndarray:
    return flatten_lists(table["matrix"])[0].reshape(-1, len(STATES), len(STATES))


def _to_list_array(values: np.ndarray) -> pa.Array:
    return list_array(values.ravel(), np.arange(len(values) + 1) * values[0].size)
