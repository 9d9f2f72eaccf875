"""Repair the structure of conversations with minimum-cost edits.

Each turn has at most one defect, the first of these that applies:

- `blank`: it is empty or contains only ASCII whitespace;
- `duplicate`: an earlier turn in the conversation has the same role and text;
- `truncated`: it does not end in `.`, `!` or `?`, ignoring trailing whitespace.

A turn is kept (K), relabeled as user or assistant (R) or deleted (D), and empty turns may be
inserted (I). Blank and duplicate turns are always deleted. The result is either empty, or an
optional system turn followed by user/assistant pairs. Roles are matched on their first letter. Ties
between equal-cost repairs go to the lexicographically smallest edit script.

Turns are aggregated into chunks of bounded length, and all later steps work on one row per chunk. A
conversation that fits in one chunk is shuffled once. Longer ones are split with a range-partitioned
sort, and their search reads only one byte per turn.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from tastemill.llm.conversations import trellis
from tastemill.llm.conversations.search import (
    CHUNK,
    single_chunk_edit_script,
    multi_chunk_edit_scripts,
)
from tastemill.llm.conversations.trellis import EditCosts
from tastemill.llm.frames import int_divide, with_prefix_sums
from tastemill.llm.words import text_or_empty
from tastemill.plans.ordering import with_row_index
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import find_oversized_groups

DEFECT_TYPES = ("blank", "duplicate", "truncated")

_SORT_COLUMNS = ("turn", "role", "text")
_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
# Valid transitions between consecutive turns, as pairs of role initials.
_VALID_TRANSITIONS = ("su", "ua", "au")


@dataclass(frozen=True)
class Repair:
    """The minimum-cost repair of each conversation.

    `chunks` is a materialized DataFrame with one row per `chunk` of a conversation's `n_chunks`. It
    holds the defect counts, the `audit` and `cost`, and the `repaired` turns starting at `first_turn`.
    """

    chunks: DataFrame

    @classmethod
    def of(
        cls,
        conversations: DataFrame,
        costs: EditCosts = EditCosts(),
        chunk_turns: int = 256,
        id_col: str = "conv_id",
        turn_col: str = "turn",
        role_col: str = "role",
        text_col: str = "text",
    ) -> "Repair":
        """Repair conversations of any length, in chunks of `chunk_turns` turns. A chunk's texts
        are stored in a single row, so lower `chunk_turns` if most turns are megabytes long.

        Turns are ordered by their integer turn number, nulls first. Ties are broken by role and then
        text, so repeated rows are adjacent and count as duplicates. Null roles and texts are treated
        as empty strings, and texts are never truncated. Rows with a null id are dropped, other
        columns are ignored, and empty input gives empty results.
        """
        if chunk_turns < 1:
            raise ValueError("a chunk must hold at least one turn")
        turns_df = conversations.filter(col(id_col).isNotNull()).select(
            col(id_col).alias("id"),
            col(turn_col).cast("long").alias("turn"),
            text_or_empty(role_col).alias("role"),
            text_or_empty(text_col).alias("text"),
        )
        oversized_ids = find_oversized_groups(turns_df, ["id"], chunk_turns)
        if oversized_ids is None:
            return cls(materialize(_chunk_short_conversations(turns_df, costs)))
        short_df = _chunk_short_conversations(
            turns_df.join(oversized_ids, "id", "left_anti"), costs
        )
        long_df = _chunk_long_conversations(
            turns_df.join(oversized_ids, "id"), costs, chunk_turns
        )
        return cls(materialize(short_df.unionByName(long_df)))

    def conversations(self) -> DataFrame:
        """Return one row per repaired turn: `id`, the new zero-based `turn`, `role`, `text`, the
        `edit` that produced it, and its `original_turn`."""
        turns_df = self.chunks.select("id", "first_turn", posexplode("repaired"))
        return turns_df.select(
            "id", (col("first_turn") + col("pos")).alias("turn"), "col.*"
        )

    def transcripts(self) -> DataFrame:
        """Return one row per `id` and `chunk`, with `n_chunks` and the repaired turns formatted as
        `role:text` lines in `text`. Chunks with no remaining turns are omitted."""
        lines = transform("repaired", lambda turn: concat_ws(":", turn.role, turn.text))
        non_empty_df = self.chunks.filter(size("repaired") > 0)
        return non_empty_df.select(
            *CHUNK, "n_chunks", array_join(lines, "\n").alias("text")
        )

    def report(self) -> DataFrame:
        """Return one row per `id`: counts of missing turn numbers between its first and last turn
        (`gaps`), of each defect type and of invalid role transitions (`illegal`), the repair's
        `cost`, and its edit letters in order (`audit`)."""
        metric_cols = ["gaps", *DEFECT_TYPES, "illegal", "cost"]
        multi_chunk_df = self.chunks.filter("n_chunks > 1")
        previous_df = multi_chunk_df.selectExpr(
            "id", "chunk + 1 AS chunk", "closing AS before"
        )
        boundary_turns = col("before"), col("opening")
        adjusted_counts = {
            "gaps": col("gaps") + zeroifnull(_count_skipped_turns(*boundary_turns)),
            "illegal": col("illegal")
            + zeroifnull(_is_invalid_transition(*boundary_turns).cast("long")),
        }
        audits = sort_array(collect_list(struct("chunk", "audit")))["audit"]
        aggregated_df = (
            multi_chunk_df.join(previous_df, CHUNK, "left")
            .withColumns(adjusted_counts)
            .groupBy("id")
            .agg(*map(F.sum, metric_cols), array_join(audits, ""))
        )
        report_df = (
            self.chunks.filter("n_chunks = 1")
            .select("id", *metric_cols, "audit")
            .union(aggregated_df)
        )
        return report_df.withColumn("gaps", col("gaps").try_cast("long"))


def _chunk_short_conversations(turns_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Repair single-chunk conversations. The window and the aggregation share one shuffle."""
    duplicate_window = Window.partitionBy("id", "role", "text").orderBy("turn")
    flagged_df = turns_df.repartition("id").withColumn(
        "is_repeat", row_number().over(duplicate_window) > 1
    )
    single_chunk_values = {"chunk": 0, "n_chunks": 1, "first_turn": 0}
    chunk_cols = {
        name: lit(value).cast("long") for name, value in single_chunk_values.items()
    }
    chunks = _aggregate_chunks(flagged_df, ["id"]).withColumns(chunk_cols)
    return _apply_edit_scripts(
        chunks.withColumn("script", single_chunk_edit_script(col("turns.code"), costs))
    )


def _chunk_long_conversations(
    turns_df: DataFrame, costs: EditCosts, chunk_turns: int
) -> DataFrame:
    """Chunk and repair conversations whose `n_rows` turns may not fit in a single task."""
    indexed_df = with_row_index(turns_df, ["id", *_SORT_COLUMNS], "index")
    by_content = indexed_df.groupBy("id", "role", sha2("text", 256))
    first_occurrences = materialize(
        by_content.agg(F.min("index").alias("first")).select("id", "first")
    )
    start_indices = materialize(
        first_occurrences.groupBy("id").agg(F.min("first").alias("start"))
    )
    # Join first occurrences back on the row index, so a frequently repeated text is not a hot key.
    joined_df = indexed_df.join(start_indices, "id").join(
        first_occurrences.drop("id"), expr("index = first"), "left"
    )
    derived_cols = {
        "is_repeat": col("first").isNull(),
        "chunk": int_divide(col("index") - col("start"), chunk_turns),
        "n_chunks": int_divide(col("n_rows") + (chunk_turns - 1), chunk_turns),
    }
    chunks = materialize(
        _aggregate_chunks(joined_df.withColumns(derived_cols), [*CHUNK, "n_chunks"])
    )

    codes_df = chunks.select(*CHUNK, "n_chunks", col("turns.code").alias("codes"))
    scripts_df = with_prefix_sums(
        multi_chunk_edit_scripts(codes_df, costs), CHUNK, before=size("script.staying")
    )
    base_offsets = materialize(
        scripts_df.filter("chunk = 0").selectExpr("id", "before AS base")
    )
    numbered_df = scripts_df.join(base_offsets, "id").selectExpr(
        *CHUNK, "script", "before - base AS first_turn"
    )
    return _apply_edit_scripts(chunks.join(numbered_df, CHUNK))


def _aggregate_chunks(flagged_df: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate to one row per chunk, with defect counts and sorted `turns`, each with a `code`."""
    defect = (
        when(col("ending") == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~col("ending").isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    flags = (
        when(col("fault") == "truncated", trellis.TRUNCATED)
        .when(col("fault").isNotNull(), trellis.DOOMED)
        .otherwise(0)
    )
    role_id = array_position(lit(list(trellis.ROLE_INITIALS)), substring("role", 1, 1))
    turn = struct(*_SORT_COLUMNS, (role_id + flags).cast("byte").alias("code"))
    defect_counts = [
        count_if(col("fault") == name).alias(name) for name in DEFECT_TYPES
    ]
    return (
        flagged_df.withColumn(
            "ending", substring(rtrim("text", lit(_WHITESPACE)), -1, 1)
        )
        .withColumn("fault", defect)
        .groupBy(*keys)
        .agg(sort_array(collect_list(turn)).alias("turns"), *defect_counts)
    )


def _apply_edit_scripts(chunks: DataFrame) -> DataFrame:
    """Apply each chunk's `script` to its `turns` to produce the rows of `Repair.chunks`."""
    turns = col("turns")

    def apply_edit(step: Column) -> Column:
        original = get(turns, step["index"])
        expected_role = when(step.state == trellis.AFTER_USER, "user").otherwise(
            "assistant"
        )
        return struct(
            when(step.edit == "K", original.role)
            .otherwise(expected_role)
            .alias("role"),
            coalesce(original.text, lit("")).alias("text"),
            step.edit.alias("edit"),
            original.turn.alias("original_turn"),
        )

    turn_numbers = turns.turn
    turn_span = (
        array_max(turn_numbers).cast("decimal(20)") - array_min(turn_numbers) + 1
    )
    invalid_transitions = F.filter(
        turns, lambda turn, i: _is_invalid_transition(get(turns, i - 1), turn)
    )
    return chunks.select(
        *CHUNK,
        "n_chunks",
        "first_turn",
        zeroifnull(turn_span - size(array_compact(array_distinct(turn_numbers)))).alias(
            "gaps"
        ),
        *DEFECT_TYPES,
        size(invalid_transitions).cast("long").alias("illegal"),
        "script.cost",
        "script.audit",
        element_at(turns, 1).dropFields("text", "code").alias("opening"),
        element_at(turns, -1).dropFields("text", "code").alias("closing"),
        transform("script.staying", apply_edit).alias("repaired"),
    )


def _is_invalid_transition(turn: Column, next_turn: Column) -> Column:
    return ~concat(turn.role.substr(1, 1), next_turn.role.substr(1, 1)).isin(
        *_VALID_TRANSITIONS
    )


def _count_skipped_turns(turn: Column, next_turn: Column) -> Column:
    return when(
        next_turn.turn > turn.turn, next_turn.turn.cast("decimal(20)") - turn.turn - 1
    )
