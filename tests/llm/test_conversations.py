"""Tests for conversation repair. All chat turns are synthetic."""

import itertools
import random

import pytest

from tastemill.llm import queries
from tastemill.llm.conversations import search
from tastemill.llm.conversations.repair import Repair
from tastemill.llm.conversations.trellis import EditCosts
from tastemill.llm.tables import SCHEMAS
from tests.compare import assert_rows_equal
from tests.llm import plain_repair
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns

ROLES = ("system", "user", "assistant", "tool")


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"])


def assert_repaired(repair: Repair, rows: list[tuple]) -> None:
    expected_reports, expected_turns = [], []
    for conv_id in {row[0] for row in rows} - {None}:
        turns = [
            (turn, role or "", text or "")
            for row_id, turn, role, text in rows
            if row_id == conv_id
        ]
        report, repaired = plain_repair.build_repair_report(turns)
        expected_reports.append((conv_id, *report))
        expected_turns += [
            (conv_id, index, *turn) for index, turn in enumerate(repaired)
        ]
    assert_rows_equal(repair.report(), expected_reports)
    assert_rows_equal(
        repair.conversations().select("id", "turn", "role", "text"), expected_turns
    )


def make_noisy_conversation(conv_id: int, n_turns: int, noise: float) -> list[tuple]:
    rng, rows = random.Random(conv_id), []
    for turn in range(n_turns):
        role = rng.choice(ROLES) if rng.random() < noise else ROLES[1 + turn % 2]
        noisy_text = rng.choice(["", "Same.", f"Cut {turn}", f"Fine {turn}? \n"])
        rows.append(
            (
                conv_id,
                turn,
                role,
                noisy_text if rng.random() < noise else f"No. {turn}.",
            )
        )
    return [row for row in rows if rng.random() >= noise / 3]


@pytest.fixture
def fix_ups(monkeypatch) -> list:
    """Spy on `search._fix_up`, recording one entry per fix-up pass."""
    calls, original = [], search._fix_up
    monkeypatch.setattr(
        search, "_fix_up", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_repair_matches_hand_computed_example(spark):
    turns = [
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Yes?"),
        ("assistant", " "),
        ("user", "So"),
    ]
    repair = Repair.of(
        table(spark, [(1, 2 * n, *turn) for n, turn in enumerate(turns)])
    )
    assert_rows_equal(repair.report(), [(1, 4, 1, 1, 1, 2, 15, "KDRDD")])
    expected = [(1, 0, "user", "Hi.", "K", 0), (1, 1, "assistant", "Yes?", "R", 4)]
    assert_rows_equal(repair.conversations(), expected)


def test_short_conversations_get_minimum_cost_edit_script(spark):
    turn_templates = list(itertools.product(ROLES, ("Whole {}.", "Cut {}"))) + [
        ("user", "")
    ]
    chats = [
        [(role, text.format(n)) for n, (role, text) in enumerate(chat)]
        for length in (1, 2, 3)
        for chat in itertools.product(turn_templates, repeat=length)
    ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    expected = [
        (n, *plain_repair.repair_turns(chat, True)[:2]) for n, chat in enumerate(chats)
    ]
    assert_rows_equal(
        Repair.of(table(spark, rows)).report().select("id", "cost", "audit"), expected
    )


@pytest.mark.parametrize("chunk_turns", [1, 5, 256])
def test_chunked_repair_matches_sequential_repair(spark, chunk_turns):
    rows = [
        row
        for n in range(60)
        for row in make_noisy_conversation(n, n, 0.2 + n % 3 * 0.3)
    ]
    assert_repaired(Repair.of(table(spark, rows), chunk_turns=chunk_turns), rows)


def test_large_conversation_converges_in_one_fix_up_pass(spark, lower_limits, fix_ups):
    lower_limits(KEY_ROWS=100)
    rows = make_noisy_conversation(1, 600, 0.15) + make_noisy_conversation(2, 6, 0.5)
    assert_repaired(Repair.of(table(spark, rows), chunk_turns=32), rows)
    assert len(fix_ups) == 1


def test_fix_up_passes_are_bounded_for_non_converging_chunks(
    spark, monkeypatch, fix_ups
):
    monkeypatch.setattr(search, "_FAN_IN", 8)
    user_only = [(1, n, "user", f"No. {n}.") for n in range(151)]
    repeated = [(2, n, "assistant", "Same.") for n in range(150)] + [
        (2, -1, "system", "Be brief.")
    ]
    assert_repaired(
        Repair.of(table(spark, user_only + repeated), chunk_turns=3),
        user_only + repeated,
    )
    assert len(fix_ups) == search._PATIENCE + 1


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *make_edge_case_rows()["conversations"],
        (None, 0, "user", "Nobody's."),
        (7, None, "user", "A."),
    ]
    assert_repaired(Repair.of(with_conflicting_columns(table(spark, rows))), rows)


@pytest.mark.parametrize("chunk_turns", [2, 256])
def test_ties_break_on_full_text_and_transcript_chunks_concatenate(spark, chunk_turns):
    rows = [
        (1, 0, "user", f"{'The same opening. ' * 9}{suffix}.") for suffix in "cabed"
    ]
    rows += [(1, -(2**62), "system", "Be brief."), (1, 2**61, "assistant", "Yes.")]
    repair = Repair.of(table(spark, rows), chunk_turns=chunk_turns)
    assert_repaired(repair, rows)
    _, turns = plain_repair.build_repair_report([row[1:] for row in rows])
    chunks = [chunk.text for chunk in repair.transcripts().orderBy("chunk").collect()]
    assert "\n".join(chunks) == "\n".join(map(":".join, turns))


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert queries.repaired_conversations(spark, empty_corpus).isEmpty()
    assert Repair.of(table(spark, [])).report().isEmpty()


def test_edit_costs_determine_chosen_edit(spark):
    single_turn_df = spark.createDataFrame(
        [("x", 0, "user", "Hi.")], ["chat", "n", "who", "t"]
    )
    columns = {"id_col": "chat", "turn_col": "n", "role_col": "who", "text_col": "t"}
    assert (
        Repair.of(single_turn_df, EditCosts(insert=5), **columns).report().first().audit
        == "D"
    )
    with pytest.raises(ValueError):
        EditCosts(insert=0)
