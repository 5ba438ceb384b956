"""Tests for conversation repair. All messages, including the malformed ones, are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.llm.repair import (
    plan_repairs,
    build_repair_audit,
    build_repair_report,
    apply_repairs,
)
from tallymill.llm.repair_grammar import END, ROOT_SYMBOL, RepairCosts, RepairGrammar
from tallymill.llm.tables import SCHEMAS
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.conditions import simulate_executor_loss
from tests.llm import plain
from tests.llm.builders import with_clashing_columns


def make_message(terminal: str, position: int) -> tuple[str, str]:
    return terminal.lower(), (
        "" if terminal == "x" else f"{position}{'.' * terminal.islower()}"
    )


def assert_matches_reference_repair(rows, **options):
    edits_df = plan_repairs(
        with_clashing_columns(make_df(rows, SCHEMAS["conversations"])), **options
    )
    simulate_executor_loss(edits_df.sparkSession)
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    expected = [
        (conv_id, *plain.summarize_repair(messages))
        for conv_id, messages in conversations.items()
    ]
    assert_same_rows(build_repair_report(edits_df), [row[:7] for row in expected])
    assert_same_rows(
        build_repair_audit(edits_df), [(row[0], *row[7:]) for row in expected]
    )
    return edits_df


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(1, 1, 1, 0), RepairCosts(5, 9, 1, 4)]
)
def test_parser_finds_min_cost_edit_script_for_all_short_conversations(costs):
    parser = RepairGrammar(costs)
    for terminals in (
        terminals
        for length in range(5)
        for terminals in product("suaoUAx", repeat=length)
    ):
        messages = [
            make_message(terminal, position)
            for position, terminal in enumerate(terminals)
        ]
        cost, edit_script, _ = plain.find_min_cost_repair(messages, **vars(costs))
        assert parser.parse("".join(terminals) + END)[ROOT_SYMBOL] == (
            cost,
            edit_script + END,
        )


def test_each_edit_records_its_input_and_output():
    turns = [
        (0, "system", "Be kind."),
        (1, "user", "Hi"),
        (2, "user", "Hi"),
        (5, "tool", "Ok!\n"),
        (6, "user", "Bye."),
    ]
    edits_df = plan_repairs(
        make_df([(7, *turn) for turn in turns], SCHEMAS["conversations"])
    )
    assert edits_df.orderBy("step").drop("conv_id", "step").collect() == [
        ("K", 0, 0, "system", None, False, 0, 0, "system", "Be kind."),
        ("K", 1, 1, "user", "truncated", False, 0, 1, "user", "Hi"),
        ("D", 3, 2, "user", "duplicate", True, 0, None, None, None),
        ("R", 2, 5, "tool", None, True, 2, 2, "assistant", "Ok!\n"),
        ("K", 0, 6, "user", None, True, 0, 3, "user", "Bye."),
        ("I", 2, None, None, None, None, None, 4, "assistant", ""),
    ]
    assert [
        row.role[0] for row in apply_repairs(edits_df).orderBy("turn").collect()
    ] == list("suaua")


@pytest.mark.parametrize("block_size", [3, 64])
def test_blockwise_repair_matches_whole_conversation_repair(block_size):
    rng = random.Random(0)
    roles = ["user", "assistant"] * 3 + ["system", "tool"]
    rows = [
        (
            conv_id,
            2 * turn,
            rng.choice(roles),
            rng.choice(["", "Again.", f"cut {turn}", *[f"Line {turn}."] * 5]),
        )
        for conv_id in range(80)
        for turn in range(rng.randrange(1, 50))
    ]
    assert_matches_reference_repair(rows, block_size=block_size)


def test_edge_case_rows_match_reference(as_if_large):
    assert_matches_reference_repair(
        [
            *[
                (1, None, None, None),
                (2, None, "user", "b."),
                (2, None, "user", "a."),
                (2, -4, "assistant", "c?"),
            ],
            *[(3, 1, "user", "Twice.")] * 2,
            *[
                (3, 9, "agent", "é😀!  \t"),
                (3, 9, "", "No role."),
                (3, 10, "User", " \n"),
                (3, 11, "User", " \n"),
            ],
            *[
                (None, 0, "system", "Alone."),
                (4, 0, "user", "long " * 400_000),
                (4, 1, "assistant", "Done.\xa0"),
            ],
            *[(5, 0, "u:", "x."), (5, 1, "u", ":x.")],
        ]
    )


def test_skewed_conversation_with_null_turns_is_spread_across_partitions(as_if_large):
    rows = [
        (1, None, ["user", "assistant"][n % 2], "Same." if n % 3 else f"Line {n}.")
        for n in range(400)
    ]
    edits_df = assert_matches_reference_repair(
        [*rows, (2, 0, "user", "Hi.")], block_size=24
    )
    assert (
        max(
            n
            for _, n in edits_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
        < 160
    )


def test_turn_gap_overflow_does_not_fail_the_job():
    df = make_df(
        [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")],
        SCHEMAS["conversations"],
    )
    assert build_repair_report(plan_repairs(df)).collect() == [(1, None, 0, 0, 0, 0, 0)]


def test_empty_input_returns_no_rows():
    assert_matches_reference_repair([])


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError):
        RepairCosts(insert=0)
