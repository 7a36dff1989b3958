"""Tests for conversation repair. All turns are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import product

import pytest

from lootsmith.llm import conversations
from lootsmith.llm.conversations import hash_conversations, repair_conversations
from lootsmith.llm.suffix_automaton import EditCosts, find_min_cost_repairs
from lootsmith.session import write_scratch
from tests.helpers import assert_same_rows, session_settings
from tests.llm.chats import hash_turns, build_repair_report
from tests.llm.corpus import prose, with_extra_columns


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return with_extra_columns(
        df, "conversation", "place", "fault", "audit", "edit", "row"
    )


def random_rows(conversation_count: int) -> list[tuple]:
    rng, rows = random.Random(conversation_count), []
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    texts = [
        "Hi.",
        "Why? \n",
        "So!",
        "Ünï 😀.",
        "cut of",
        "dots…",
        "",
        " \t",
        "\xa0",
        None,
    ]
    for conv_id in [None, *range(conversation_count)]:
        for _ in range(rng.randint(1, 7)):
            text = rng.choice([rng.choice(texts), f"Line {rng.randint(0, 20)}."])
            rows.append(
                (conv_id, rng.choice([None, *range(-2, 9)]), rng.choice(roles), text)
            )
    return rows + rows[::15]


def test_repair_matches_hand_computed_example(spark):
    long_answer = f"{prose(200_000, 1)}."
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi.")]
    rows += [
        (1, 2, "user", long_answer),
        (1, 5, "user", " "),
        (1, 6, "assistant", "And th"),
    ]
    report, turns = repair_conversations(
        make_conversations_df(spark, [*rows, (2, 0, "user", "Anyone?")])
    )
    assert sorted(report.collect()) == [
        (1, 6, 2, 1, 1, 1, 3, 7, "KKDRDD"),
        (2, 1, 0, 0, 0, 0, 0, 2, "D"),
    ]
    assert sorted(turns.collect()) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hi.", "K", 1),
        (1, 2, "assistant", long_answer, "R", 2),
    ]


@pytest.mark.parametrize(
    ("piece_rows", "costs"),
    [(1_024, {}), (2, {"rerole": 3, "delete": 3, "insert": 1, "truncated": 1})],
)
def test_repairs_match_brute_force_search(
    spark, at_scale, monkeypatch, piece_rows, costs
):
    monkeypatch.setattr(conversations, "PIECE_ROWS", piece_rows)
    rows, by_key = random_rows(300), defaultdict(list)
    for key, *row in rows:
        by_key[key].append(row)
    expected = {
        key: build_repair_report(conv_rows, **costs)
        for key, conv_rows in by_key.items()
    }

    report, turns = repair_conversations(
        make_conversations_df(spark, rows), EditCosts(**costs)
    )

    assert_same_rows(
        report,
        (
            {"conv_id": k, "n_rows": len(by_key[k]), **x}
            for k, (x, _) in expected.items()
        ),
    )
    assert_same_rows(
        turns.drop("edit", "source_turn"),
        (
            {"conv_id": key, "turn": index, "role": role, "text": text}
            for key, (_, repaired) in expected.items()
            for index, (role, text) in enumerate(repaired)
        ),
    )
    digests = {
        key: hash_turns(repaired) for key, (_, repaired) in expected.items() if repaired
    }
    assert dict(hash_conversations(turns).collect()) == digests
    assert any("I" in metrics["audit"] for metrics, _ in expected.values()) == bool(
        costs
    )


def test_each_distinct_suffix_is_solved_once(spark):
    signatures = [
        "".join(x) + "uaua" for n in range(5) for x in product("suAx", repeat=n)
    ]
    repairs = find_min_cost_repairs(
        spark.createDataFrame(zip(signatures * 3), "signature string")
    )
    suffixes = {
        signature[i:] for signature in signatures for i in range(len(signature))
    }
    assert sum(row.new_nodes for row in repairs.collect()) == len(suffixes)


def test_large_conversation_is_split_across_partitions(spark, at_scale, monkeypatch):
    df = spark.range(60_000).selectExpr(
        "0L AS conv_id",
        "IF(id < 30000, id, NULL) AS turn",
        "IF(id < 30000 AND id % 2 = 1, 'assistant', 'user') AS role",
        "IF(id < 30000, concat(id, '.'), '') AS text",
    )
    scratch_tables = []

    def write_scratch_spy(df):
        scratch_tables.append(write_scratch(df))
        return scratch_tables[-1]

    monkeypatch.setattr(conversations, "write_scratch", write_scratch_spy)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report, turns = repair_conversations(df)

    [indexed_df] = (table for table in scratch_tables if "place" in table.columns)
    rows_per_task = (
        indexed_df.selectExpr("shiftright(place, 33) AS task").groupBy("task").count()
    )
    assert max(count for _, count in rows_per_task.collect()) < 20_000
    assert report.select("gaps", "audit").collect() == [
        (0, "D" * 30_000 + "K" * 30_000)
    ]
    assert (
        turns.filter("turn = source_turn AND text = concat(turn, '.')").count()
        == 30_000
    )


def test_handles_empty_input(spark):
    report, turns = repair_conversations(make_conversations_df(spark, []))
    assert report.collect() == hash_conversations(turns).collect() == []
