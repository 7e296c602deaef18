"""Conversation repair against a search over all edits.  All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from keelson.llm import conversation_repair as repair

TURNS = "conv_id long, turn long, role string, text string, step string"


def cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and edits of a conversation, by keeping the best edits for every repaired beginning."""
    best = {"": (0, "")}

    def offer(table: dict, end: str, cost: int, edits: str) -> None:
        if end not in table or (cost, edits) < table[end]:
            table[end] = cost, edits

    def following(end: str) -> str:
        return "a" if end == "u" else "u"

    def insert() -> None:
        for _ in range(3):
            for end, (cost, edits) in list(best.items()):
                offer(best, following(end), cost + 5, edits + "I")

    for initial, fault in turns:
        insert()
        after: dict = {}
        for end, (cost, edits) in best.items():
            offer(after, end, cost + 2, edits + "D")
            if fault in (None, "truncated"):
                kept = cost + (5 if fault else 0)
                if initial == following(end) or (initial == "s" and end == ""):
                    offer(after, initial, kept, edits + "K")
                offer(after, following(end), kept + 1, edits + "R")
        best = after
    insert()
    return min(best[end] for end in ("", "a") if end in best)


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(5)
    for _ in range(1500):
        turns = []
        for _ in range(draw.randint(0, 5)):
            symbol = draw.choice(["s", "u", "a", "t", ""]), draw.choice([None, None, "truncated", "blank"])
            turns += [symbol] * draw.choice([1, 1, 2, 5, 9])
        runs = []
        for turn in turns:
            if runs and runs[-1][0] == turn:
                runs[-1][1] += 1
            else:
                runs.append([turn, 1])
        edits = "".join(repair.plan_edits([tuple(run) for run in runs]))
        cost = sum(repair.COSTS[e] for e in edits)
        left = [e for e in edits if e != "I"]
        cost += sum(5 for (_, fault), e in zip(turns, left, strict=True) if fault == "truncated" and e != "D")
        assert (cost, edits) == cheapest(turns)


def test_a_very_long_run_needs_no_table_over_its_turns():
    edits = repair.plan_edits([(("u", None), 300_001)])
    assert sum(1 for e in edits if e == "R") == 150_000


@pytest.fixture(scope="module")
def audits(spark):
    rows = [
        (1, 1, "user", "Hello.", "x"), (1, 2, "assistant", "Hi!", "x"), (1, 5, "assistant", "Hi!", "x"),
        (2, None, None, None, None), (2, None, "user", "Why? \n", "x"), (2, 3, "tool", "done", "x"),
        (3, 1, "system", "Be kind.", "x"), (3, 1, "system", "Be kind.", "x"),
        (None, 1, "user", "a." * 50_000, "x"), (None, 2, "assistant", "b.", "x"),
    ]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    return turns, {r.conv_id: r for r in repair.conversation_audits(turns).collect()}


def digest(*turns: str) -> str:
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_repeated_turns_nulls_and_long_texts(audits):
    _, found = audits
    assert len(found) == 4
    assert (found[1].gaps, found[1].duplicate, found[1].illegal, found[1].audit) == (2, 1, 1, "KKD")
    assert found[1].repaired_sha256 == digest("user:Hello.", "assistant:Hi!")
    assert (found[2].blank, found[2].truncated, found[2].gaps, found[2].audit) == (1, 1, 0, "DDD")
    assert found[2].repaired_sha256 == digest() and found[2].cost == 6
    assert (found[3].gaps, found[3].audit) == (0, "DD")
    assert found[None].repaired_sha256 == digest("user:" + "a." * 50_000, "assistant:b.")


def test_repaired_turns_are_rows(audits):
    turns, found = audits
    rows = repair.repair_conversations(turns).where("conv_id = 1").orderBy("step").collect()
    assert "".join(r.edit for r in rows) == found[1].audit
    assert [r.text for r in rows if r.edit != "D"] == ["Hello.", "Hi!"]


def test_no_conversations(spark):
    assert repair.conversation_audits(spark.createDataFrame([], TURNS)).count() == 0
