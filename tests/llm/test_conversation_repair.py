"""Conversation repair against trying every way to edit; all turns are made up."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import numpy as np
import pytest

from marquee.llm.conversation_repair import FAULTS, ROLES, cheapest_edits, repair_conversations, repair_reports, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, edits int"


def cheapest_by_search(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the best edits of (role's initial, fault) turns."""
    after = {"": "u", "s": "u", "a": "u", "u": "a"}

    @lru_cache(maxsize=None)
    def best(i: int, last: str, inserted: int) -> tuple[int, str]:
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def way(cost: int, letter: str, rest: tuple[int, str]) -> None:
            ways.append((cost + rest[0], letter + rest[1]))

        if inserted < 3:
            way(2, "I", best(i, after[last], inserted + 1))
        if i < len(turns):
            role, fault = turns[i]
            way(3, "D", best(i + 1, last, 0))
            if fault in ("none", "truncated"):
                more = int(fault == "truncated")
                way(2 + more, "R", best(i + 1, after[last], 0))
                if role == after[last] or (role == "s" and last == ""):
                    way(more, "K", best(i + 1, role, 0))
        return min(ways, default=(10**6, ""))

    return best(0, "", 0)


@pytest.mark.parametrize("seed", range(4))
def test_edits_are_the_cheapest_and_first_in_the_alphabet(seed):
    draw = random.Random(seed)
    for _ in range(300):
        turns = [(draw.randrange(4), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(draw.randint(1, 13))]
        found = "".join(cheapest_edits(np.array([4 * role + fault for role, fault in turns]))).upper()
        assert found == cheapest_by_search(tuple(((ROLES + "x")[role], FAULTS[fault]) for role, fault in turns))[1]


def test_no_turns_need_no_edits():
    assert cheapest_edits(np.zeros(0, dtype=np.int64)) == []


def by_conversation(spark, rows):
    turns = spark.createDataFrame([(*row, "p", 1) for row in rows], SCHEMA).repartition(3)
    return repair_conversations(turns).cache()


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "What now?"), (2, 3, "user", "And then?"),
        (3, 5, "user", " \t\n"), (3, 5, None, None),
        (4, 0, "user", "Twice."), (4, 0, "user", "Twice."), (4, 1, "assistant", "It breaks off"),
        (None, None, "assistant", "No id."), (None, 2, "user", "No id?"),
    ]
    reports = {row["conv_id"]: row.asDict() for row in repair_reports(by_conversation(spark, rows)).collect()}
    assert {key: row["audit"] for key, row in reports.items()} == {1: "KKK", 2: "KR", 3: "DD", 4: "KDK", None: "IKKI"}
    assert {key: row["cost"] for key, row in reports.items()} == {1: 0, 2: 2, 3: 6, 4: 4, None: 4}
    assert [reports[2][c] for c in ("turns", "gaps", "illegal")] == [2, 2, 1]
    assert [reports[3][c] for c in ("blank", "duplicate", "truncated", "gaps")] == [2, 0, 0, 0]
    assert [reports[4][c] for c in ("blank", "duplicate", "truncated", "gaps")] == [0, 1, 1, 0]
    lines = "user:What now?\nassistant:And then?"
    assert reports[2]["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
    assert reports[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


def test_repaired_turns_of_a_long_conversation_are_sound(spark):
    draw = random.Random(5)
    rows = [(9, draw.randrange(100), draw.choice(["system", "user", "assistant", "tool"]), f"Turn {draw.randrange(80)}{draw.choice('.?,')}") for _ in range(190)]
    repairs = by_conversation(spark, rows)
    roles = "".join(row["role"][0] for row in repaired_turns(repairs).orderBy("place", "step").collect())
    assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
    seen, turns = set(), []
    for _, _, role, text in sorted(rows, key=lambda row: row[1:]):
        fault = "duplicate" if (role, text) in seen else "truncated" if text[-1] == "," else "none"
        seen.add((role, text))
        turns.append((role[0], fault))
    report = repair_reports(repairs).first()
    cost, audit = cheapest_by_search(tuple(turns))
    assert (report["cost"], report["audit"]) == (cost, audit)


def test_no_conversations(spark):
    repairs = by_conversation(spark, [])
    assert repair_reports(repairs).count() == repaired_turns(repairs).count() == 0
