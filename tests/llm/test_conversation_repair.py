"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from reelhouse.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, copies int"
SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(codes: str):
    """Cost and letters of every way to a sound conversation that inserts at most two turns in one place."""
    found = []

    def go(place, letters, cost, speakers):
        if not re.fullmatch(r"|s|(s?(ua)*u?)", speakers) or cost > 3 * len(codes):
            return
        if place == len(codes) and SOUND.fullmatch(speakers):
            found.append((cost, letters))
        if not letters.endswith("II"):
            for speaker in "ua":
                go(place, letters + "I", cost + 2, speakers + speaker)
        if place < len(codes):
            code = codes[place]
            go(place + 1, letters + "D", cost + 3, speakers)
            if code.isalpha():
                more = int(code.isupper())
                if code.lower() in "sua":
                    go(place + 1, letters + "K", cost + more, speakers + code.lower())
                for speaker in "ua":
                    go(place + 1, letters + "R", cost + 2 + more, speakers + speaker)

    go(0, "", 0, "")
    return min(found)


def test_cheapest_edits_are_the_least_of_all(monkeypatch):
    draw = random.Random(4)
    samples = ["".join(draw.choice("uuaasUAo12") for _ in range(draw.randrange(6))) for _ in range(250)]
    expected = [all_repairs(codes) for codes in samples]
    assert [repair.plan_edits(codes) for codes in samples] == expected
    monkeypatch.setattr(repair, "_PIECE", 2)
    assert [repair.plan_edits(codes) for codes in samples] == expected


def test_long_conversations_are_searched_in_pieces():
    assert repair.plan_edits("ua" * 20_000 + "u") == (2, "K" * 40_001 + "I")


# Made up for the test: conversations with every fault, an unknown role, nulls and clashing columns.
TURNS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello there"),
    (1, 1, "user", "Hello there"),
    (1, 3, "assistant", "Hi! "),
    (1, 7, "user", " \t"),
    (2, 5, "tool", "42."),
    (2, 6, "assistant", "It is 42."),
    (3, None, None, None),
    (4, None, "user", "No number?"),
    (4, 2, "user", "Again."),
    (4, 1, "user", "Again."),
    (None, 1, "assistant", "x" * 300_000 + "."),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*row, "given", 9) for row in TURNS], SCHEMA).repartition(4)


def test_faults_and_repaired_turns(turns):
    plans = repair.plan_repairs(turns)
    assert {row[0]: tuple(row)[1:] for row in plans.collect()} == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (4, 1, 1, 1, 1, 7, "KKDKD"),
        2: (0, 0, 0, 0, 1, 2, "RK"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 1, 0, 2, 5, "KRD"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    rows = {}
    for row in sorted(repair.repaired_turns(turns, plans).collect(), key=lambda row: row.turn):
        rows.setdefault(row.conv_id, []).append((row.role, row.text))
    assert rows == {
        1: [("system", "Be kind."), ("user", "Hello there"), ("assistant", "Hi! ")],
        2: [("user", "42."), ("assistant", "It is 42.")],
        4: [("user", "No number?"), ("assistant", "Again.")],
        None: [("user", ""), ("assistant", "x" * 300_000 + ".")],
    }
    expected = {key: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in rows.get(key, [])).encode()).hexdigest() for key in (1, 2, 3, 4, None)}
    assert dict(map(tuple, repair.repaired_digests(turns, plans).collect())) == expected


def test_no_turns(turns):
    none = turns.where("false")
    plans = repair.plan_repairs(none)
    assert plans.count() == repair.repaired_turns(none, plans).count() == repair.repaired_digests(none, plans).count() == 0
