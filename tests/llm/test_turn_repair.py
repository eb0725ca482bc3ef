"""Conversation repair against trying all edits, on made-up turns."""

import random
import re
from functools import cache
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from pricewell.llm import turn_repair as repair

TURNS = "conv_id long, turn int, role string, text string, edits string, place long"


def by_trying(letters):
    """Cheapest edits, first in the alphabet, of turns given by letter (None: must go)."""
    fits = re.compile("(s?(ua)+)?").fullmatch
    inserts = [("", 0, ""), ("I", 3, "u"), ("I", 3, "a"), ("II", 6, "ua"), ("II", 6, "au")]
    found = []
    own = []
    for letter in letters:
        late = 3 if letter and letter.isupper() else 0
        edits = [("D", 4, "")]
        if letter:
            edits += [("K", late, letter.lower()), ("R", 3 + late, "u"), ("R", 3 + late, "a")]
        own.append([(i + e, c + d, r + s) for i, c, r in inserts for e, d, s in edits])
    for choice in product(*own, inserts):
        if fits("".join(c[2] for c in choice)):
            found.append((sum(c[1] for c in choice), "".join(c[0] for c in choice)))
    return min(found)


@cache
def by_recursion(letters, state=0, inserts=2):
    """The same for long conversations, turn by turn."""
    nxt = {0: 2, 1: 2, 2: 3, 3: 2}[state]
    found = [(0, "")] if not letters and state in (0, 3) else []
    if inserts:
        found.append((3, "I", letters, nxt, inserts - 1))
    if letters:
        letter, rest = letters[0], letters[1:]
        late = 3 if letter and letter.isupper() else 0
        found.append((4, "D", rest, state, 2))
        if letter:
            found.append((3 + late, "R", rest, nxt, 2))
            if letter.lower() == "_sua"[nxt]:
                found.append((late, "K", rest, nxt, 2))
            if letter.lower() == "s" and state == 0:
                found.append((late, "K", rest, 1, 2))
    ends = [f if len(f) == 2 else (lambda tail, f=f: (f[0] + tail[0], f[1] + tail[1]))(by_recursion(*f[2:])) for f in found]
    return min(ends, default=(10**6, ""))


def test_recursion_tries_all():
    for letters in product([None, *"suaxSUAX"], repeat=2):
        assert by_recursion(letters) == by_trying(letters), letters


def made_up(rng, conversations):
    """Turns with blank, repeated and truncated texts, odd speakers, and missing or repeated numbers."""
    rows = []
    for conv in range(conversations):
        for turn in range(rng.choice([0, 1, 2, 5, 12])):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            text = rng.choice(["Hello.", "Hello. \n", "Yes", "é?", "", " \t", None, f"text {rng.random()}!", f"text {rng.random()}!", f"text {rng.random()}"])
            rows += [(conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text, "x", 1)] * rng.choice([1, 1, 1, 2])
    return rows


def expected(rows):
    space = lambda x: " " if x is None else x
    rows = [(t, space(r), space(x)) for _, t, r, x, *_ in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], sha256(r[2].encode()).digest()))
    seen, letters, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        said = text.strip(repair.SPACES)
        letter = role[0] if role[0] in "sua" else "x"
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        letters.append(letter if fault is None else letter.upper() if fault == "truncated" else None)
    cost, audit = by_recursion(tuple(letters))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    left, at, speaker = [], 0, None
    for letter in audit:
        role, text = (None, "") if letter == "I" else rows[at][1:]
        at += letter != "I"
        if letter != "D":
            speaker = "system" if letter == "K" and role[0] == "s" else "assistant" if speaker == "user" else "user"
            left.append(f"{role if letter == 'K' else speaker}:{text}")
    return gaps, *faults.values(), illegal, cost, audit, sha256("\n".join(left).encode()).hexdigest()


@pytest.mark.parametrize("bits", [12, 1])
def test_reports_equal_trying_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "PIECE_BITS", bits)  # pieces of two turns need several runs
    rows = made_up(random.Random(13), 150)
    turns = spark.createDataFrame(rows, TURNS)
    ids = spark.createDataFrame([(i,) for i in [*range(150), None]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.report_repairs(turns, ids).collect()}
    assert got == {conv: expected([r for r in rows if r[0] == conv]) for conv in [*range(150), None]}


def test_repaired_turns(spark):
    rows = [(None, 0, "assistant", "Hi."), (None, 1, "assistant", "Well?"), ("b", 0, "system", "Be kind."), ("b", 1, "user", "Why"), ("b", 1, "user", "Why")]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = repair.repair_turns(turns).orderBy("conv_id", "place").select("conv_id", "edit", "role", "text", "fault").collect()
    assert [tuple(r) for r in got] == [
        (None, "R", "user", "Hi.", None),
        (None, "K", "assistant", "Well?", None),
        ("b", "K", "system", "Be kind.", None),
        ("b", "K", "user", "Why", "truncated"),
        ("b", "D", "user", "Why", "duplicate"),
        ("b", "I", "assistant", "", None),
    ]
    assert repair.repair_turns(turns.where(F.lit(False))).collect() == []
