"""Conversation structure repair: the cheapest edits that give each conversation a proper order of speakers.

A proper conversation may start with a system turn, and then user and assistant
speak in turns, the assistant last.  Turns can be kept, given another role or
deleted, and empty turns can be inserted.  Blank turns and repeats must go.

Finding the cheapest edits is a shortest path over four states (what was said
last), a Viterbi search.  It is run from the end, as costs still to come from
each state.  Long conversations are cut into pieces that are solved at the same
time: each piece starts from guessed costs at its end.  Where the next piece
turns out to give other costs there, the piece is run again.  Costs that differ
by the same amount in every state lead to the same choices, so they are stored
less their minimum, and a run stops as soon as it meets the costs of the earlier
one.  A few turns usually suffice for that, so few pieces run more than once.

The edits are then read off from the front, by the costs still to come: where
several are cheapest, the first letter of the alphabet wins (Delete, Insert,
Keep, Rerole).  This runs over pieces in the same way, with guessed states.

Turns that must go never alter a choice, so only the others are searched.  Their
texts stay out of it: a turn is one letter there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pricewell.workspace import new_workspace

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: States: nothing said yet, system, user or assistant spoke last.  From each, who speaks next.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
IN_ORDER = {"su", "ua", "au"}
SPACES = " \t\n\x0b\f\r"
#: A piece holds up to 2**12 turns.
PIECE_BITS = 12

Costs = tuple[int, ...]


def closed(costs: Sequence[int]) -> list[int]:
    """Costs still to come when turns may be inserted first."""
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return list(costs)


def shape(costs: Sequence[int]) -> Costs:
    """Costs less their minimum."""
    return tuple(c - min(costs) for c in costs)


#: After the last turn: a conversation may end with nothing said, or with the assistant.
END = shape(closed([0, 99, 99, 0]))


def options(turn: str, after: Costs, state: int) -> dict[str, tuple[int, int]]:
    """Edits of a turn in a state: cost still to come and state after it.

    A turn is the initial of its role, in upper case if its text is truncated.
    """
    late, role = TRUNCATED * turn.isupper(), turn.lower()
    found = {"D": (DELETE + after[state], state), "R": (REROLE + late + after[NEXT[state]], NEXT[state])}
    if role == ROLES[NEXT[state]][0]:
        found["K"] = (late + after[NEXT[state]], NEXT[state])
    elif role == "s" and state == NOTHING:
        found["K"] = (late + after[SYSTEM], SYSTEM)
    return found


@cache
def before(turn: str, after: Costs) -> Costs:
    """Costs still to come before a turn, from those after it."""
    return shape(closed([min(options(turn, after, state).values())[0] for state in range(4)]))


@cache
def edit(turn: str, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits up to and with a turn, first in the alphabet, and the state after them."""
    direct = [options(turn, after, s) for s in range(4)]
    cheapest = closed([min(found.values())[0] for found in direct])
    inserted = ""
    while True:
        letters = [letter for letter, (cost, _) in direct[state].items() if cost == cheapest[state]]
        if "D" not in letters and INSERT + cheapest[NEXT[state]] == cheapest[state]:
            inserted, state = inserted + "I", NEXT[state]
        else:
            return inserted + min(letters), direct[state][min(letters)][1]


def costs_before(turns: str, after: Costs, old_after: Costs | None = None, old_before: Costs | None = None) -> Costs:
    """Costs still to come before a piece, given those after it; an earlier run's costs let it stop early."""
    for turn in reversed(turns):
        if after == old_after:
            return old_before
        after = before(turn, after)
        old_after = old_after and before(turn, old_after)
    return after


def edits_of(turns: str, after: Costs, state: int) -> tuple[list[str], int]:
    """The edits of each turn of a piece that is entered in ``state``, and the state after it."""
    to_come = [after]
    for turn in reversed(turns[1:]):
        to_come.append(before(turn, to_come[-1]))
    made = []
    for turn, costs in zip(turns, reversed(to_come), strict=True):
        letters, state = edit(turn, costs, state)
        made.append(letters)
    return made, state


def mapped(rows: DataFrame, schema: str, make: Callable[..., dict[str, Any]]) -> DataFrame:
    """``rows`` with the columns that ``make`` gives for each, called with the row's columns by name (but for ``rows``)."""
    kept = [c for c in rows.columns if c not in schema.split()[::2]]
    read = [c for c in rows.columns if c != "rows"]
    types = {"array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}
    fields = [part.split() for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [make(**row) for row in batch.select(read).to_pylist()]
            new = [pa.array([m[name] for m in made], types[kind]) for name, kind in fields]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names=[*kept, *(n for n, _ in fields)])

    old = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept)
    return rows.mapInArrow(run, f"{old}, {schema}")


def settle(pieces: DataFrame, neighbour: Column, edge: Sequence[int], make: Callable[..., Sequence[int]], folder: str) -> DataFrame:
    """(piece, given, result) of all pieces, each run from its neighbour's result, and from ``edge`` where it has none.

    ``make(given=..., old_given=..., old_result=..., **piece)`` runs a piece.  All
    run from ``edge`` first.  Then those whose neighbour gives something else run
    again, until none is left.  Every round is written to ``folder``.
    """
    spark, start = pieces.sparkSession, F.array(*[F.lit(c) for c in edge]).cast("array<int>")
    no_run = F.lit(None).cast("array<int>")
    solve = lambda rows: mapped(rows, "result array<int>", lambda **row: {"result": make(**row)}).select("conv_id", "piece", "given", "result")
    solve(pieces.select("*", start.alias("given"), no_run.alias("old_given"), no_run.alias("old_result"))).write.parquet(f"{folder}/0")
    turn = 0
    while True:
        state = spark.read.parquet(f"{folder}/{turn}").withColumn("wanted", F.coalesce(neighbour, start))
        stale = state.where("wanted != given")
        if stale.isEmpty():
            return state.select("piece", "given", "result")
        again = stale.select("piece", F.col("wanted").alias("given"), F.col("given").alias("old_given"), F.col("result").alias("old_result"))
        turn += 1
        state.where("wanted = given").drop("wanted").unionByName(solve(pieces.join(again, "piece"))).write.parquet(f"{folder}/{turn}")


def plan_edits(rows: DataFrame, folder: str) -> DataFrame:
    """(conv_id, turn, role, key, edits) for the first turn of each role and text that is not blank."""
    read = rows.sparkSession.read.parquet
    first = rows.where("letter IS NOT NULL").groupBy("conv_id", "role", "key", "letter").agg(F.min(F.struct("turn"))["turn"].alias("turn"))
    order = ["conv_id", "turn", "role", "key"]
    # Neighbouring turns get neighbouring numbers, however many tasks a conversation is spread over.
    first.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/first")
    listed = F.array_sort(F.collect_list(F.struct("place", "turn", "role", "key", "letter")))
    listed_rows = read(f"{folder}/first").groupBy("conv_id", F.shiftright("place", PIECE_BITS)).agg(listed.alias("rows"))
    letters = F.array_join(F.transform("rows", lambda r: r["letter"]), "")
    listed_rows.select("conv_id", F.col("rows")[0]["place"].alias("piece"), letters.alias("turns"), "rows").write.parquet(f"{folder}/pieces")
    pieces = read(f"{folder}/pieces")

    along = Window.partitionBy("conv_id").orderBy("piece")
    run_costs = lambda turns, given, old_given, old_result, **_: costs_before(
        turns, tuple(given), old_given and tuple(old_given), old_result and tuple(old_result)
    )
    costs = settle(pieces.select("conv_id", "piece", "turns"), F.lead("result").over(along), END, run_costs, f"{folder}/costs")
    known = pieces.join(costs.select("piece", F.col("given").alias("after")), "piece")
    run_states = lambda turns, after, given, **_: [edits_of(turns, tuple(after), given[0])[1]]
    states = settle(known.select("conv_id", "piece", "turns", "after"), F.lag("result").over(along), [NOTHING], run_states, f"{folder}/states")
    entered = known.join(states.select("piece", F.col("given")[0].alias("state")), "piece").select("conv_id", "rows", "turns", "after", "state")
    made = mapped(entered, "edits array<string>", lambda turns, after, state, **_: {"edits": edits_of(turns, tuple(after), state)[0]})
    each = made.select("conv_id", F.explode(F.arrays_zip("rows", "edits")).alias("r"))
    return each.select("conv_id", "r.rows.turn", "r.rows.role", "r.rows.key", "r.edits")


def prepared(turns: DataFrame) -> DataFrame:
    """Turns with a digest of the text as ``key``, and as ``letter`` the initial of the role: null if blank, in upper case if truncated."""
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    said = F.trim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    ended = F.substring(said, -1, 1).isin(".", "!", "?")
    key = F.substring(F.unhex(F.sha2("text", 256)), 1, 16)
    return rows.select("*", key.alias("key"), F.when(said != "", F.when(ended, letter).otherwise(F.upper(letter))).alias("letter"))


def planned(turns: DataFrame) -> DataFrame:
    """All turns in order, the edits of a turn in a row just before it (the only ones with ``edits``)."""
    rows = prepared(turns)
    plan = plan_edits(rows.drop("text"), new_workspace(turns.sparkSession, "turn-repair"))
    both = rows.unionByName(plan, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "key", F.col("edits").isNull()).drop("key")


def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any] | None]:
    """One record for each edit, in order; None after the last one of a conversation."""
    conv, state, plan = None, NOTHING, None

    def insert() -> dict[str, Any]:
        nonlocal state
        state = NEXT[state]
        return {"conv_id": conv[0], "turn": None, "fault": None, "edit": "I", "old_role": None, "role": ROLES[state], "text": ""}

    for batch in batches:
        for row in batch.to_pylist():
            if conv != (row["conv_id"],):
                if conv:
                    yield from (insert() for _ in range({SYSTEM: 2, USER: 1}.get(state, 0)))
                    yield None
                conv, state = (row["conv_id"],), NOTHING
            if row["edits"]:
                plan = row["edits"]
                continue
            for _ in (plan or "")[:-1]:
                yield insert()
            made, role, letter = (plan or "D")[-1], row["role"], row["letter"]
            fault = "blank" if letter is None else "duplicate" if plan is None else "truncated" if letter.isupper() else None
            if made != "D":
                state = SYSTEM if made == "K" and letter.lower() == "s" else NEXT[state]
                role = ROLES[state] if made == "R" else role
            yield {"conv_id": conv[0], "turn": row["turn"], "fault": fault, "edit": made, "old_role": row["role"], "role": role, "text": row["text"]}
            plan = None
    if conv:
        yield from (insert() for _ in range({SYSTEM: 2, USER: 1}.get(state, 0)))
        yield None


def in_batches(records: Iterable[dict[str, Any]], schema: pa.Schema, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``limit`` characters of text."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += 100 + len(record.get("text") or "")
        if size > limit:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def repair_turns(turns: DataFrame) -> DataFrame:
    """One row per edit, in order of ``place``: (conv_id, place, turn, fault, edit, old_role, role, text).

    ``turns`` has conv_id, turn, role and text.  Rows whose edit is not ``D`` make
    up the repaired conversation.  Null roles and texts count as one space, and
    rows without a turn number come first.  Rows with the same number are ordered
    by role and by a digest of the text.  Of repeated rows, the first may stay.
    """
    ordered = planned(turns)
    kind = ordered.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("place", pa.int64()), ("turn", pa.int64()), *((c, pa.string()) for c in ("fault", "edit", "old_role", "role", "text"))])

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        place = 0
        for record in edited(batches):
            if record:
                yield record | {"place": place}
            place = place + 1 if record else 0

    fields = f"conv_id {kind.simpleString()}, place long, turn long, fault string, edit string, old_role string, role string, text string"
    return ordered.mapInArrow(lambda batches: in_batches(numbered(batches), schema), fields)


class Report:
    """Counts, edits and digest of one conversation, fed edit by edit."""

    def __init__(self) -> None:
        self.turns: list[int] = []  # first and last
        self.distinct = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit, self.digest = bytearray(), sha256()
        self.speaker, self.between = None, ""

    def add(self, turn: int | None, fault: str | None, edit: str, old_role: str | None, role: str, text: str, **_: Any) -> None:
        if turn is not None and self.turns[1:] != [turn]:
            self.turns = [self.turns[0] if self.turns else turn, turn]
            self.distinct += 1
        if fault:
            self.faults[fault] += 1
        if old_role is not None:
            self.illegal += self.speaker is not None and self.speaker + old_role[:1] not in IN_ORDER
            self.speaker = old_role[:1]
        self.cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.digest.update(f"{self.between}{role}:{text}".encode())
            self.between = "\n"
        self.audit += edit.encode()

    def row(self, conv_id: Any) -> dict[str, Any]:
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        found = {"illegal": self.illegal, "cost": self.cost, "audit": self.audit.decode(), "repaired_sha256": self.digest.hexdigest()}
        return {"conv_id": conv_id, "gaps": gaps, **self.faults, **found}


NUMBERS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def report_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, cost and letters of its edits, and a digest of the repaired one.

    ``conversations`` may list ids (conv_id) that get a row even if no turn of them is left.
    A conversation's texts stream through one task in order, as the digest needs; only its state is held.
    """
    ordered = planned(turns)
    kind = ordered.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *((c, pa.int64()) for c in NUMBERS), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def reports(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        report, last = Report(), None
        for record in edited(batches):
            if record is None:
                yield report.row(last)
                report = Report()
            else:
                report.add(**record)
                last = record["conv_id"]

    fields = f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in NUMBERS)}, audit string, repaired_sha256 string"
    found = ordered.mapInArrow(lambda batches: in_batches(reports(batches), schema), fields)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    joined = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    filled = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in NUMBERS]
    nothing = F.lit(sha256(b"").hexdigest())
    return joined.select(F.col("id").alias("conv_id"), *filled, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
