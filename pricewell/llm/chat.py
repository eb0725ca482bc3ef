"""Chat formatting: turns of typed content parts become marked-up text with a loss mask.

A visitor flattens each turn's parts in order.  Text is written out; an image, an
audio clip or a document becomes a placeholder, and its reference is recorded with
the number of tokens that the model will put in its place.  The training loss
covers what assistants say.

One row holds one formatted turn, and a conversation is its rows in order.  So a
conversation of any length is formatted by many tasks and never held in memory.
Control strings inside texts are escaped by a backslash, and can be restored.
"""

from __future__ import annotations

import hashlib
import math
import re
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.text import blocks

START, END = "<|im_start|>", "<|im_end|>\n"
PATCH = 28  # pixels on a side that one image token covers
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256

PARTS = "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
ATTACHMENTS = "array<struct<kind:string,uri:string,tokens:long,position:long>>"
FORMATTED = f"conv_id long, place long, formatted string, loss_start long, loss_end long, attachments {ATTACHMENTS}"


def escape(text: str) -> str:
    """Part each ``<|`` by one more backslash than it has."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Flattener:
    """Visits content parts and collects text, placeholders and attachment records."""

    def __init__(self, position: int):
        self.text: list[str] = []
        self.position = position
        self.attachments: list[dict[str, Any]] = []

    def visit(self, part: dict[str, Any]) -> None:
        kind = part["kind"]
        visitor = getattr(self, f"visit_{kind}", None)
        if visitor is None:
            raise ValueError(f"unknown content part {kind!r}")
        visitor(part)

    def _write(self, text: str) -> None:
        self.text.append(text)
        self.position += len(text)

    def _attach(self, part: dict[str, Any], tokens: float) -> None:
        self.attachments.append(
            {"kind": part["kind"], "uri": part["uri"], "tokens": math.ceil(tokens), "position": self.position}
        )
        self._write(f"<|{part['kind']}|>")

    def visit_text(self, part: dict[str, Any]) -> None:
        self._write(escape(part["text"] or ""))

    def visit_image(self, part: dict[str, Any]) -> None:
        self._attach(part, math.ceil((part["width"] or 0) / PATCH) * math.ceil((part["height"] or 0) / PATCH))

    def visit_audio(self, part: dict[str, Any]) -> None:
        self._attach(part, (part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND)

    def visit_document(self, part: dict[str, Any]) -> None:
        self._attach(part, (part["pages"] or 0) * TOKENS_PER_PAGE)


def escape_role(role: str) -> str:
    """A role on one line: backslashes are doubled and line breaks written as ``\\n``."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


def format_turn(role: str | None, parts: list[dict[str, Any]]) -> tuple[str, int, int, list[dict[str, Any]]]:
    """A turn's text, the range of characters under the loss mask, and its attachments."""
    head = f"{START}{escape_role(role or '')}\n"
    flat = Flattener(len(head))
    for part in parts:
        flat.visit(part)
    return f"{head}{''.join(flat.text)}{END}", len(head), flat.position if role == "assistant" else len(head), flat.attachments


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per turn of (conv_id, turn, role, text) or (conv_id, turn, role, parts), formatted.

    ``place`` is the turn number; rows without one come first.  Null texts and
    parts are empty, and repeated rows are formatted each.
    """
    as_text = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"), *[F.lit(None)] * 5) if "text" in turns.columns else None
    parts = F.coalesce("parts", F.array().cast(PARTS)) if "parts" in turns.columns else F.array(as_text).cast(PARTS)
    size = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total + F.coalesce(F.octet_length(part["text"]), F.lit(0)))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("place"), "role", parts.alias("parts"), size.alias("size"))
    names = ["formatted", "loss_start", "loss_end", "attachments"]
    listed = pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()), ("tokens", pa.int64()), ("position", pa.int64())]))

    def run(batches):
        for batch in blocks(batches, "size"):
            made = [format_turn(r, p) for r, p in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist(), strict=True)]
            made = [pa.array(c, k) for c, k in zip(zip(*made), (pa.string(), pa.int64(), pa.int64(), listed), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("place"), *made], names=["conv_id", "place", *names])

    return rows.mapInArrow(run, FORMATTED)


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn without attachments."""
    if not formatted.startswith(START) or not formatted.endswith(END) or formatted.count(START) != 1:
        raise ValueError("not one formatted turn")
    role, text = formatted[len(START) : -len(END)].split("\n", 1)
    return unescape_role(role), unescape(text)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation: turns, digests of all turns and of the text under the loss mask, and lengths in characters.

    Turns stream through in order; only the digests' states are kept.
    """
    schema = pa.schema(
        [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    )

    def run(batches):
        now, state = None, None

        def result():
            turns, loss, n, chars, size = state
            return {"conv_id": now[0], "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars, "loss_sha256": loss.hexdigest(), "formatted_chars": size}

        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != (conv,):
                    done += [result()] if now else []
                    now, state = (conv,), [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                role, said = parse_turn(text)
                masked = unescape(text[start:end])
                state[0].update(f"{role}\n{said}\n".encode())
                state[1].update(masked.encode())
                state[2:] = state[2] + 1, state[3] + len(masked), state[4] + len(text)
            yield pa.RecordBatch.from_pylist(done, schema)
        if now:
            yield pa.RecordBatch.from_pylist([result()], schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place", "formatted")
    fields = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(run, fields)
