"""JSON helpers built on ``from_json``.

``from_json`` alone accepts trailing text after a valid object (it stops at
the end of the first value).  Wrapping the text in brackets and parsing it as
an array with an empty object as end marker exposes any extra value or stray text:
a text counts as one complete JSON object only when the wrapped parse yields
exactly it and the marker, and the text starts with '{'.

A text could close the array itself and imitate the marker.  Both the array with
the marker and the one without it then end at the same place, so they have the
same length, which gives such a text away.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrapped_parse(text: Column, element_type: str = "string") -> Column:
    """``text`` parsed as the first element of a JSON array of ``element_type`` (null when malformed).

    Select it into its own column and test it with :func:`is_one_object`:
    Spark evaluates a column once, while an expression repeated in several
    output columns outside code generation may be parsed again for each.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{element_type}>", options)


def is_one_object(text: Column, wrapped: Column) -> Column:
    """True when ``wrapped`` (see :func:`wrapped_parse`) holds exactly one value before the marker and ``text`` is an object."""
    starts = text.rlike("^[ \\t\\r\\n]*\\{")
    # Only a text with a closing bracket can end the array; few have one.
    alone = F.when(F.contains(text, F.lit("]")), F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1).otherwise(True)
    return F.coalesce(wrapped.isNotNull() & (F.size(wrapped) == 2) & starts & alone, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON object; false for null."""
    return is_one_object(text, wrapped_parse(text))


def from_first_brace(line: Column) -> Column:
    """The text from the first '{' to the end, or null when there is none."""
    pos = F.instr(line, "{")
    return F.when(pos > 0, line.substr(pos, F.length(line)))
