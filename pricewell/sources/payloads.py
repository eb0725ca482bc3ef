"""Stored JSON daily-history payloads decoded into bars.

Body shape: ``{"meta": {...}, "series": {"YYYY-MM-DD": {"open": "..", "high":
"..", "low": "..", "close": "..", "volume": ".."}}}`` with values as strings.
Prices are read from their decimal text (no detour through double) and
rounded half away from zero to four places; volume is rounded to an integer.
Text that is not a number, NaN, or out of range becomes null.

A payload yields one row per series entry.  A payload with a null body, a
body that is not one complete JSON object, or no non-empty ``series`` object
yields a single row with ``parsed = false`` so that it never vanishes.  A
payload is bounded by the length of one ticker's history, so exploding it in
one task is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.json import is_one_object, wrapped_parse
from pricewell.functions.tickers import normalize_ticker
from pricewell.schema import PRICES

ENTRY_TYPE = "struct<open:string, high:string, low:string, close:string, volume:string>"


def _decoded(payloads: DataFrame) -> DataFrame:
    """payload_id, symbol, fetched_at, the parsed series map and the reason for having no entries.

    The body is parsed once (as a one-element array of a text-valued map,
    which also proves it is one complete object) and the series text once
    more; each parse sits in its own projection so it is evaluated once.
    Entries stay text here, so that one odd entry cannot spoil the others.
    """
    base = ["payload_id", "symbol", "fetched_at", "body"]
    top = payloads.select(*base, wrapped_parse(F.col("body"), "map<string,string>").alias("_w"))
    complete = is_one_object(F.col("body"), F.col("_w"))
    staged = top.select(*base, complete.alias("_complete"), F.when(complete, F.col("_w")[0]["series"]).alias("_series_text"))
    parsed = staged.select(*base, "_complete", F.from_json("_series_text", "map<string,string>").alias("series"))
    reason = (
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(~F.col("_complete"), F.lit("malformed"))
        .when(F.coalesce(F.size("series"), F.lit(0)) < 1, F.lit("no_series"))
    )
    return parsed.select("payload_id", "symbol", "fetched_at", "series", reason.alias("reason"))


def _last_of_each(series: F.Column) -> F.Column:
    """The entries of a parsed map, which may hold a key twice; the last one counts, as for other JSON readers."""
    keys, entries = F.map_keys(series), F.map_entries(series)
    is_last = lambda entry, at: F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - at
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(F.filter(entries, is_last))


def _price(text: str) -> F.Column:
    return F.col(f"e.{text}").try_cast("decimal(12,4)")


def parse_daily_payload(payloads: DataFrame) -> DataFrame:
    """One row per series entry (``parsed`` true), or one ``parsed`` false row per empty payload."""
    decoded = _decoded(payloads)
    exploded = decoded.select(
        "payload_id",
        "fetched_at",
        normalize_ticker("symbol").alias("ticker"),
        F.explode_outer(F.when(F.col("reason").isNull(), _last_of_each(F.col("series")))).alias("_day"),
    )
    entry = F.from_json("_day.value", ENTRY_TYPE).alias("e")
    entries = exploded.select("payload_id", "fetched_at", "ticker", F.col("_day.key").alias("day_key"), entry)
    return entries.select(
        "payload_id",
        "ticker",
        "day_key",
        F.try_to_date(F.col("day_key"), "yyyy-MM-dd").alias("date"),
        *[_price(c).alias(c) for c in PRICES],
        F.col("e.volume").try_cast("decimal(38,0)").try_cast("bigint").alias("volume"),
        F.col("day_key").isNotNull().alias("parsed"),
        "fetched_at",
    )


def payload_parse_failures(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no entries, with the reason: null_body, malformed or no_series."""
    return _decoded(payloads).where(F.col("reason").isNotNull()).select("payload_id", "symbol", "reason")
