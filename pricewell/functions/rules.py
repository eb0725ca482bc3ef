"""Validation rules of the price table, as arrays of broken-rule names.

The table's constraints are seven NOT NULLs and one CHECK (all values above
zero, high not below low), with types that bound the values.  Spark's Parquet
tables do not enforce them, so each rule becomes a named predicate and a row
carries the names of the rules it breaks.  Splitting on the size of that
array avoids the three-valued-logic trap of ``where(p)`` / ``where(~p)``.

Rule names and their order (the order is part of the output):
  not-null:  ticker_null, date_null, open_null, high_null, low_null, close_null, volume_null
  check:     for open, high, low, close, volume: {col}_out_of_range then {col}_not_positive;
             then high_below_low
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewell.functions.tickers import is_blank
from pricewell.functions.values import coerce_price, coerce_volume, is_missing, out_of_range
from pricewell.schema import PRICES, VALUES

NOT_NULL_RULES = ["ticker_null", "date_null"] + [f"{c}_null" for c in VALUES]
OHLCV_RULES = [r for c in VALUES for r in (f"{c}_out_of_range", f"{c}_not_positive")] + ["high_below_low"]


def named_flags(flags: list[tuple[str, Column]]) -> Column:
    """Array of the names whose flag is true, in order.

    Built as a concatenation of conditional one-element arrays rather than
    with a lambda (``filter``/``array_compact``), which would take the whole
    projection out of whole-stage code generation.
    """
    empty = F.array().cast("array<string>")
    return F.concat(*[F.when(flag, F.array(F.lit(name))).otherwise(empty) for name, flag in flags])


def not_null_violations(ticker: str = "ticker", bar_time: str = "bar_time") -> Column:
    """Names of broken not-null rules of a landed row (NaN counts as missing)."""
    flags = [("ticker_null", is_blank(ticker)), ("date_null", F.col(bar_time).isNull())]
    flags += [(f"{c}_null", is_missing(c)) for c in VALUES]
    return named_flags(flags)


def coerced_values() -> dict[str, Column]:
    """Coerced stored-type expressions of the five landed values."""
    out = {c: coerce_price(c) for c in PRICES}
    out["volume"] = coerce_volume("volume")
    return out


def ohlcv_violations(coerced: dict[str, Column] | None = None) -> Column:
    """Names of broken check rules, judged on coerced values; missing values break none."""
    coerced = coerced or coerced_values()
    flags = []
    for c in VALUES:
        flags.append((f"{c}_out_of_range", out_of_range(c, coerced[c])))
        flags.append((f"{c}_not_positive", coerced[c] <= 0))
    flags.append(("high_below_low", coerced["high"] < coerced["low"]))
    return named_flags(flags)


def all_violations(ticker: str = "ticker", bar_time: str = "bar_time") -> Column:
    """Not-null rules first, then check rules, each in its own order."""
    return F.concat(not_null_violations(ticker, bar_time), ohlcv_violations())
