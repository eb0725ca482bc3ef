"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""

from pricewell.functions.tickers import is_blank, normalize_ticker, strip_unicode_space
from pricewell.functions.values import bar_date, coerce_price, coerce_volume, is_missing, out_of_range, utc_date
from pricewell.functions.rules import (
    NOT_NULL_RULES,
    OHLCV_RULES,
    not_null_violations,
    ohlcv_violations,
    all_violations,
)

__all__ = [
    "is_blank",
    "normalize_ticker",
    "strip_unicode_space",
    "bar_date",
    "coerce_price",
    "coerce_volume",
    "is_missing",
    "out_of_range",
    "utc_date",
    "NOT_NULL_RULES",
    "OHLCV_RULES",
    "not_null_violations",
    "ohlcv_violations",
    "all_violations",
]
