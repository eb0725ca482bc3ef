"""Small hand-built inputs for the golden cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pricewell.schema import LANDED_SCHEMA, PRICE_SCHEMA, REQUEST_SCHEMA

UTC = dt.timezone.utc


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def bar(ticker, day, o, h, lo, c, v):
    return (ticker, d(day), Decimal(str(o)), Decimal(str(h)), Decimal(str(lo)), Decimal(str(c)), int(v))


def bars_df(spark, rows):
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def landed_row(batch_id, row_no, ticker, day, o, h, lo, c, v, fetched="2025-01-31T12:00:00"):
    bar_time = dt.datetime.fromisoformat(day) if day else None
    fetched_at = dt.datetime.fromisoformat(fetched).replace(tzinfo=UTC)
    vals = [None if x is None else float(x) for x in (o, h, lo, c, v)]
    return (batch_id, row_no, ticker, bar_time, *vals, fetched_at)


def landed_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def request(seq, path, ticker, request_id=None, model_version=None, received="2025-01-31T12:00:00"):
    at = dt.datetime.fromisoformat(received).replace(tzinfo=UTC)
    service = {"/recommendation": "api", "/predict": "model", "/ingest": "ingestion"}.get(path, "api")
    method = "POST" if path in ("/predict", "/ingest") else "GET"
    return (seq, request_id, at, service, method, path, ticker, model_version)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


SEED = [
    bar("AAPL", "2025-01-02", "190.00", "193.50", "189.50", "192.30", 55000000),
    bar("AAPL", "2025-01-03", "192.30", "194.10", "191.20", "193.60", 42000000),
    bar("MSFT", "2025-01-02", "375.00", "379.40", "373.10", "378.90", 21000000),
]

GAPS = SEED + [
    bar("AAPL", "2025-01-06", "194.00", "196.00", "193.00", "195.00", 40000000),
    bar("LEAP", "2024-02-28", "10.00", "11.00", "9.00", "10.50", 100),
    bar("LEAP", "2024-03-01", "12.00", "13.00", "11.00", "12.50", 200),
]
