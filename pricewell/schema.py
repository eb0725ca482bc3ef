"""Schemas and fixed values shared by every module."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import types as T

KEY = ["ticker", "date"]
VALUES = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]

PRICE_TYPE = T.DecimalType(12, 4)

# The stored price table (raw and clean share it): key (ticker, date).
PRICE_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("open", PRICE_TYPE, False),
        T.StructField("high", PRICE_TYPE, False),
        T.StructField("low", PRICE_TYPE, False),
        T.StructField("close", PRICE_TYPE, False),
        T.StructField("volume", T.LongType(), False),
    ]
)

# Provider frames as landed: one row per fetched bar, unvalidated.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("model_version", T.StringType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

RELEASE_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("released_at", T.TimestampType()),
        T.StructField("feature_version", T.StringType()),
        T.StructField("train_start", T.DateType()),
        T.StructField("train_end", T.DateType()),
        T.StructField("note", T.StringType()),
    ]
)

# One audit record per request, the superset of the three services' shapes.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("rows_ingested", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("service", T.StringType()),
    ]
)

# Per-download ingest outcome.
BATCH_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_ingested", T.LongType()),
        T.StructField("rows_inserted", T.LongType()),
    ]
)

REPLY_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("replied_at", T.TimestampType()), T.StructField("unreachable", T.StringType())]
)

TABLE_SCHEMAS = {
    "api_replies": REPLY_SCHEMA,
    "landed_bars": LANDED_SCHEMA,
    "stored_bars": PRICE_SCHEMA,
    "price_payloads": PAYLOAD_SCHEMA,
    "api_requests": REQUEST_SCHEMA,
    "service_logs": LOG_SCHEMA,
    "model_releases": RELEASE_SCHEMA,
}

# The three bars the price table is seeded with: (ticker, date, open, high, low, close, volume).
SEED_BARS = [
    ("AAPL", _dt.date(2025, 1, 2), Decimal("190.00"), Decimal("193.50"), Decimal("189.50"), Decimal("192.30"), 55000000),
    ("AAPL", _dt.date(2025, 1, 3), Decimal("192.30"), Decimal("194.10"), Decimal("191.20"), Decimal("193.60"), 42000000),
    ("MSFT", _dt.date(2025, 1, 2), Decimal("375.00"), Decimal("379.40"), Decimal("373.10"), Decimal("378.90"), 21000000),
]

# The placeholder regime model: its name, default version and constant answer.
MODEL_NAME = "baseline-regime-classifier"
DEFAULT_MODEL_VERSION = "v0.1.0"
PLACEHOLDER_REGIME_PROBABILITIES = {"bull": 0.61, "bear": 0.19, "sideways": 0.20}
PLACEHOLDER_CONFIDENCE = 0.61
PLACEHOLDER_RISK_SIGNAL = "moderate"
PLACEHOLDER_TOP_FEATURES = ["return_5d", "volatility_20d", "momentum_14d"]

# Error texts of the services' replies.
TICKER_REQUIRED = "ticker is required"
TICKER_NOT_FOUND = "ticker not found in seeded dataset"
NO_DATA_FOUND = "No data found for ticker"
