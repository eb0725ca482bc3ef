"""pricewell: daily price-bar processing on Apache Spark.

Loads open/high/low/close/volume (OHLCV) bars for many tickers at once,
normalises and validates them, stores them idempotently, forward-fills each
ticker into a gap-free daily calendar, answers batches of recommendation
requests with a versioned placeholder regime score, and analyses the
services' request and log records.  Every job is a composition of
DataFrame operations; see README.md for the module map.
"""

__all__ = ["schema"]
