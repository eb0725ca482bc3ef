"""Backtest, drift and approximate statistics against plain computations over small made-up rows."""

import datetime as dt
import math

import numpy as np

from pricewell.operators.features import FEATURES, backtest_ma_crossover, feature_drift_psi, return_quantiles
from pricewell.operators.logstats import latency_percentiles
from pricewell.operators.requests import approx_distinct_tickers_per_day
from tests.builders import bar, bars_df, d, request, requests_df


def prices(n, seed):
    return [float(x) for x in np.round(100 * np.cumprod(1 + np.random.default_rng(seed).normal(0, 0.03, n)), 4)]


def series(ticker, close):
    return [bar(ticker, str(d("2025-01-01") + dt.timedelta(days=i)), c, c, c, c, 1) for i, c in enumerate(close)]


def within_rank_error(value, values, q, error=0.01):
    values = sorted(values)
    low, high = (min(max(rank, 1), len(values)) for rank in (math.floor((q - error) * len(values)), math.ceil((q + error) * len(values))))
    return values[low - 1] <= value <= values[high - 1]


def plain_backtest(close, short, long):
    equity, peak, drawdown, gains = 1.0, 1.0, 0.0, []
    for t in range(1, len(close)):
        known = close[:t]
        if len(known) >= long and np.mean(known[-short:]) > np.mean(known[-long:]):
            gains.append(close[t] / close[t - 1] - 1)
            equity *= 1 + gains[-1]
        peak = max(peak, equity)
        drawdown = max(drawdown, 1 - equity / peak)
    return len(close), len(gains), equity - 1, np.mean([g > 0 for g in gains]) if gains else None, drawdown


def test_crossover_backtest(spark):
    made = {"AAA": prices(60, 1), "BBB": prices(45, 2), "TWO": [5.0, 6.0], "ONE": [5.0]}
    rows = backtest_ma_crossover(bars_df(spark, [r for t, c in made.items() for r in series(t, c)]), short=3, long=7).collect()
    assert {r.ticker for r in rows} == {"AAA", "BBB", "TWO"}
    for r in rows:
        want = plain_backtest(made[r.ticker], 3, 7)
        assert (r.bars, r.invested_bars) == want[:2]
        assert np.allclose([r.total_return, r.max_drawdown], [want[2], want[4]])
        assert r.hit_rate == want[3] or math.isclose(r.hit_rate, want[3])


def test_feature_drift(spark):
    rng = np.random.default_rng(4)
    before, after = np.round(rng.normal(0, 1, 137), 1), np.round(rng.normal(0.7, 1, 60), 1)  # rounded, so that values tie
    rows = [("T", d("2025-03-01"), float(v), None, float(v)) for v in before] + [("T", d("2026-03-01"), float(v), 1.0, None) for v in after]
    rows.append(("T", d("2024-03-01"), 99.0, 99.0, 99.0))
    got = {r.feature: r for r in feature_drift_psi(spark.createDataFrame(rows, "ticker string, date date, " + ", ".join(f"{f} double" for f in FEATURES))).collect()}
    cuts = [sorted(before)[math.ceil(k * len(before) / 10) - 1] for k in range(1, 10)]
    r, s = (np.maximum(np.bincount(np.searchsorted(cuts, x, "left"), minlength=10) / len(x), 1e-4) for x in (before, after))
    first, second, third = (got[f] for f in FEATURES)
    assert (first.reference_rows, first.current_rows) == (137, 60)
    assert math.isclose(first.psi, float(((s - r) * np.log(s / r)).sum()))
    assert (second.reference_rows, second.current_rows, second.psi) == (0, 60, None)
    assert (third.reference_rows, third.current_rows, third.psi) == (137, 0, None)


def test_return_quantiles(spark):
    close = prices(900, 3)
    row, = return_quantiles(bars_df(spark, series("AAA", close))).collect()
    returns = [b / a - 1 for a, b in zip(close, close[1:])]
    assert row.returns == len(returns)
    assert all(within_rank_error(value, returns, q) for value, q in ((row.q01, 0.01), (row.q05, 0.05), (row.q50, 0.5)))


def test_latency_percentiles(spark):
    latencies = [int(x) for x in np.random.default_rng(5).exponential(80, 3000)]
    rows = [("api", "/predict", x) for x in latencies] + [("api", "/health", 7), ("api", "/health", None), ("ingestion", "/ingest", None)]
    got = {r.path: r for r in latency_percentiles(spark.createDataFrame(rows, "service string, path string, latency_ms bigint")).collect()}
    assert set(got) == {"/predict", "/health"}
    assert (got["/health"].requests, got["/health"].p50, got["/health"].p99) == (1, 7.0, 7.0)
    row = got["/predict"]
    assert row.requests == 3000
    assert all(within_rank_error(value, latencies, q) for value, q in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)))


def test_distinct_tickers_per_day(spark):
    asked = [(f" t{i % 700} ", "2026-02-01T23:59:59") for i in range(1500)] + [("T1", "2026-02-02T00:00:00"), ("  ", "2026-02-02T01:00:00"), (None, "2026-02-02T01:00:00")]
    requests = requests_df(spark, [request(i, "/recommendation", ticker, received=at) for i, (ticker, at) in enumerate(asked)])
    got = {r.day: (r.requests, r.tickers) for r in approx_distinct_tickers_per_day(requests).collect()}
    assert got[d("2026-02-02")] == (3, 1)
    assert got[d("2026-02-01")][0] == 1500 and abs(got[d("2026-02-01")][1] - 700) <= 35
