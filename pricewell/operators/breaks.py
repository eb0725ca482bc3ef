"""Regime breaks: the division of a ticker's returns into segments of steady mean and spread.

A segment costs its length times the logarithm of its variance, and each further
segment costs a penalty.  The cheapest of all divisions is found by dynamic
programming from the end: the best division of the returns from a place on is the
best first segment there and the best division of the rest.  Since a variance
below the floor counts as the floor, no start can safely be ruled out early, so
all are compared, in one numpy step per place.

Spark deals the tickers over tasks.  A ticker has at most one return per day.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricewell.operators.features import daily_returns
from pricewell.operators.regimes import sorted_returns, spread_groups

MIN_RETURNS = 20
FLOOR = 1e-8
PENALTY = 3.0
SEGMENTS = "ticker string, segment int, first_date date, last_date date, returns bigint, mean double, volatility double"


def best_division(ret: np.ndarray, min_size: int = MIN_RETURNS) -> list[int]:
    """Ends of the cheapest segments; of equally cheap divisions, one with fewer segments, then with earlier breaks."""
    n = len(ret)
    centred = ret - ret.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    cost, count, first = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = -PENALTY * np.log(n)
    for start in range(n - min_size, -1, -1):
        ends = np.arange(start + min_size, n + 1)
        size = ends - start
        variance = (squares[ends] - squares[start]) / size - ((sums[ends] - sums[start]) / size) ** 2
        total = size * np.log(np.maximum(variance, FLOOR)) + PENALTY * np.log(n) + cost[ends]
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        best = equal[np.argmin(count[ends[equal]])]  # the first of them has the earliest break
        cost[start], count[start], first[start] = total[best], count[ends[best]] + 1, ends[best]
    found, at = [], 0
    while at < n:
        at = int(first[at])
        found.append(at)
    return found


def regime_breaks(bars: DataFrame) -> DataFrame:
    """One row per ticker and segment; tickers with too few returns have none."""

    def run(returns: pd.DataFrame) -> pd.DataFrame:
        dates, ret = sorted_returns(returns)
        ends = best_division(ret) if len(ret) >= MIN_RETURNS else []
        rows = []
        for number, (start, end) in enumerate(zip([0, *ends], ends, strict=False), 1):
            part = ret[start:end]
            rows.append((returns["ticker"].iloc[0], number, dates[start], dates[end - 1], end - start, part.mean(), np.sqrt(max(part.var(), FLOOR))))
        return pd.DataFrame(rows, columns=[c.split(" ")[0] for c in SEGMENTS.split(", ")])

    return daily_returns(spread_groups(bars, "ticker")).select("ticker", "date", "ret").groupBy("ticker").applyInPandas(run, SEGMENTS)
