"""Walk-forward validation of the regime model.

Folds are calendar quarters.  For fold q and each ticker, the model is refit
on every return from the version's train_start to the quarter (an expanding
window) and scores each bar
of the quarter one step ahead: the prediction for bar t is the filtered state
distribution after bar t-1 pushed through the transition matrix, so bar t
never informs its own prediction.  Per (fold, ticker) the job reports:

* brier: mean squared error of the predicted probability of a positive
  return (the mixture's P(r > 0)) against the outcome (calibration);
* hit_rate: share of bars held long (bull most probable) with a positive return;
* max_drawdown: of the equity of that long-or-flat strategy within the fold;
* regime_accuracy: share of bars whose most probable regime matches the
  realised one: 'bull' when the return exceeds half the training standard
  deviation, 'bear' when below minus that, else 'sideways'.

``after_training`` marks the folds that begin after the version's train_end: it
was released without having seen them.  A fold with too few earlier returns has
null metrics and says so in ``reason``.  Versions with the same train_start share
their fits.

Spark deals the tickers over tasks, each with its whole history (at most one
return per trading day).  A task takes many tickers through the folds in order,
each fit continuing from the previous fold's parameters (a warm start), so a
fold still sees only returns before it.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions import hmm
from pricewell.operators.regimes import MIN_RETURNS, TOO_FEW, deal_tickers, fit_tasks, in_pieces, since_1970, ticker_series

SCHEMA = (
    "train_start date, ticker string, fold_start date, train_returns bigint, test_bars bigint, invested_bars bigint, "
    "brier double, hit_rate double, max_drawdown double, regime_accuracy double, total_return double, reason string"
)
#: The days of a fold, counted from 1970, with their forecasts.
DAY_SCHEMA = "train_start date, ticker string, fold_start date, day array<int>, confidence array<double>, correct array<int>"
#: Tickers that a task handles at a time.
PIECE = 512


def _p_up(means: np.ndarray, stds: np.ndarray) -> np.ndarray:
    return np.array([0.5 * (1 + math.erf(m / (s * math.sqrt(2)))) for m, s in zip(means, stds)])


def _folds(days: list[np.ndarray], ret: list[np.ndarray]) -> Iterator[tuple[int, dt.date, slice, dict | None, np.ndarray | None]]:
    """Each quarter in which a series has returns, quarter by quarter.

    Gives the place of the series, the quarter's first day, its part of the
    series, the model fitted before it, and the regime probabilities forecast for
    each of its bars the bar before (both None for too few returns).
    """
    quarters = [d.astype("datetime64[D]").astype("datetime64[M]").astype(int) // 3 for d in days]
    models: list[dict | None] = [None] * len(ret)
    for fold in np.unique(np.concatenate(quarters)) if quarters else []:
        first = dt.date(1970 + int(fold) // 4, int(fold) % 4 * 3 + 1, 1)
        tests = {i: slice(*(int(np.searchsorted(q, fold, side)) for side in ("left", "right"))) for i, q in enumerate(quarters)}
        tests = {i: test for i, test in tests.items() if test.start < test.stop}
        ready = [i for i, test in tests.items() if test.start >= MIN_RETURNS]
        for i, model in zip(ready, hmm.fit_all([ret[i][: tests[i].start] for i in ready], [models[i] for i in ready])):
            models[i] = model
        for place, filtered in hmm.filter_all([ret[i][: tests[i].stop] for i in ready], [models[i] for i in ready]):
            i = ready[place]
            yield i, first, tests[i], models[i], filtered[tests[i].start - 1 : -1] @ models[i]["trans"]
        yield from ((i, first, test, None, None) for i, test in tests.items() if test.start < MIN_RETURNS)


def _realised(ret: np.ndarray, test: slice) -> np.ndarray:
    """The regime that was realised at each bar of ``test``."""
    band = 0.5 * ret[: test.start].std()
    return np.where(ret[test] > band, 0, np.where(ret[test] < -band, 1, 2))


def _score(test: np.ndarray, ahead: np.ndarray, realised: np.ndarray, m: dict) -> dict:
    p_up = ahead @ _p_up(m["means"], m["stds"])
    top = ahead.argmax(axis=1)
    pos = (top == 0).astype(float)
    equity = np.cumprod(1 + pos * test)
    peak = np.maximum.accumulate(np.concatenate([[1.0], equity]))[1:]
    invested = int(pos.sum())
    return {
        "invested_bars": invested,
        "brier": float(np.mean((p_up - (test > 0)) ** 2)),
        "hit_rate": float(((test > 0) & (pos == 1)).sum() / invested) if invested else None,
        "max_drawdown": float(max(0.0, (1 - equity / peak).max())),
        "regime_accuracy": float((top == realised).mean()),
        "total_return": float(equity[-1] - 1),
    }


def _metrics(days: np.ndarray, ret: np.ndarray, test: slice, model: dict | None, ahead: np.ndarray | None) -> dict:
    """Metrics of a fold."""
    scored = _score(ret[test], ahead, _realised(ret, test), model) if model else {"reason": TOO_FEW}
    return {"train_returns": test.start, "test_bars": test.stop - test.start} | scored


def _forecasts(days: np.ndarray, ret: np.ndarray, test: slice, model: dict | None, ahead: np.ndarray | None) -> dict | None:
    """Each forecast bar of a fold with the probability of its likeliest regime, and whether that one was realised."""
    if model is None:
        return None
    return {"day": days[test], "confidence": ahead.max(axis=1), "correct": (ahead.argmax(axis=1) == _realised(ret, test)).astype("int32")}


def _per_fold(bars: DataFrame, versions: DataFrame, result, schema: str) -> DataFrame:
    """``result`` of each ticker and fold, from each train_start on, for every version with that start."""
    # At most one start per registered version, so the list stays short.
    starts = [row.train_start for row in versions.select("train_start").distinct().collect()]
    columns = [c.split(" ")[0] for c in schema.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in in_pieces(frames, PIECE):
            names, days, ret = [], [], []
            for ticker, at, values in zip(piece["ticker"], piece["days"], piece["series"]):
                for start in starts:
                    first = 0 if start is None else int(np.searchsorted(at, since_1970(start), "left"))
                    names.append({"train_start": start, "ticker": ticker})
                    days.append(at[first:])
                    ret.append(values[first:])
            rows = []
            for i, fold, *forecast in _folds(days, ret):
                found = result(days[i], ret[i], *forecast)
                if found is not None:
                    rows.append(dict.fromkeys(columns) | names[i] | {"fold_start": fold} | found)
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    series = bars.select("ticker").distinct().count() * len(starts)
    found = deal_tickers(ticker_series(bars), fit_tasks(bars.sparkSession, series)).mapInPandas(run, schema)
    named = versions.select("model_version", F.col("train_start").alias("_start"), "train_end")
    return found.join(named, F.col("train_start").eqNullSafe(F.col("_start")))


def walk_forward(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Per (model_version, ticker, fold quarter) out-of-sample metrics of the regime model.

    ``versions`` has model_version, train_start and train_end, one row per registered version.
    """
    after = F.coalesce(F.col("fold_start") > F.col("train_end"), F.lit(False)).alias("after_training")
    columns = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    return _per_fold(bars, versions, _metrics, SCHEMA).select("model_version", *columns[1:3], after, *columns[3:])


def forecast_days(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """The single forecasts behind ``walk_forward``: confidence is the largest probability, correct is 1 if that regime came true."""
    found = _per_fold(bars, versions, _forecasts, DAY_SCHEMA)
    days = found.select("model_version", "ticker", "fold_start", F.inline(F.arrays_zip("day", "confidence", "correct")))
    return days.select("model_version", "ticker", "fold_start", F.date_from_unix_date("day").alias("date"), "confidence", "correct")
