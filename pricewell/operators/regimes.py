"""Regime models: a three-state Gaussian HMM per ticker, and the probabilities drawn from it.

Spark partitions the work by ticker: a row holds one ticker's daily returns, at
most one per trading day, beside the parameters of one model version.  A task
fits or filters many such rows together, which costs far less than one after the
other.  The probability at a bar uses only that bar and earlier ones.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import pricewell
from pricewell.functions import hmm
from pricewell.operators.features import daily_returns

# The per-group functions travel to the Python workers by value, so the
# workers need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(pricewell)

#: A fit to fewer returns says nothing; such tickers get a row without estimates.
MIN_RETURNS = 30
TOO_FEW = f"fewer than {MIN_RETURNS} returns"

FIT_SCHEMA = (
    "model_version string, ticker string, feature_version string, train_start date, train_end date, "
    "returns bigint, first_return date, last_return date, log_likelihood double, iterations int, converged boolean, "
    "means array<double>, stds array<double>, transition array<array<double>>, start array<double>"
)
FIT_COLUMNS = [c.split(" ")[0] for c in FIT_SCHEMA.split(", ")]
#: Rows that a task handles at a time.
PIECE = 1024
PROBABILITY_SCHEMA = "model_version string, ticker string, day int, p_bull double, p_bear double, p_sideways double"


def spread_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into the session's shuffle partition count.

    The fits are CPU-heavy but their input is small, so adaptive execution
    would otherwise coalesce the shuffle into a few partitions and leave most
    cores idle.  An explicit count is kept, and the
    grouping that follows reuses this partitioning without another shuffle.
    Apply it before any other operator that hashes on the same keys (such as
    a per-ticker window): Spark drops a repartition that repeats its input's
    partitioning, and the earlier exchange may then be coalesced.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def deal_tickers(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deal rows out over so many tasks (the session's shuffle partition count unless given), each ticker's to one.

    Place it right before the Python function.  It goes by a hash of the ticker, as
    Spark drops a repartition by the ticker itself after a join on it, and would
    run the function in the few tasks that the small input of that join asks for.
    """
    return df.repartition(tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("ticker"))


def fit_tasks(spark: SparkSession, series: int) -> int:
    """As many tasks as give each a good group of series to fit together, in whole rounds over the cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(series / (0.8 * hmm.GROUP * cores)))


def sorted_returns(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Dates and finite returns of one ticker, in date order."""
    pdf = pdf[np.isfinite(pdf["ret"].to_numpy(float))].sort_values("date")
    return pdf["date"].to_numpy(), pdf["ret"].to_numpy(float)


def ticker_series(bars: DataFrame) -> DataFrame:
    """One row per ticker: its finite returns in date order as ``series``, and their dates as ``days`` since 1970."""
    finite = daily_returns(bars).where(F.abs("ret") < float("inf"))
    pairs = F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "ret"))).alias("pairs")
    return finite.groupBy("ticker").agg(pairs).select("ticker", F.col("pairs.day").alias("days"), F.col("pairs.ret").alias("series"))


def in_pieces(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows, so many at a time at most."""
    for frame in frames:
        for i in range(0, len(frame), rows):
            yield frame[i : i + rows]


def since_1970(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def _day(days: int) -> dt.date:
    return dt.date(1970, 1, 1) + dt.timedelta(int(days))


def _with_returns(models: DataFrame, bars: DataFrame, tasks: int | None = None) -> DataFrame:
    """Add the returns of its ticker to each model, and its training window as ``first_day`` and ``last_day`` since 1970."""
    # New column identities, as both sides may come from the same bars.
    models = models.select(*[F.col(c).alias(c) for c in models.columns])
    asked = bars.join(models.select("ticker").distinct(), "ticker", "left_semi")
    bounds = {"first_day": F.coalesce(F.unix_date("train_start"), F.lit(-(2**31))), "last_day": F.coalesce(F.unix_date("train_end"), F.lit(2**31 - 1))}
    return deal_tickers(models.withColumns(bounds).join(ticker_series(asked), "ticker", "left"), tasks)


def _models(piece: pd.DataFrame) -> list[dict]:
    """The parameters in each row, as the functions on series take them."""
    trans = [np.stack(rows) for rows in piece["transition"]]
    return [dict(zip(hmm.PARAMETERS, m)) for m in zip(piece["means"], piece["stds"], trans, piece["start"])]


def fit_versions(bars: DataFrame, missing: DataFrame) -> DataFrame:
    """One fit for each row of ``missing``: model_version, ticker, feature_version, train_start, train_end."""
    given = FIT_COLUMNS[:5]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in in_pieces(frames, PIECE):
            rows, spans = [], {}
            for row in piece.to_dict("records"):
                days, ret = (np.array([]) if row[c] is None else row[c] for c in ("days", "series"))
                start, end = np.searchsorted(days, row["first_day"], "left"), np.searchsorted(days, row["last_day"], "right")
                found = {"returns": max(int(end - start), 0)}
                if start < end:
                    found |= {"first_return": _day(days[start]), "last_return": _day(days[end - 1])}
                if end - start >= MIN_RETURNS:
                    # Versions whose windows hold the same returns share one fit.
                    spans[row["ticker"], start, end] = ret[start:end]
                rows.append(((row["ticker"], start, end), dict.fromkeys(FIT_COLUMNS) | {c: row[c] for c in given} | found))
            fits = dict(zip(spans, hmm.fit_all(list(spans.values()))))
            for span, row in rows:
                if span in fits:
                    m = fits[span]
                    row |= {name: m[name] for name in ("log_likelihood", "iterations", "converged")}
                    row |= {"means": m["means"].tolist(), "stds": m["stds"].tolist(), "transition": m["trans"].tolist(), "start": m["start"].tolist()}
            yield pd.DataFrame([row for _, row in rows], columns=FIT_COLUMNS, dtype=object)

    return _with_returns(missing.select(*given), bars, fit_tasks(bars.sparkSession, missing.count())).mapInPandas(run, FIT_SCHEMA)


def _filtered(bars: DataFrame, fits: DataFrame, result, schema: str) -> DataFrame:
    """``result(row, days, probabilities)`` of each fit: the days of its ticker's returns from train_start on, and the regime probabilities at each."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in in_pieces(frames, PIECE):
            rows = piece.to_dict("records")
            starts = [int(np.searchsorted(row["days"], row["first_day"], "left")) for row in rows]
            some = [i for i, row in enumerate(rows) if starts[i] < len(row["days"])]
            models = _models(piece.iloc[some])
            parts = [result(rows[some[i]], rows[some[i]]["days"][starts[some[i]] :], probs) for i, probs in hmm.filter_all([rows[i]["series"][starts[i] :] for i in some], models)]
            if parts:
                yield pd.DataFrame({c: np.concatenate([part[c] for part in parts]) for c in parts[0]})

    return _with_returns(fits.where("means is not null"), bars).where("days is not null").mapInPandas(run, schema)


def probabilities_at(wanted: DataFrame, bars: DataFrame, fits: DataFrame) -> DataFrame:
    """Regime probabilities for each distinct (model_version, ticker, date) of ``wanted`` that has a fit and a return."""

    def result(row: dict, days: np.ndarray, probs: np.ndarray) -> dict:
        hit = np.isin(days, row["asked"])
        names = {c: np.full(hit.sum(), row[c], object) for c in ("model_version", "ticker")}
        return names | {"day": days[hit]} | {f"p_{r}": probs[hit, i] for i, r in enumerate(hmm.REGIMES)}

    asked = wanted.dropna().groupBy("model_version", "ticker").agg(F.collect_set(F.unix_date("date")).alias("asked"))
    found = _filtered(bars, fits.join(asked, ["model_version", "ticker"]), result, PROBABILITY_SCHEMA)
    return found.select("model_version", "ticker", F.date_from_unix_date("day").alias("date"), *[f"p_{r}" for r in hmm.REGIMES])


def regime_counts(bars: DataFrame, fits: DataFrame) -> DataFrame:
    """Per model version and month, how many returns had each regime as the most probable one.

    Returns up to the end of training count under a null month.
    """

    def result(row: dict, days: np.ndarray, probs: np.ndarray) -> dict:
        later = days > row["last_day"]
        months = np.where(later, days.astype("datetime64[D]").astype("datetime64[M]").astype(int), 0)
        keys, place = np.unique(np.stack([later, months]), axis=1, return_inverse=True)
        counts = np.bincount(place.ravel() * 3 + probs.argmax(axis=1), minlength=3 * keys.shape[1]).reshape(-1, 3)
        found = {"model_version": np.full(len(counts), row["model_version"], object), "later": keys[0].astype(bool), "months": keys[1]}
        return found | {r: counts[:, i] for i, r in enumerate(hmm.REGIMES)}

    counts = _filtered(bars, fits, result, "model_version string, later boolean, months int, bull bigint, bear bigint, sideways bigint")
    month = F.when(F.col("later"), F.add_months(F.lit(dt.date(1970, 1, 1)), F.col("months"))).alias("month")
    return counts.groupBy("model_version", month).agg(*[F.sum(r).alias(r) for r in hmm.REGIMES])


def regime_drift(bars: DataFrame, fits: DataFrame) -> DataFrame:
    """Population stability index of each month's mix of regimes against the mix during training."""
    counts = regime_counts(bars, fits)
    total = sum(F.col(r) for r in hmm.REGIMES)
    trained = counts.where("month is null").select(
        "model_version", total.alias("reference_returns"), *[(F.col(r) / total).alias(f"_{r}") for r in hmm.REGIMES]
    )
    later = counts.where("month is not null").select(
        "model_version", "month", total.alias("current_returns"), *[(F.col(r) / total).alias(r) for r in hmm.REGIMES]
    )

    def term(regime: str) -> F.Column:
        before, now = (F.greatest(F.col(c), F.lit(0.0001)) for c in (f"_{regime}", regime))
        return (now - before) * F.log(now / before)

    return later.join(trained, "model_version").select(
        "model_version", "month", "reference_returns", "current_returns", *hmm.REGIMES, sum(term(r) for r in hmm.REGIMES).alias("psi")
    )


def probabilities_map(prefix: str = "") -> F.Column:
    """Map of regime name to the probability columns ``p_bull``, ``p_bear``, ``p_sideways``."""
    return F.create_map(*[x for r in hmm.REGIMES for x in (F.lit(r), F.col(f"{prefix}p_{r}"))])


def hmm_regime_fit(bars: DataFrame) -> DataFrame:
    """Fit each ticker on its whole history; one row with the parameters and the regime at its last bar.

    A ticker with too few returns has null estimates and says so in ``reason``.
    """
    none = [F.lit(None).cast(kind).alias(name) for name, kind in (("feature_version", "string"), ("train_start", "date"), ("train_end", "date"))]
    whole = bars.select("ticker").distinct().select(F.lit("whole history").alias("model_version"), "ticker", *none)
    # Fitted once, then read by both uses below.
    fits = fit_versions(bars, whole).checkpoint()
    latest = fits.select("model_version", "ticker", F.col("last_return").alias("date"))
    rows = fits.join(probabilities_at(latest, bars, fits).drop("model_version", "date"), "ticker", "left")
    places = list(enumerate(hmm.REGIMES))
    return rows.select(
        "ticker",
        F.col("returns").alias("n_returns"),
        "log_likelihood",
        "iterations",
        "converged",
        *[F.col("means")[i].alias(f"{r}_mean") for i, r in places],
        *[F.col("stds")[i].alias(f"{r}_volatility") for i, r in places],
        "transition",
        F.col("last_return").alias("as_of"),
        F.when(F.col("p_bull").isNotNull(), probabilities_map()).alias("regime_probabilities"),
        F.when(F.col("means").isNull(), F.lit(TOO_FEW)).alias("reason"),
    )


def risk_from(p_bull: F.Column, p_bear: F.Column) -> F.Column:
    """'high' when bear is at least even odds, 'low' when bull is, else 'moderate'."""
    return F.when(p_bear >= 0.5, F.lit("high")).when(p_bull >= 0.5, F.lit("low")).otherwise(F.lit("moderate"))
