"""The regime model: exact filtering, recovery of known regimes, and the Spark jobs around it."""

import collections
import datetime as dt
import itertools
import os
import time
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from pricewell import jobs
from pricewell.functions import hmm
from pricewell.operators.regimes import fit_versions, probabilities_at, regime_drift
from pricewell.operators.requests import shadow_intervals
from pricewell.operators.walkforward import walk_forward
from pricewell.plans.model_scores import compare_shadow, registered_versions, store_fits
from pricewell.schema import RELEASE_SCHEMA
from pricewell.sources.store import TableStore
from pricewell.sources.tables import read_table
from tests.builders import bar, bars_df, d, request, requests_df
from tests.conftest import data_dir


def brute_force_filter(x, means, stds, trans, start):
    """P(state_t | x_1..x_t) by summing over every state path (tiny inputs only)."""
    k, n = len(means), len(x)

    def dens(s, v):
        return np.exp(-0.5 * ((v - means[s]) / stds[s]) ** 2) / (np.sqrt(2 * np.pi) * stds[s])

    out = np.zeros((n, k))
    for t in range(n):
        for path in itertools.product(range(k), repeat=t + 1):
            p = start[path[0]] * dens(path[0], x[0])
            for i in range(1, t + 1):
                p *= trans[path[i - 1], path[i]] * dens(path[i], x[i])
            out[t, path[-1]] += p
        out[t] /= out[t].sum()
    return out


def test_forward_filter_matches_brute_force():
    rng = np.random.default_rng(7)
    x = rng.normal(0, 0.02, 5)
    means, stds = np.array([0.01, -0.01, 0.0]), np.array([0.01, 0.02, 0.005])
    trans = np.array([[0.8, 0.1, 0.1], [0.2, 0.7, 0.1], [0.1, 0.1, 0.8]])
    start = np.array([0.5, 0.3, 0.2])
    got, _ = hmm.forward_filter(x, means, stds, trans, start)
    assert np.allclose(got, brute_force_filter(x, means, stds, trans, start), atol=1e-12)


def test_fit_recovers_switching_regimes():
    # Made-up return series for the test: three sticky regimes with distinct means.
    rng = np.random.default_rng(3)
    true_means, true_stds = [0.02, -0.02, 0.0], [0.004, 0.004, 0.002]
    states = []
    while len(states) < 900:
        states += [len(states) % 3 if not states else (states[-1] + 1) % 3] * int(rng.integers(20, 60))
    states = np.array(states[:900])
    x = rng.normal(np.take(true_means, states), np.take(true_stds, states))
    train, test = x[:600], x[600:]
    m = hmm.fit(train)
    assert m["means"][0] > m["means"][2] > m["means"][1]
    assert np.allclose(m["means"], true_means, atol=0.003)
    probs, _ = hmm.forward_filter(x, m["means"], m["stds"], m["trans"], m["start"])
    held_out = probs[600:].argmax(axis=1)
    assert (held_out == states[600:]).mean() > 0.9


def test_regime_jobs(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    fit = jobs.hmm_regime_fit(spark, folder).collect()
    assert any(r["reason"] is None for r in fit), "at least one ticker has enough history"
    for r in fit:
        if r["reason"] is not None:
            assert r["n_returns"] < 30 and r["regime_probabilities"] is None and r["log_likelihood"] is None
            continue
        assert abs(sum(r["regime_probabilities"].values()) - 1) < 1e-9
        assert r["bull_mean"] >= r["sideways_mean"] >= r["bear_mean"]
        assert all(abs(sum(row) - 1) < 1e-6 for row in r["transition"])
    scores = jobs.regime_scores_from_model(spark, folder).collect()
    answers = {r["seq"]: r for r in jobs.recommend_tickers(spark, folder).collect()}
    assert set(r["seq"] for r in scores) == set(answers)
    for r in scores:
        assert r["status_code"] == answers[r["seq"]]["status_code"]
        if r["regime_probabilities"] is not None:
            assert r["status_code"] == 200
            assert abs(sum(r["regime_probabilities"].values()) - 1) < 1e-9
            assert r["confidence"] == max(r["regime_probabilities"].values())


def price_series(ticker, n, seed, start=dt.date(2025, 1, 1)):
    """Made-up bars on ``n`` consecutive days."""
    close = 100 * np.cumprod(1 + np.random.default_rng(seed).normal(0, 0.02, n))
    return [bar(ticker, str(start + dt.timedelta(days=i)), c, c, c, c, 1) for i, c in enumerate(np.round(close, 4))]


def releases_df(spark, *events):
    """Registry events given as (version, action, time, train_start, train_end)."""
    rows = [
        (i, "m", version, action, dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc), "f", start and d(start), end and d(end), None)
        for i, (version, action, at, start, end) in enumerate(events)
    ]
    return spark.createDataFrame(rows, RELEASE_SCHEMA)


def test_stored_fits_are_never_changed(spark, workdir):
    store = TableStore(spark, workdir)
    first = releases_df(spark, ("v1", "register", "2025-06-01", None, "2025-02-20"))
    bars = price_series("AAA", 90, 1) + price_series("ONE", 1, 2)
    before = {(r.model_version, r.ticker): r for r in store_fits(store, bars_df(spark, bars), first).collect()}
    assert set(before) == {("v1", "AAA"), ("v1", "ONE")}
    assert before["v1", "AAA"].returns == 50 and before["v1", "AAA"].last_return == d("2025-02-20")
    assert before["v1", "ONE"].returns == 0 and before["v1", "ONE"].log_likelihood is None

    # Other prices under the same ticker, one more ticker, and one more version.
    both = releases_df(
        spark, ("v1", "register", "2025-06-01", None, "2025-03-20"), ("v2", "register", "2025-07-01", "2025-02-01", None)
    )
    changed = bars_df(spark, price_series("AAA", 90, 3) + price_series("BBB", 90, 4) + price_series("ONE", 1, 2))
    after = {(r.model_version, r.ticker): r for r in store_fits(store, changed, both).collect()}
    assert set(after) == {(v, t) for v in ("v1", "v2") for t in ("AAA", "BBB", "ONE")}
    assert all(after[key] == row for key, row in before.items())
    assert after["v2", "AAA"].first_return == d("2025-02-01")
    files = sorted(Path(workdir).rglob("*.parquet"))
    store_fits(store, changed, both)
    assert sorted(Path(workdir).rglob("*.parquet")) == files, "a rerun has nothing to fit"


def test_drift_equals_a_plain_count(spark, workdir):
    series = {"AAA": price_series("AAA", 120, 5), "BBB": price_series("BBB", 100, 6)}
    bars = bars_df(spark, series["AAA"] + series["BBB"] + price_series("ONE", 1, 2))
    fits = store_fits(TableStore(spark, workdir), bars, releases_df(spark, ("v1", "register", "2025-06-01", "2025-01-05", "2025-03-10")))
    counts = collections.defaultdict(lambda: np.zeros(3, int))
    for fit in fits.where("means is not null").collect():
        days = [row[1] for row in series[fit.ticker]][1:]
        close = np.array([float(row[5]) for row in series[fit.ticker]])
        ret = (close[1:] / close[:-1] - 1)[[day >= fit.train_start for day in days]]
        probs, _ = hmm.forward_filter(ret, fit.means, fit.stds, np.array(fit.transition), fit.start)
        for day, top in zip([day for day in days if day >= fit.train_start], probs.argmax(axis=1)):
            counts[None if day <= fit.train_end else day.replace(day=1)][top] += 1
    reference = np.maximum(counts[None] / counts[None].sum(), 1e-4)
    rows = {r.month: r for r in regime_drift(bars, fits).collect()}
    assert set(rows) == {month for month in counts if month} == {d("2025-03-01"), d("2025-04-01")}
    for month, row in rows.items():
        share = counts[month] / counts[month].sum()
        assert np.allclose([row.bull, row.bear, row.sideways], share)
        raised = np.maximum(share, 1e-4)
        assert np.isclose(row.psi, ((raised - reference) * np.log(raised / reference)).sum())
        assert (row.reference_returns, row.current_returns) == (counts[None].sum(), counts[month].sum())


def test_shadow_version_over_time(spark):
    events = releases_df(
        spark,
        ("v1", "register", "2025-01-01", None, None),
        ("v1", "activate", "2025-01-03", None, None),
        ("v2", "register", "2025-01-05", None, None),
        ("v3", "register", "2025-01-07", None, None),
        ("v3", "retire", "2025-01-09", None, None),
    )
    got = [(r.valid_from.day, r.version) for r in shadow_intervals(events).orderBy("valid_from").collect()]
    assert got == [(1, "v1"), (3, None), (5, "v2"), (7, "v3"), (9, "v2")]


def test_shadow_comparison(spark, workdir):
    bars = bars_df(spark, price_series("AAA", 90, 1) + price_series("ONE", 1, 2))
    releases = releases_df(
        spark,
        ("v1", "register", "2025-04-01", None, "2025-03-20"),
        ("v1", "activate", "2025-04-02", None, None),
        ("v2", "register", "2025-04-03", None, "2025-03-20"),
    )
    asked = [("AAA", "2025-04-02T12:00:00"), ("AAA", "2025-04-04T12:00:00"), ("ONE", "2025-04-04T12:00:00"), ("NONE", "2025-04-04T12:00:00")]
    requests = requests_df(spark, [request(i, "/recommendation", ticker, received=at) for i, (ticker, at) in enumerate(asked)])
    fits = store_fits(TableStore(spark, workdir), bars, releases)
    row, = compare_shadow(requests, bars, releases, fits).collect()
    # Both versions saw the same bars, so their answers are the same.
    assert row.asDict() == {
        "model_version": "v1", "shadow_version": "v2", "requests": 2, "unscored": 1, "same_regime": 1, "same_risk": 1, "mean_distance": 0.0
    }


def test_walk_forward_uses_no_later_bars(spark):
    bars = read_table(spark, os.path.join(data_dir(), "sf0.01"), "stored_bars")
    versions = registered_versions(read_table(spark, os.path.join(data_dir(), "sf0.01"), "model_releases"))
    cut = dt.date(2025, 10, 1)

    def key(r):
        return r["model_version"], r["ticker"], r["fold_start"]

    full = {key(r): r for r in walk_forward(bars, versions).collect()}
    early = {key(r): r for r in walk_forward(bars.where(F.col("date") < cut), versions).collect()}
    assert early
    for at, row in early.items():
        assert at[2] < cut
        assert row == full[at]
        assert (row["reason"] is None) == (row["train_returns"] >= 30) == (row["brier"] is not None)


def test_backtests_are_kept(spark, workdir):
    folder = os.path.join(data_dir(), "sf0.001")
    rows = [jobs.walk_forward_backtest(spark, folder, workdir).count() for _ in range(2)]
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{workdir}/walk_forward").count() == sum(rows)


def test_series_fitted_together_take_a_fraction_of_the_time():
    series = [np.random.default_rng(seed).normal(0, 0.02, 300 + seed) for seed in range(100)]
    started = time.process_time()
    together = hmm.fit_all(series)
    middle = time.process_time()
    alone = [hmm.fit(x) for x in series[:10]]
    assert middle - started < 5 * (time.process_time() - middle), "100 series at once cost less than half of 100 single ones"
    for a, b in zip(together, alone):
        assert all(np.allclose(a[name], b[name], rtol=1e-9, atol=1e-12) for name in (*hmm.PARAMETERS, "log_likelihood"))


def test_models_are_dealt_out_after_joins(spark):
    bars = bars_df(spark, [row for i in range(24) for row in price_series(f"T{i}", 40, i)])
    version = [F.lit(None).cast(kind).alias(name) for name, kind in (("feature_version", "string"), ("train_start", "date"), ("train_end", "date"))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with large tables
    try:
        fits = fit_versions(bars, bars.select(F.lit("v1").alias("model_version"), "ticker", *version).distinct()).checkpoint()
        found = probabilities_at(bars.select(F.lit("v1").alias("model_version"), "ticker", "date"), bars, fits)
        places = found.select("ticker", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(places) == 24 and len({row.task for row in places}) > 1


def test_walk_forward_fits_many_tickers_together(spark):
    """The number of tasks follows the cores, not the shuffle partitions, so that a task has many series."""
    bars = bars_df(spark, [row for i in range(24) for row in price_series(f"T{i}", 130, i)])
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        found = walk_forward(bars, registered_versions(releases_df(spark, ("v1", "register", "2025-06-01", None, None))))
        tasks = {row.task for row in found.select(F.spark_partition_id().alias("task")).distinct().collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert 1 <= len(tasks) <= spark.sparkContext.defaultParallelism


def test_fit_where_the_two_directions_share_no_state():
    # Made-up returns for the test: two jumps that only a state without a way in explains.
    x = np.random.default_rng(5).normal(0, 0.01, 200)
    x[[60, 120]] = 1.0
    first = {"means": [0.001, -0.001, 1.0], "stds": [0.01, 0.01, 0.01], "trans": [[0.9, 0.1, 0], [0.1, 0.9, 0], [0, 0, 1]], "start": [0.5, 0.5, 0]}
    m = hmm.fit(x, first)
    assert all(np.isfinite(m[name]).all() for name in hmm.PARAMETERS)
