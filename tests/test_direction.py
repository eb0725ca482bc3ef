"""The direction model against plain minimisation, its explanations, and regime breaks against trying all divisions."""

import datetime as dt
import math
import os

import numpy as np

from pricewell import jobs
from pricewell.operators.breaks import FLOOR, best_division
from pricewell.plans.direction import INPUTS
from tests.conftest import data_dir


def test_model_is_at_the_minimum_and_explains_its_scores(spark, workdir):
    folder = os.path.join(data_dir(), "sf0.01")
    tested = jobs.regime_direction_model(spark, folder, warehouse=workdir).collect()
    inputs = spark.read.parquet(f"{workdir}/inputs").dropna(subset=INPUTS).toPandas()
    train = inputs[[d is not None and d < dt.date(2026, 1, 1) for d in inputs["next_date"]]]
    x, y = train[INPUTS].to_numpy(float), train["went_up"].to_numpy(float)
    mean, spread = x.mean(axis=0), x.std(axis=0)
    x = (x - mean) / spread
    w, b = np.zeros(5), 0.0
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-(x @ w + b)))
        gradient = np.append(x.T @ (p - y) / len(y) + 0.01 * w, (p - y).mean())
        full = np.column_stack([x, np.ones(len(y))])
        hessian = (full * (p * (1 - p))[:, None]).T @ full / len(y) + np.diag([0.01] * 5 + [0.0])
        step = np.linalg.solve(hessian, gradient)
        w, b = w - step[:5], b - step[5]
    later = inputs[[d >= dt.date(2026, 1, 1) for d in inputs["date"]]]
    score = 1 / (1 + np.exp(-((later[INPUTS].to_numpy(float) - mean) / spread @ w + b)))
    want = dict(zip(zip(later["ticker"], later["date"], strict=True), score, strict=True))
    assert len(tested) == len(want) > 0
    assert all(abs(r.probability_up - want[r.ticker, r.date]) < 1e-5 for r in tested)
    accuracy = spark.read.parquet(f"{workdir}/accuracy").first()
    assert accuracy.bars > 0 and 0 < accuracy.model_right < 1

    rows = jobs.explain_recommendation(spark, folder, warehouse=f"{workdir}/again").collect()
    scored = [r for r in rows if r.probability_up is not None]
    assert len({r.seq for r in rows}) == len(rows) > len(scored) > 0
    for r in scored:
        parts = {c: r[c] for c in INPUTS}
        assert abs(sum(parts.values()) + b - math.log(r.probability_up / (1 - r.probability_up))) < 1e-4
        assert r.top_features == sorted(parts, key=lambda c: (-abs(parts[c]), c))[:3]
    assert all(r.top_features is None and r.bull is None for r in rows if r.probability_up is None)


def all_divisions(n, size):
    if n >= size:
        yield [n]
    for first in range(size, n - size + 1):
        for rest in all_divisions(n - first, size):
            yield [first, *(first + r for r in rest)]


def test_breaks_are_the_best_of_all_divisions():
    rng = np.random.default_rng(5)
    for n in (3, 5, 9, 14):
        for scales in ([0.01] * 3, [0.001, 0.05, 0.002], [0.0, 0.0, 0.03]):
            ret = np.concatenate([rng.normal(0, s, n) for s in scales]).round(4)[: 2 * n + 1]

            def cost(ends, ret=ret):
                parts = [ret[a:b] for a, b in zip([0, *ends], ends, strict=False)]
                return round(sum(len(p) * math.log(max(p.var(), FLOOR)) for p in parts) + 3 * math.log(len(ret)) * (len(parts) - 1), 8)

            assert best_division(ret, 3) == min(all_divisions(len(ret), 3), key=lambda ends: (cost(ends), len(ends), ends))


def test_segments_cover_each_return_once(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    rows = jobs.regime_breaks(spark, folder).collect()
    counts = {r["ticker"]: r["count"] for r in jobs.daily_returns(spark, folder).groupBy("ticker").count().collect()}
    assert {t for t, n in counts.items() if n >= 20} == {r.ticker for r in rows}
    for ticker in {r.ticker for r in rows}:
        mine = sorted((r for r in rows if r.ticker == ticker), key=lambda r: r.segment)
        assert sum(r.returns for r in mine) == counts[ticker] and all(r.returns >= 20 for r in mine)
        assert all(a.last_date < b.first_date for a, b in zip(mine, mine[1:], strict=False))
