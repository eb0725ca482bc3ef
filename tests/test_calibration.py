"""Calibrated confidence against a brute-force isotonic fit, and on forecasts that are surer than right."""

import datetime as dt
import os
import random
from bisect import bisect_right

from pricewell import jobs
from pricewell.plans.calibration import check_calibration, fit_calibrations
from tests.conftest import data_dir

DAYS = "model_version string, ticker string, fold_start date, date date, confidence double, correct int"


def isotonic(points):
    """Value at each distinct confidence: the largest of the smallest means over all ranges around it."""
    groups = {}
    for confidence, correct in points:
        groups.setdefault(confidence, []).append(correct)
    at = sorted(groups)
    mean = lambda i, j: sum(sum(groups[c]) for c in at[i : j + 1]) / sum(len(groups[c]) for c in at[i : j + 1])
    return {c: max(min(mean(i, j) for j in range(k, len(at))) for i in range(k + 1)) for k, c in enumerate(at)}


def pooled(points):
    """The same for many points: neighbours are merged while they fall."""
    groups = {}
    for confidence, correct in points:
        groups.setdefault(confidence, []).append(correct)
    parts = []
    for c in sorted(groups):
        parts.append([sum(groups[c]), len(groups[c]), [c]])
        while len(parts) > 1 and parts[-2][0] * parts[-1][1] >= parts[-1][0] * parts[-2][1]:
            total, n, at = parts.pop()
            parts[-1] = [parts[-1][0] + total, parts[-1][1] + n, parts[-1][2] + at]
    return {c: total / n for total, n, at in parts for c in at}


def expected(rows, isotonic):
    """{(version, band): (days, confidence, calibrated, correct)} of forecast rows, computed plainly."""
    out = {}
    for version in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == version]
        last = max(r[2] for r in mine)
        fit = isotonic([(r[4], r[5]) for r in mine if r[2] < last])
        at = sorted(fit)
        for r in mine:
            if fit and r[2] == last:
                value = fit[at[max(bisect_right(at, r[4]) - 1, 0)]]
                out.setdefault((version, min(9, int(10 * r[4]))), []).append((r[4], value, r[5]))
    return {k: (len(v), *(sum(c) / len(v) for c in zip(*v, strict=True))) for k, v in out.items()}


def same(got, want):
    got = {(r.model_version, r.band): r[2:] for r in got}
    assert got.keys() == want.keys()
    assert all(abs(a - b) < 1e-9 for k in want for a, b in zip(got[k], want[k], strict=True))


def test_equals_the_brute_force_fit_and_lowers_the_error(spark):
    draw = random.Random(3)
    quarters = [dt.date(2025, 1, 1), dt.date(2025, 4, 1), dt.date(2025, 7, 1)]
    rows = []
    for n in range(360):
        sure = round(draw.uniform(0.34, 1.0), 2)  # many equal values
        rows.append(("v1", "T", quarters[n % 3], quarters[n % 3], sure, int(draw.random() < sure - 0.3)))
    rows += [("v2", "T", quarters[n % 2], quarters[n % 2], [0.4, 1.0, 0.7][n % 3], n % 2) for n in range(12)]
    rows += [("one quarter", "T", quarters[0], quarters[0], 0.5, 1)]
    days = spark.createDataFrame(rows, DAYS)
    got = check_calibration(days, fit_calibrations(days)).collect()
    same(got, expected(rows, isotonic))
    same(got, expected(rows, pooled))
    off = lambda name: sum(r.days * abs(r[name] - r.correct) for r in got if r.model_version == "v1")
    assert off("calibrated") < off("confidence") / 2
    assert check_calibration(days.limit(0), fit_calibrations(days.limit(0))).collect() == []


def test_stored_forecasts_give_the_result(spark, workdir):
    got = jobs.calibrate_confidence(spark, os.path.join(data_dir(), "sf0.01"), workdir).collect()
    (run,) = os.listdir(f"{workdir}/calibration")
    days = spark.read.parquet(f"{workdir}/calibration/{run}/forecasts")
    rows = [tuple(r) for r in days.selectExpr("cast(model_version as string)", "ticker", "fold_start", "date", "confidence", "correct").collect()]
    assert len(got) > 0
    same(got, expected(rows, pooled))
    assert spark.read.parquet(f"{workdir}/calibration/{run}/steps").count() == len({r.model_version for r in got})
