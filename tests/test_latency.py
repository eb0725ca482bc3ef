"""Percentiles from stored sketches against sorted latencies."""

import math
import os
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from pricewell import jobs
from pricewell.operators.latency import SKETCH_SCHEMA, SKETCHES, latency_percentiles_by_week, store_latencies
from pricewell.sources.store import TableStore
from pricewell.sources.tables import read_table
from tests.compare import duck
from tests.conftest import data_dir

LATENCIES = """
SELECT service, path, CAST(received_at AT TIME ZONE 'UTC' AS DATE), (epoch_us(replied_at) - epoch_us(received_at)) / 1000
FROM api_requests JOIN api_replies USING (seq)
"""


def within_error(rows, folder):
    by_day = defaultdict(list)
    for service, path, day, ms in duck(folder, LATENCIES)[1]:
        by_day[service, path, day].append(ms)
    assert {(r.service, r.path, r.day) for r in rows} == set(by_day) and len(rows) == len(by_day)
    for r in rows:
        near = sorted(x for back in range(7) for x in by_day.get((r.service, r.path, r.day - timedelta(back)), []))
        n = len(near)
        assert r.requests == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            low, high = math.floor((q - 0.01) * n), math.ceil((q + 0.01) * n)
            assert near[max(low, 1) - 1] - 1e-9 <= got <= near[min(max(high, 1), n) - 1] + 1e-9


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_percentiles_lie_within_the_stated_error(spark, tables):
    folder = os.path.join(data_dir(), tables)
    within_error(jobs.latency_sketches(spark, folder).collect(), folder)


def test_new_hours_leave_stored_ones_alone(spark, workdir):
    folder, store = os.path.join(data_dir(), "sf0.01"), TableStore(spark, workdir)
    requests, replies = (read_table(spark, folder, name) for name in ("api_requests", "api_replies"))
    store_latencies(store, requests.where("received_at < '2026-06-01'"), replies)
    before = {p: p.stat().st_mtime_ns for p in Path(workdir).rglob("*.parquet")}
    for _ in range(2):  # the second time there is nothing to add
        store_latencies(store, requests, replies)
    assert before.items() <= {p: p.stat().st_mtime_ns for p in Path(workdir).rglob("*.parquet")}.items()
    sketches = store.read(SKETCHES, SKETCH_SCHEMA)
    assert sketches.count() == sketches.select("hour", "service", "path").distinct().count()
    within_error(latency_percentiles_by_week(sketches).collect(), folder)
    assert date(2026, 5, 31) in {r.day for r in latency_percentiles_by_week(sketches).collect()}
