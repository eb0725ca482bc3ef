"""Properties of the forward fill and the merges on generated price tables."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewell.operators import fill
from pricewell.operators.merge import insert_if_absent, upsert
from tests.builders import bars_df

BASE = dt.date(2024, 12, 20)


@st.composite
def price_tables(draw):
    rows = []
    for ticker in draw(st.lists(st.sampled_from(["A", "B", "brk.b", "ZZ"]), min_size=1, max_size=3, unique=True)):
        offsets = draw(st.lists(st.integers(0, 60), min_size=1, max_size=12, unique=True))
        for off in offsets:
            px = Decimal(draw(st.integers(1, 10**6))) / 100
            rows.append((ticker, BASE + dt.timedelta(days=off), px, px + 1, px, px, draw(st.integers(1, 10**9))))
    return rows


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(price_tables())
def test_fill_laws(spark, rows):
    bars = bars_df(spark, rows)
    filled = fill.forward_fill(bars).collect()
    by_ticker = {}
    for r in rows:
        by_ticker.setdefault(r[0], []).append(r)
    got = {}
    for r in filled:
        got.setdefault(r["ticker"], []).append(r)
    for t, real in by_ticker.items():
        dates = sorted(b[1] for b in real)
        assert len(got[t]) == (dates[-1] - dates[0]).days + 1
        real_by_date = {b[1]: b for b in real}
        for r in got[t]:
            src = max(x for x in dates if x <= r["date"])
            assert tuple(r)[2:] == real_by_date[src][2:]
    again = fill.forward_fill(fill.forward_fill(bars))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, filled))
    assert sorted(map(tuple, fill.carry_first_value(bars).collect())) == sorted(map(tuple, filled))


@SETTINGS
@given(price_tables(), price_tables())
def test_merges_keep_keys_unique_and_are_idempotent(spark, target_rows, source_rows):
    target = bars_df(spark, target_rows)
    source = bars_df(spark, source_rows).withColumn("seq", F.lit(1))
    once = insert_if_absent(target, source, ["seq"])
    twice = insert_if_absent(once, source, ["seq"])
    keys = [(r["ticker"], r["date"]) for r in once.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    stored = {(r[0], r[1]): r for r in target_rows}
    for r in once.collect():
        if (r["ticker"], r["date"]) in stored:
            assert tuple(r) == stored[(r["ticker"], r["date"])]
    up = upsert(target, source.drop("seq"))
    up2 = upsert(up, source.drop("seq"))
    ukeys = [(r["ticker"], r["date"]) for r in up.collect()]
    assert len(ukeys) == len(set(ukeys)) and set(ukeys) == set(stored) | {(r[0], r[1]) for r in source_rows}
    assert sorted(map(tuple, up2.collect())) == sorted(map(tuple, up.collect()))
