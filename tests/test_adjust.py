"""Adjusted closes against a plain computation over made-up downloads on different price bases."""

import os
import random
from datetime import date, timedelta

from pricewell import jobs
from pricewell.plans.adjust import adjusted_closes
from tests.builders import bar, bars_df, landed_df, landed_row
from tests.conftest import data_dir

DAYS = [str(date(2025, 1, 1) + timedelta(n)) for n in range(12)]


def made_up(rng):
    stored, downloads = [], {}
    for ticker in ("AA", "BB", "CC"):
        days = sorted(rng.sample(DAYS, 8))
        stored += [bar(ticker, day, 9, 99, 1, rng.randrange(10, 90), 5) for day in days]
    for batch in range(1, 16):
        held = sorted(rng.sample(DAYS, rng.randrange(1, 9)))
        rows = [(day, rng.randrange(10, 90)) for day in held + held[:1]]  # the first day twice
        bad = batch % 5 == 0
        downloads[batch] = (rng.choice(["AA", "BB"]), f"2025-02-{rng.randrange(1, 9):02}T00:00:00", rows, bad)
    return stored, downloads


def plainly(stored, downloads):
    out = {}
    for ticker in {b[0] for b in stored}:
        bars = sorted((b[1], b[5]) for b in stored if b[0] == ticker)
        adjusted = None
        for (day, close), later in reversed(list(zip(bars, [*bars[1:], None], strict=True))):
            source = None
            if later is None:
                adjusted = float(close)
            else:
                ratio = float(close) / float(later[1])
                for at, batch in sorted((d[1], b) for b, d in downloads.items() if d[0] == ticker and not d[3]):
                    held = {k: v for k, v in reversed(downloads[batch][2])}
                    if str(day) in held and str(later[0]) in held:
                        ratio, source = held[str(day)] / held[str(later[0])], batch
                adjusted *= ratio
            out[ticker, day] = (source, round(adjusted, 6))
    return out


def test_adjusted_closes_equal_a_plain_computation(spark):
    for seed in range(3):
        stored, downloads = made_up(random.Random(seed))
        rows = [
            landed_row(batch, n, f" {ticker.lower()} ", day, 9, 0.5 if bad and n == 0 else 99, 1, close, 5, at)
            for batch, (ticker, at, held, bad) in downloads.items()
            for n, (day, close) in enumerate(held)
        ]
        got = adjusted_closes(landed_df(spark, rows + rows[:20]), bars_df(spark, stored)).collect()  # some rows landed twice
        assert {(r.ticker, r.date): (r.from_download, round(r.adjusted_close, 6)) for r in got} == plainly(stored, downloads)
        assert len(got) == len(stored)


def test_every_stored_bar_has_an_adjusted_close(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    rows = jobs.adjusted_close_history(spark, folder)
    assert rows.where("adjusted_close > 0").count() == jobs.scan_prices(spark, folder).count()
    assert rows.where("from_download IS NOT NULL").count() > 0
