"""A model updated month by month equals one trained on all bars at once, and keeps its earlier versions."""

import os

from pricewell import jobs
from pricewell.plans.retrain import retrain, versions
from pricewell.sources.store import TableStore
from pricewell.sources.tables import read_table
from pricewell.sqlref import reference_sql
from tests.compare import assert_same
from tests.conftest import data_dir


def test_updates_equal_training_anew(spark, workdir):
    folder = os.path.join(data_dir(), "sf0.01")
    bars, store, before = read_table(spark, folder, "stored_bars"), TableStore(spark, workdir), set()
    for until in ("2020-01-31", "2023-06-30", "2023-07-31", "2027-01-01"):
        # Bars that an earlier version covers are not read again, so they may be missing.
        after = max((r.month for r in before), default=None)
        later = bars.where(f"date <= '{until}'" + (f" AND date > last_day('{after}')" if after else ""))
        retrain(store, later)
        now = set(versions(store).collect())
        assert before <= now
        before = now
    assert_same(versions(store), folder, reference_sql("plans/retrain_online"))
    retrain(store, bars)
    assert set(versions(store).collect()) == before
    assert jobs.retrain_online(spark, f"{workdir}/none").count() == 0
