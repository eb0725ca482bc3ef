"""The price store: idempotent appends, replaces that survive a failed write, resumable ingest."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pricewell import jobs
from pricewell.operators.ranking import global_rank
from pricewell.plans.transform import incremental_refresh
from pricewell.schema import PRICE_SCHEMA
from pricewell.sources.store import TableStore
from pricewell.sources.tables import read_table
from tests.builders import GAPS, SEED, bar, bars_df
from tests.conftest import data_dir


def keys(df):
    return sorted((r["ticker"], r["date"]) for r in df.collect())


def test_insert_repeated_lands_once(spark, workdir):
    store = TableStore(spark, workdir)
    store.insert("t", bars_df(spark, SEED[:2]))
    store.insert("t", bars_df(spark, SEED))  # as after a failure that left two rows behind
    store.insert("t", bars_df(spark, SEED))
    assert keys(store.read("t", PRICE_SCHEMA)) == sorted(b[:2] for b in SEED)


def test_failed_writes_keep_previous_content(spark, workdir):
    store = TableStore(spark, workdir, initial={"t": bars_df(spark, SEED[:1])})
    broken = bars_df(spark, GAPS).withColumn("volume", F.raise_error(F.lit("write failed")).cast("bigint"))
    for before in (1, 3):
        with pytest.raises(Exception):
            store.insert("t", broken)
        with pytest.raises(Exception):
            store.upsert("t", broken, "broken")
        assert store.read("t", PRICE_SCHEMA).count() == before
        store.insert("t", bars_df(spark, SEED))
    store.upsert("t", bars_df(spark, GAPS), "broken")  # the same run, repeated
    assert store.read("t", PRICE_SCHEMA).count() == 6


def test_initial_rows_are_read_in_place_and_never_changed(spark, workdir):
    src = f"{workdir}/external"
    bars_df(spark, SEED).write.parquet(src)
    store = TableStore(spark, f"{workdir}/store", initial={"t": spark.read.parquet(src)})
    assert store.read("t", PRICE_SCHEMA).count() == 3 and not store.exists("t")
    store.upsert("t", bars_df(spark, [(*SEED[0][:6], 7), GAPS[3]]), "change")
    assert sorted(r["volume"] for r in store.read("t", PRICE_SCHEMA).collect()) == sorted([7, SEED[1][6], SEED[2][6], GAPS[3][6]])
    assert sorted(r["volume"] for r in spark.read.parquet(src).collect()) == sorted(b[6] for b in SEED)


def test_upsert_rewrites_only_touched_buckets(spark, workdir):
    store = TableStore(spark, workdir)
    store.insert("t", bars_df(spark, GAPS))
    before = set(Path(workdir, "t").rglob("*.parquet"))
    change = [bar("LEAP", "2024-03-01", 1, 1, 1, 1, 1), bar("LEAP", "2024-03-05", 2, 2, 2, 2, 2)]
    store.upsert("t", bars_df(spark, change), "change")
    after = {(r["ticker"], r["date"]): r["volume"] for r in store.read("t", PRICE_SCHEMA).collect()}
    assert len(after) == 7 and after["LEAP", change[0][1]] == 1 and after["LEAP", change[1][1]] == 2
    assert len(before - set(Path(workdir, "t").rglob("*.parquet"))) == 1


def test_interrupted_upsert_is_completed_by_its_run(spark, workdir):
    store = TableStore(spark, workdir)
    store.insert("t", bars_df(spark, GAPS))
    change = bars_df(spark, [bar("AAPL", "2025-01-02", 1, 1, 1, 1, 1)])
    store.upsert("t", change, "r")
    lost = spark.read.parquet(f"{workdir}/t").where("ticker = 'AAPL'").select("bucket").first()[0]
    # As if the run had stopped between removing a partition and replacing it.
    spark.createDataFrame([], PRICE_SCHEMA).write.mode("overwrite").parquet(f"{workdir}/t/bucket={lost}")
    store.upsert("t", change, "r")
    assert store.read("t", PRICE_SCHEMA).count() == len(GAPS)


def test_bucketed_write_makes_few_files(spark, workdir):
    bars = read_table(spark, os.path.join(data_dir(), "sf0.001"), "stored_bars").repartition(8)
    store = TableStore(spark, workdir, buckets=4)
    store.insert("t", bars)
    assert len(list(Path(workdir).rglob("*.parquet"))) <= 4
    assert sorted(map(tuple, store.read("t", PRICE_SCHEMA).collect())) == sorted(map(tuple, bars.collect()))


def test_jobs_repeated_on_one_warehouse_keep_earlier_rows(spark, workdir):
    small, large = (os.path.join(data_dir(), sf) for sf in ("sf0.001", "sf0.01"))
    before = jobs.insert_if_absent(spark, small, warehouse=workdir).select("ticker", "date").collect()
    after = jobs.insert_if_absent(spark, large, warehouse=workdir).select("ticker", "date")
    assert set(before) <= set(after.collect()) and after.count() == after.distinct().count()
    assert jobs.ingest_landed_bars(spark, large, warehouse=workdir).agg({"rows_inserted": "sum"}).first()[0] == 0


def test_refresh_without_new_rows_fills_nothing(spark, workdir):
    small, large = (os.path.join(data_dir(), sf) for sf in ("sf0.001", "sf0.01"))
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(workdir, "clean_prices").rglob("*.parquet")}
    first = sorted(map(tuple, jobs.incremental_refresh_clean(spark, small, warehouse=workdir).collect()))
    written = files()
    assert sorted(map(tuple, jobs.incremental_refresh_clean(spark, small, warehouse=workdir).collect())) == first
    assert files() == written
    landed = read_table(spark, large, "landed_bars").where("batch_id = 1 or ticker = 'QXV'")
    store = TableStore(spark, workdir)
    _, report = incremental_refresh(spark, landed, store, "more")
    assert 0 < report.first()["rows_upserted"] < store.read("clean_prices", PRICE_SCHEMA).count()
    assert written.keys() & files().keys(), "buckets without new rows stay"


def test_missing_price_table_counts_as_empty(spark, workdir):
    assert jobs.seed_price_table(spark, f"{workdir}/none").count() == 3
    assert jobs.forward_fill_prices(spark, f"{workdir}/none").count() == 0


def test_ranks_keep_all_rows_with_further_columns(spark):
    rows = spark.range(20_000).selectExpr("hash(id) as v", "id as other")
    ranks = global_rank(rows, ["v"]).agg({"rank": "max", "*": "count", "other": "sum"}).first()
    assert sorted(ranks) == [20_000, 20_000, sum(range(20_000))]
