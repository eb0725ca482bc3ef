"""A download that arrives in pieces is ingested as a whole, on small invented price rows."""

import datetime as dt

from pricewell.operators.features import rolling_features
from pricewell.schema import BATCH_SUMMARY_SCHEMA, LANDED_SCHEMA, PRICE_SCHEMA
from pricewell.sources.store import TableStore
from pricewell.streaming.ingest import FEATURE_TABLE, SUMMARIES, finish_ingest, ingest_micro_batch, run_ingest_stream


def piece(spark, *rows):
    values = {"open": 2.0, "high": 3.0, "low": 1.0, "close": 2.0, "volume": 10.0}
    made = []
    for batch, row, high in rows:
        known = values | {"high": high, "batch_id": batch, "row_no": row, "ticker": f"T{batch}", "bar_time": dt.datetime(2026, 1, row + 1), "fetched_at": dt.datetime(2026, 2, batch)}
        made.append(tuple(known.get(name) for name in LANDED_SCHEMA.fieldNames()))
    return spark.createDataFrame(made, LANDED_SCHEMA)


def test_pieces_count_towards_one_summary(spark, workdir):
    store = TableStore(spark, f"{workdir}/store")
    # The second download's last piece holds a bad row (high below low).
    for epoch, rows in enumerate([[(1, 0, 3.0)], [(1, 1, 3.0), (2, 0, 3.0)], [(2, 1, 0.5)], [(3, 0, 3.0)]]):
        ingest_micro_batch(store, "stored_prices", piece(spark, *rows), "one", epoch)
        ingest_micro_batch(store, "stored_prices", piece(spark, *rows), "one", epoch)  # run again, as after a failure
    finish_ingest(store)
    finish_ingest(store)
    got = sorted((r.batch_id, r.status, r.rows_inserted) for r in store.read(SUMMARIES, BATCH_SUMMARY_SCHEMA).collect())
    assert got == [(1, "success", 2), (2, "failed", 0), (3, "success", 1)]
    assert store.read("stored_prices", PRICE_SCHEMA).count() == 3


def test_two_streams_on_one_store_drop_nothing(spark, workdir):
    store = TableStore(spark, f"{workdir}/store")
    for stream, batches in enumerate([(1, 2, 3), (4, 5, 6, 7)]):
        for batch in batches:
            piece(spark, (batch, 0, 3.0)).coalesce(1).write.mode("append").parquet(f"{workdir}/landing{stream}")
        run_ingest_stream(spark, f"{workdir}/landing{stream}", store, f"{workdir}/checkpoint{stream}").awaitTermination()
    finish_ingest(store)
    assert sorted(r.batch_id for r in store.read(SUMMARIES, BATCH_SUMMARY_SCHEMA).collect()) == [*range(1, 8)]
    assert store.read("stored_prices", PRICE_SCHEMA).count() == 7


def test_a_late_bar_corrects_later_features(spark, workdir):
    empty = spark.createDataFrame([], PRICE_SCHEMA)
    store = TableStore(spark, f"{workdir}/store", {FEATURE_TABLE: rolling_features(empty)})
    day = lambda batch, n, close: (batch, f"2026-01-{n:02}", close)
    made = lambda *bars: spark.createDataFrame(
        [(b, i, "abc", dt.datetime.fromisoformat(at), 1.0, 99.0, 1.0, c, 5.0, dt.datetime(2026, 2, b)) for i, (b, at, c) in enumerate(bars)], LANDED_SCHEMA
    )
    days = [n for n in range(1, 29) if n != 3]
    ingest_micro_batch(store, "stored_prices", made(*[day(1, n, 10.0 + n % 5) for n in days], day(2, 3, 50.0)), "s", 0)
    early = {r.date: r for r in store.read(FEATURE_TABLE, rolling_features(empty).schema).collect()}
    finish_ingest(store)  # the second download, with the bar of the third day
    table = store.read(FEATURE_TABLE, rolling_features(empty).schema)
    late = {r.date: r for r in table.collect()}
    assert len(early) == 27 and len(late) == 28 == table.count()
    expected = rolling_features(store.read("stored_prices", PRICE_SCHEMA)).collect()
    assert late == {r.date: r for r in expected}
    assert early[dt.date(2026, 1, 8)] != late[dt.date(2026, 1, 8)] and early[dt.date(2026, 1, 28)] == late[dt.date(2026, 1, 28)]
