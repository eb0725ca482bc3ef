"""Continuous ingest of landed downloads.

Each micro-batch runs the batch ingest (validate whole downloads, insert absent
keys, stage then apply).  Its run id is made of the stream's own id, which a
restart from the checkpoint keeps, and the number of the micro-batch.  So a
micro-batch that is run again reuses its staged plan, and a new stream on the
same tables shares nothing with earlier ones.  Downloads that were reported
before are skipped, so a re-landed copy changes nothing.

A download may arrive in several pieces.  Downloads land in order of fetch time
and id, so one is complete when a later one arrives; the newest waits in the
micro-batch's folder until then, or until :func:`finish_ingest` ends the stream.

A store whose initial tables include ``price_features`` keeps that table current:
after each micro-batch, the features of the tickers that got bars are replaced.
"""

from __future__ import annotations

from concurrent.futures import Future
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricewell.operators.features import rolling_features
from pricewell.plans.ingest import IngestRun, ingest_landed
from pricewell.schema import BATCH_SUMMARY_SCHEMA, LANDED_SCHEMA, PRICE_SCHEMA
from pricewell.sources.store import TableStore
from pricewell.sources.tables import path_exists

SUMMARIES = "ingest_summaries"
WAITING = "waiting_downloads"
FEATURE_TABLE = "price_features"
WAITING_SCHEMA = T.StructType([*LANDED_SCHEMA.fields, T.StructField("stream", T.StringType()), T.StructField("epoch", T.LongType())])


def refresh_features(store: TableStore, table: str, inserted: DataFrame, run_id: str) -> None:
    """Compute the features of all tickers with inserted bars anew, as a late bar changes those of the bars after it."""
    changed = inserted.select("ticker").distinct()
    if not changed.isEmpty():
        bars = store.read_near(table, PRICE_SCHEMA, changed, "ticker").join(F.broadcast(changed), "ticker", "left_semi")
        store.upsert(FEATURE_TABLE, rolling_features(bars), f"{run_id}-features", whole=changed)


def _ingest(store: TableStore, table: str, rows: DataFrame, run_id: str) -> None:
    """Ingest the downloads in ``rows`` that have no summary yet, and keep the features current if the store has any."""
    seen = store.read(SUMMARIES, BATCH_SUMMARY_SCHEMA).select("batch_id")
    summary, _ = ingest_landed(store.spark, rows.join(seen, "batch_id", "left_anti"), store, run_id=run_id, table=table)
    if FEATURE_TABLE in store.initial:
        refresh_features(store, table, IngestRun(store, table, run_id).staged_inserts(), run_id)
    store.insert(SUMMARIES, summary, ["batch_id"])


def _waiting(store: TableStore) -> DataFrame:
    """The rows that each micro-batch left waiting, by stream and epoch."""
    folder = store.table_dir(WAITING)
    if not path_exists(store.spark, folder):
        return store.spark.createDataFrame([], WAITING_SCHEMA)
    return store.spark.read.schema(WAITING_SCHEMA).parquet(folder)


def ingest_micro_batch(store: TableStore, table: str, batch: DataFrame, stream: str, epoch: int) -> None:
    """Ingest the downloads that are complete, and let the newest one wait.

    What waits is kept per micro-batch and never changed, so one that is run
    again after a failure finds the same rows.
    """
    before = _waiting(store).where((F.col("stream") == stream) & (F.col("epoch") == epoch - 1)).drop("stream", "epoch")
    rows = batch.unionByName(before)
    newest = rows.agg(F.max(F.struct("fetched_at", "batch_id"))["batch_id"]).first()[0]
    if newest is not None:
        rows.where(F.col("batch_id") == newest).write.mode("overwrite").parquet(f"{store.table_dir(WAITING)}/stream={stream}/epoch={epoch}")
        _ingest(store, table, rows.where(F.col("batch_id") != newest), f"{stream}-{epoch:09d}")


def finish_ingest(store: TableStore, table: str = "stored_prices") -> None:
    """Ingest the downloads that still wait; call it when no more rows will arrive."""
    waiting = _waiting(store)
    last = waiting.groupBy("stream").agg(F.max("epoch").alias("epoch"))
    run = sha256(str(sorted(map(tuple, last.collect()))).encode()).hexdigest()  # the same if this is repeated
    _ingest(store, table, waiting.join(last, ["stream", "epoch"], "left_semi").drop("stream", "epoch"), f"end-{run[:16]}")


def run_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    checkpoint_dir: str,
    table: str = "stored_prices",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over files landing in ``source_dir``."""
    landed = spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    stream: Future[str] = Future()  # known once the stream has started
    writer = landed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, epoch: ingest_micro_batch(store, table, df, stream.result(), epoch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    stream.set_result(str(query.id))
    return query
