"""Ingest of stored JSON payloads into the stored price table.

Each payload is one batch for its normalised symbol: 'invalid' when the
symbol is blank, else 'not_found' when it yields no entries, else 'failed'
when any entry breaks a rule (a missing or impossible date, a missing or
unreadable value, a value not above zero, high below low), else 'success'.
Entries of successful payloads insert their (ticker, date) when the table
lacks it and no earlier entry (by fetched_at, payload_id, date) took it.

The payloads are parsed once and the entries staged; outcomes, inserts and
the report all read the staged entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.operators.merge import new_keys, pick_per_key
from pricewell.schema import KEY, PRICE_SCHEMA, PRICES, VALUES
from pricewell.sources.payloads import parse_daily_payload
from pricewell.sources.store import TableStore

PAYLOAD_ORDER = ["fetched_at", "payload_id", "date"]
# Parsed entries as staged: one row per series entry, or one unparsed row per empty payload.
ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("day_key", T.StringType()),
        T.StructField("date", T.DateType()),
        *PRICE_SCHEMA.fields[2:],
        T.StructField("parsed", T.BooleanType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)
STAGED_SCHEMA = T.StructType(PRICE_SCHEMA.fields[:2] + [T.StructField("payload_id", T.LongType())] + PRICE_SCHEMA.fields[2:])


def _entry_bad() -> F.Column:
    missing = F.col("date").isNull()
    for c in VALUES:
        missing = missing | F.col(c).isNull() | (F.col(c) <= 0)
    return missing | (F.col("high") < F.col("low"))


def payload_outcomes(entries: DataFrame) -> DataFrame:
    """One row per payload: payload_id, ticker, status, entries."""
    agg = entries.groupBy("payload_id").agg(
        F.first("ticker", ignorenulls=True).alias("ticker"),
        F.count(F.when(F.col("parsed"), F.lit(1))).alias("entries"),
        F.count(F.when(F.col("parsed") & _entry_bad(), F.lit(1))).alias("bad"),
    )
    status = (
        F.when(F.col("ticker").isNull(), F.lit("invalid"))
        .when(F.col("entries") == 0, F.lit("not_found"))
        .when(F.col("bad") > 0, F.lit("failed"))
        .otherwise(F.lit("success"))
    )
    return agg.select("payload_id", "ticker", status.alias("status"), "entries")


def ingest_payloads(
    spark: SparkSession, payloads: DataFrame, store: TableStore, run_id: str, table: str = "stored_prices"
) -> DataFrame:
    """Insert new keys from successful payloads; returns the per-payload report (staged, then applied)."""
    scratch = store.scratch_dir(run_id)
    entries_dir, inserts_dir, summary_dir = f"{scratch}/entries", f"{scratch}/inserts", f"{scratch}/summary"
    if not (store.is_done(inserts_dir) and store.is_done(summary_dir)):
        if not store.is_done(entries_dir):
            parse_daily_payload(payloads).write.mode("overwrite").parquet(entries_dir)
        entries = spark.read.schema(ENTRY_SCHEMA).parquet(entries_dir)
        outcomes = payload_outcomes(entries)
        ok = outcomes.where(F.col("status") == "success").select("payload_id")
        accepted = entries.where(F.col("parsed")).join(ok, "payload_id", "left_semi")
        first = pick_per_key(accepted, PAYLOAD_ORDER, ["payload_id", *VALUES])
        target = store.read(table, PRICE_SCHEMA)
        new_keys(first, target).select(*STAGED_SCHEMA.fieldNames()).write.mode("overwrite").parquet(inserts_dir)
        staged = spark.read.schema(STAGED_SCHEMA).parquet(inserts_dir)
        counts = staged.groupBy("payload_id").agg(F.count(F.lit(1)).alias("rows_inserted"))
        success = F.col("status") == "success"
        outcomes.join(counts, "payload_id", "left").select(
            "payload_id",
            "ticker",
            "status",
            F.when(success, F.col("entries")).otherwise(F.lit(0)).cast("bigint").alias("rows_ingested"),
            F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("bigint").alias("rows_inserted"),
        ).write.mode("overwrite").parquet(summary_dir)
    staged = spark.read.schema(STAGED_SCHEMA).parquet(inserts_dir)
    store.insert(table, staged.select(*KEY, *PRICES, "volume"))
    return spark.read.parquet(summary_dir)
