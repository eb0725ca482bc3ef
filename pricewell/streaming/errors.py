"""Hourly event and server-error counts per service while log lines stream in.

Event time is ``logged_at``.  The watermark trails the newest line by the
allowed lateness, so a line collected up to that late still counts.  Repeats
(same service, logged_at and text) are dropped with state keyed on the event
time, which the watermark evicts.  In append mode each hourly window is
emitted once, with its final counts, after the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewell.functions.json import from_first_brace, is_one_object, wrapped_parse
from pricewell.schema import LOG_SCHEMA
from pricewell.sources.logs import INGESTION_FAILURE_PREFIX


def windowed_error_counts(lines: DataFrame, lateness: str = "36 hours", width: str = "1 hour") -> DataFrame:
    """Final per-window counts of events and server errors per service."""
    deduped = lines.withWatermark("logged_at", lateness).dropDuplicates(["service", "logged_at", "line"])
    base = ["logged_at", "service", "line"]
    text = deduped.select(*base, from_first_brace(F.col("line")).alias("_text"))
    wrapped = text.select(*base, "_text", wrapped_parse(F.col("_text"), "struct<status_code:string>").alias("_w"))
    ok = is_one_object(F.col("_text"), F.col("_w"))
    status = F.col("_w")[0]["status_code"].try_cast("int")
    failure = ~ok & F.col("line").startswith(INGESTION_FAILURE_PREFIX)
    events = wrapped.select(
        "logged_at",
        F.when(failure, F.lit("ingestion")).otherwise(F.col("service")).alias("service"),
        F.when(failure, F.lit(500)).when(ok, status).alias("status_code"),
    ).where(F.col("status_code").isNotNull())
    agg = events.groupBy(F.window("logged_at", width).alias("w"), "service").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("status_code") >= 500, F.lit(1))).alias("server_errors"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "service", "events", "server_errors")


def run_error_rate_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: str = "36 hours",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the windowed count stream into a Parquet folder."""
    lines = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (
        windowed_error_counts(lines, lateness)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
