"""Recommendation answers for a stream of requests.

Requests arrive as files; each micro-batch is joined to the distinct stored
tickers and answered exactly as the batch job does.  The stored bars are a
static table for the stream, so their distinct tickers are materialised once
when the stream starts (a reliable checkpoint in the shared checkpoint
folder) and each micro-batch joins against that small table instead of
rescanning the bars.  The
Parquet file sink and its checkpoint make the output exactly-once: after a
restart every request still appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewell.plans.recommend import recommend
from pricewell.schema import REQUEST_SCHEMA


def recommendation_stream(spark: SparkSession, source_dir: str, bars: DataFrame, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of answers to the requests landing in ``source_dir``."""
    reqs = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    known = bars.select("ticker").distinct().checkpoint(eager=True)
    return recommend(reqs, known).drop("received_at")


def run_recommendation_stream(
    spark: SparkSession,
    source_dir: str,
    bars: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream into a Parquet folder; ``available_now`` processes what has landed, then stops."""
    writer = (
        recommendation_stream(spark, source_dir, bars, files_per_batch)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
