"""Latency percentiles from small stored summaries.

Each service, path and hour is summed up once by a quantile sketch of its
latencies.  Sketches of different hours can be merged, so percentiles over any
span of hours come from the stored summaries, without reading a request again.

A sketch of this size places a percentile within about 0.2 % of the requests.
Up to some thousand requests it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions.values import utc_date
from pricewell.sources.store import TableStore

SKETCH_SIZE = 2_000
SKETCHES = "latency_sketches"
SKETCH_SCHEMA = (
    T.StructType().add("hour", T.TimestampType()).add("service", T.StringType()).add("path", T.StringType()).add("requests", T.LongType()).add("sketch", T.BinaryType())
)
SKETCH_KEY = ["hour", "service", "path"]


def hourly_latencies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Number and sketch of the latencies (in microseconds) of answered requests by hour received, service and path."""
    answered = requests.join(replies.select("seq", "replied_at"), "seq")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    latency = F.unix_micros("replied_at") - F.unix_micros("received_at")
    return answered.groupBy(hour.alias("hour"), "service", "path").agg(
        F.count(F.lit(1)).alias("requests"), F.kll_sketch_agg_bigint(latency, SKETCH_SIZE).alias("sketch")
    )


def store_latencies(store: TableStore, requests: DataFrame, replies: DataFrame) -> None:
    """Summarise the hours after the last stored one, and add them; stored summaries stay as they are.

    Call it when the hours to add are over and their replies are in.
    """
    newest = store.read(SKETCHES, SKETCH_SCHEMA).agg(F.max("hour")).first()[0]
    if newest is not None:
        after = F.lit(newest) + F.expr("INTERVAL 1 HOUR")
        requests, replies = requests.where(F.col("received_at") >= after), replies.where(F.col("replied_at") >= after)
    store.insert(SKETCHES, hourly_latencies(requests, replies), SKETCH_KEY)


def latency_percentiles_by_week(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Requests and latency percentiles (in milliseconds) of the ``days`` up to each day with requests, by service and path."""
    merged = [F.sum("requests").alias("requests"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")]
    daily = sketches.groupBy("service", "path", utc_date("hour").alias("day")).agg(*merged)
    until = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    spans = daily.select("service", "path", "requests", "sketch", until.alias("day")).groupBy("service", "path", "day").agg(*merged)
    percentile = lambda q: (F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)) / 1000).alias(f"p{round(100 * q)}")
    return spans.join(daily.select("service", "path", "day"), ["service", "path", "day"], "left_semi").select(
        "service", "path", "day", "requests", percentile(0.5), percentile(0.95)
    )
