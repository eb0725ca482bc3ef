"""Analytics over the request table: daily activity, active model, data windows.

Two as-of lookups are answered without range joins or single-task windows:

* The active model version at a request time: activation intervals are
  spread over the UTC days they cover, so the lookup is an equi-join on day
  plus an interval condition.  The interval table has about one row per day
  of history, and a hot day on the request side is split by adaptive skew-join
  handling, since the other side holds only that day's few intervals.
* The latest stored bar on or before a day: the forward-filled calendar holds,
  for every ticker and day in its span, the bar in force, so the lookup is an
  equi-join on (ticker, day) against a table with one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.tickers import normalize_ticker
from pricewell.functions.values import utc_date
from pricewell.operators.fill import one_day
from pricewell.operators.features import FEATURES

ACTIVATING = ["activate", "rollback"]


def activation_intervals(releases: DataFrame) -> DataFrame:
    """[valid_from, valid_to) of each activating event; valid_to is null for the one in force.

    The registry gains a few rows per deployment, so ordering it in one
    window is cheap; ties in time go to the larger release_id.
    """
    acts = releases.where(F.col("action").isin(ACTIVATING)).select("release_id", "released_at", "model_version")
    w = Window.orderBy("released_at", "release_id")
    return acts.select(
        F.col("released_at").alias("valid_from"),
        F.lead("released_at").over(w).alias("valid_to"),
        F.col("model_version").alias("version"),
    )


def shadow_intervals(releases: DataFrame) -> DataFrame:
    """[valid_from, valid_to) of each shadow version: the latest registered one without any later event yet.

    The answer only changes when an event arrives, so it is worked out once
    per event time, by joins within the registry.
    """
    events = releases.select("release_id", "released_at", "model_version", "action")
    times = events.select(F.col("released_at").alias("valid_from")).distinct()
    past = F.col("released_at") <= F.col("valid_from")
    used = times.join(events.where(F.col("action").isin("activate", "rollback", "retire")), past)
    waiting = times.join(events.where(F.col("action") == "register"), past).join(
        used.select("valid_from", "model_version").distinct(), ["valid_from", "model_version"], "left_anti"
    )
    latest = waiting.groupBy("valid_from").agg(
        F.max_by("model_version", F.struct("released_at", "release_id")).alias("version")
    )
    return times.join(latest, "valid_from", "left").select(
        "valid_from", F.lead("valid_from").over(Window.orderBy("valid_from")).alias("valid_to"), "version"
    )


def version_in_force(requests: DataFrame, intervals: DataFrame, name: str, ts: str = "received_at") -> DataFrame:
    """Add column ``name``: the version whose interval holds each request's time (null if none does)."""
    last_day = requests.agg(F.max(utc_date(ts))).first()[0]
    open_end = F.coalesce(utc_date("valid_to"), F.lit(last_day).cast("date"))
    spread = intervals.select(
        "valid_from",
        "valid_to",
        F.col("version").alias(name),
        F.explode(F.sequence(utc_date("valid_from"), F.greatest(utc_date("valid_from"), open_end), one_day())).alias("_day"),
    )
    reqs = requests.withColumn("_day", utc_date(ts))
    cond = (
        (reqs["_day"] == spread["_day"])
        & (reqs[ts] >= spread["valid_from"])
        & (spread["valid_to"].isNull() | (reqs[ts] < spread["valid_to"]))
    )
    return reqs.join(spread, cond, "left").select(*[reqs[c] for c in requests.columns], spread[name])


def active_model_at(requests: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``active_version``: the version in force at each request's time (null before the first)."""
    return version_in_force(requests, activation_intervals(releases), "active_version")


def approx_distinct_tickers_per_day(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Requests per UTC day and an estimate of its distinct non-blank tickers (HyperLogLog++)."""
    return requests.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct(normalize_ticker("ticker"), rsd).alias("tickers"),
    )


def top_requested_tickers(requests: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most requested tickers of each UTC day; ties by ticker in binary order.

    Counting first (map-side combined) leaves one row per (day, ticker), so
    the ranking window holds at most a day's distinct tickers.
    """
    counts = (
        requests.select(utc_date("received_at").alias("day"), normalize_ticker("ticker").alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .groupBy("day", "ticker")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("ticker"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "ticker", "requests")


def bar_in_force(bars: DataFrame) -> DataFrame:
    """For each ticker and calendar day in its span: the latest bar's date and the bars so far."""
    w = Window.partitionBy("ticker").orderBy("date")
    numbered = bars.select("ticker", "date", F.row_number().over(w).alias("bars_so_far"), F.lead("date").over(w).alias("_next"))
    end = F.greatest(F.col("date"), F.coalesce(F.date_sub("_next", 1), F.col("date")))
    return numbered.select(
        "ticker",
        F.explode(F.sequence(F.col("date"), end, one_day())).alias("day"),
        F.col("date").alias("bar_date"),
        "bars_so_far",
    )


def latest_bar_asof(requests: DataFrame, bars: DataFrame, day: str) -> DataFrame:
    """Add ``bar_date`` (latest bar on or before ``day``, else null), ``bars_so_far`` and ``first_date``.

    Only the tickers that requests name are spread over their calendar days.
    """
    bars = bars.join(requests.select(F.col("ticker").alias("_asked")).distinct(), F.col("ticker") == F.col("_asked"), "left_semi")
    spans = bars.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_bars")
    )
    inside = bar_in_force(bars).withColumnRenamed("day", day)
    j = requests.join(spans, "ticker", "left").join(inside, ["ticker", day], "left")
    after = F.col(day) > F.col("last_date")
    return j.select(
        *requests.columns,
        "first_date",
        F.when(after, F.col("last_date")).otherwise(F.col("bar_date")).alias("bar_date"),
        F.when(after, F.col("n_bars")).otherwise(F.coalesce(F.col("bars_so_far"), F.lit(0))).cast("bigint").alias("bars_so_far"),
    )


def request_data_window(known_requests: DataFrame, bars: DataFrame) -> DataFrame:
    """The stored bars a recommendation could have used: its ticker's bars up to the request's UTC day."""
    reqs = known_requests.select("seq", "ticker", utc_date("received_at").alias("_day"))
    j = latest_bar_asof(reqs, bars, "_day")
    has = F.col("bar_date").isNotNull()
    return j.select(
        "seq",
        "ticker",
        F.when(has, F.col("first_date")).alias("window_start"),
        F.col("bar_date").alias("window_end"),
        F.when(has, F.col("bars_so_far")).otherwise(F.lit(0)).cast("bigint").alias("bars"),
    )


def point_in_time_features(known_requests: DataFrame, bars: DataFrame, features: DataFrame) -> DataFrame:
    """Features of the latest bar strictly before each request's UTC day."""
    reqs = known_requests.select("seq", "ticker", F.date_sub(utc_date("received_at"), 1).alias("_day"))
    j = latest_bar_asof(reqs, bars, "_day").withColumnRenamed("bar_date", "feature_date")
    feats = features.select("ticker", F.col("date").alias("feature_date"), *FEATURES)
    return j.join(feats, ["ticker", "feature_date"], "left").select("seq", "ticker", "feature_date", *FEATURES)
