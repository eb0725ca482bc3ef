"""A Markov regime model that is retrained each month from the new bars and what was stored before.

A bar's regime follows from its features.  The model says how often one regime led
to another from bar to bar, over all tickers.  These are counts, so a month's
version is the version before it plus the month's own transitions.  Each version is
kept with its counts and never changed.  Beside it lie the last bars of every
ticker, which the features of the next month's first bars reach back to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions.hmm import REGIMES
from pricewell.operators.features import rolling_features
from pricewell.sources.store import TableStore

VERSIONS = "markov_versions"
VERSION_SCHEMA = T.StructType([T.StructField("month", T.DateType()), T.StructField("regime", T.StringType()), *[T.StructField(r, T.LongType()) for r in REGIMES]])
BAR_SCHEMA = "ticker string, date date, close decimal(12,4)"
#: The regime of a bar rests on 20 returns, so on this many bars.
BARS_NEEDED = 21


def transitions(bars: DataFrame) -> DataFrame:
    """(month, regime, next) of each step between neighbouring bars that both have a regime."""
    spread = F.col("volatility_20d") * F.sqrt(F.lit(14.0))
    regime = F.when(F.col("momentum_14d") > spread, "bull").when(F.col("momentum_14d") < -spread, "bear").when((spread + F.col("momentum_14d")).isNotNull(), "sideways")
    in_order = Window.partitionBy("ticker").orderBy("date")
    steps = rolling_features(bars).select("ticker", "date", regime.alias("regime")).select(
        F.trunc(F.lead("date").over(in_order), "month").alias("month"), "regime", F.lead("regime").over(in_order).alias("next")
    )
    return steps.dropna()


def retrain(store: TableStore, bars: DataFrame) -> None:
    """Add a version for each month with transitions after the newest stored one; of ``bars``, only later ones are read.

    Call it when the months to add are over: a stored month takes no more bars.
    """
    spark, known = store.spark, store.read(VERSIONS, VERSION_SCHEMA)
    newest: dt.date | None = known.agg(F.max("month")).first()[0]
    recent = lambda month: f"{store.root}/recent_bars/through={month}"
    bars = bars.select("ticker", "date", "close")
    if newest is not None:
        bars = bars.where(F.col("date") > F.last_day(F.lit(newest))).unionByName(spark.read.schema(BAR_SCHEMA).parquet(recent(newest)))
        known = known.where(F.col("month") == F.lit(newest))

    found = transitions(bars)
    if newest is not None:
        found = found.where(F.col("month") > F.lit(newest))
    # One row per month and regime, also where the regime was not left in that month.
    counted = found.groupBy("month").agg(*[F.count_if((F.col("regime") == a) & (F.col("next") == b)).alias(f"{a}_{b}") for a in REGIMES for b in REGIMES])
    rows = F.explode(F.array(*[F.struct(F.lit(a).alias("regime"), *[F.col(f"{a}_{b}").alias(b) for b in REGIMES]) for a in REGIMES]))
    monthly = counted.select("month", rows.alias("r")).select("month", "r.*")
    so_far = Window.partitionBy("regime").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    summed = known.unionByName(monthly).select("month", "regime", *[F.sum(r).over(so_far).alias(r) for r in REGIMES])
    staged = f"{store.root}/new_versions"
    summed.join(F.broadcast(known.select("month").distinct()), "month", "left_anti").write.mode("overwrite").parquet(staged)
    new = spark.read.schema(VERSION_SCHEMA).parquet(staged)

    last = new.agg(F.max("month")).first()[0]
    if last is not None:
        latest = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date")))
        kept = bars.where(F.col("date") <= F.last_day(F.lit(last))).withColumn("n", latest).where(F.col("n") <= BARS_NEEDED)
        kept.drop("n").write.mode("overwrite").parquet(recent(last))
        store.insert(VERSIONS, new, ["month", "regime"])


def versions(store: TableStore) -> DataFrame:
    """Per version and regime left by then: the number of transitions and the share of each next regime."""
    total = sum(F.col(r) for r in REGIMES)
    shares = [(F.col(r) / total).alias(f"to_{r}") for r in REGIMES]
    return store.read(VERSIONS, VERSION_SCHEMA).where(total > 0).select("month", "regime", total.alias("transitions"), *shares)
