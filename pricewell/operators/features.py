"""Price features per ticker over stored bars (trading rows, no filled days).

All windows partition by ticker and order by date.  (ticker, date) is the
table's key, so a ticker's partition holds at most one row per calendar day
and stays small whatever the table's size.  Only the current and earlier bars
enter each value, so nothing leaks from the future.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators.ranking import global_rank

FEATURES = ["return_5d", "volatility_20d", "momentum_14d"]


def _w():
    return Window.partitionBy("ticker").orderBy("date")


def _close() -> Column:
    return F.col("close").cast("double")


def daily_returns(bars: DataFrame) -> DataFrame:
    """Simple return between consecutive stored bars (gaps are spanned, not filled)."""
    w = _w()
    out = bars.select(
        "ticker",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        (_close() / F.lag(_close()).over(w) - 1).alias("ret"),
    )
    return out.where(F.col("prev_date").isNotNull())


def rolling_features(bars: DataFrame) -> DataFrame:
    """return_5d, volatility_20d (sample std of the last 20 daily returns) and momentum_14d per bar."""
    w = _w()
    ret = _close() / F.lag(_close()).over(w) - 1
    with_ret = bars.select("ticker", "date", _close().alias("close"), ret.alias("ret"))
    last20 = w.rowsBetween(-19, 0)
    vol = F.when(F.count("ret").over(last20) == 20, F.stddev_samp("ret").over(last20))
    return with_ret.select(
        "ticker",
        "date",
        (F.col("close") / F.lag("close", 5).over(w) - 1).alias("return_5d"),
        vol.alias("volatility_20d"),
        (F.col("close") / F.lag("close", 14).over(w) - 1).alias("momentum_14d"),
    )


def _signals(bars: DataFrame, short: int, long: int) -> DataFrame:
    """Per bar: close, both moving averages (``_s``, ``_l``) and the sign of their difference."""
    w = _w()

    def sma(n: int) -> Column:
        frame = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count("close").over(frame) == n, F.avg("close").over(frame))

    smas = bars.select("ticker", "date", _close().alias("close"), sma(short).alias("_s"), sma(long).alias("_l"))
    signal = F.when(F.col("_s").isNotNull() & F.col("_l").isNotNull(), F.signum(F.col("_s") - F.col("_l")).cast("int"))
    return smas.withColumn("signal", signal)


def ma_crossover_signal(bars: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Short and long simple moving averages of close, their sign, and the bars where it flips."""
    w = _w()
    with_sig = _signals(bars, short, long)
    prev = F.last("signal", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    crossed = F.coalesce(F.col("signal").isNotNull() & prev.isNotNull() & (F.col("signal") != prev), F.lit(False))
    return with_sig.select(
        "ticker",
        "date",
        F.col("_s").cast("double").alias("sma_short"),
        F.col("_l").cast("double").alias("sma_long"),
        "signal",
        crossed.alias("crossed"),
    )


def backtest_ma_crossover(bars: DataFrame, short: int = 20, long: int = 50) -> DataFrame:
    """Long-only backtest of the crossover signal, trading on the previous bar's signal.

    Equity is the running product of (1 + position * return), taken as the
    exponential of a running sum of logs so that it stays a window aggregate.
    """
    w = _w()
    rows = _signals(bars, short, long)
    r = F.col("close") / F.lag("close").over(w) - 1
    pos = F.when(F.lag("signal").over(w) == 1, F.lit(1)).otherwise(F.lit(0))
    step = rows.select("ticker", "date", r.alias("r"), pos.alias("pos"))
    growth = F.coalesce(F.log1p(F.col("pos") * F.col("r")), F.lit(0.0))
    run = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    eq = step.withColumn("equity", F.exp(F.sum(growth).over(run)))
    dd = eq.withColumn("dd", 1 - F.col("equity") / F.greatest(F.max("equity").over(run), F.lit(1.0)))
    invested = F.col("r").isNotNull() & (F.col("pos") == 1)
    agg = dd.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(invested, F.lit(1))).alias("invested_bars"),
        F.max_by("equity", "date").alias("_final"),
        F.count(F.when(invested & (F.col("r") > 0), F.lit(1))).alias("_hits"),
        F.max("dd").alias("max_drawdown"),
    )
    return agg.where(F.col("bars") >= 2).select(
        "ticker",
        "bars",
        "invested_bars",
        (F.col("_final") - 1).alias("total_return"),
        F.when(F.col("invested_bars") > 0, F.col("_hits") / F.col("invested_bars")).alias("hit_rate"),
        F.greatest(F.col("max_drawdown"), F.lit(0.0)).alias("max_drawdown"),
    )


def return_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-ticker 1%, 5% and 50% daily-return quantiles; rank error 1/accuracy of the count."""
    q = F.percentile_approx("ret", [0.01, 0.05, 0.5], accuracy)
    agg = daily_returns(bars).groupBy("ticker").agg(F.count(F.lit(1)).alias("returns"), q.alias("_q"))
    return agg.select("ticker", "returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q01", "q05", "q50"])])


def feature_drift_psi(features: DataFrame, reference_year: int = 2025, current_year: int = 2026, bins: int = 10) -> DataFrame:
    """Population stability index of each feature, current year against reference-year deciles.

    Cut points are exact order statistics of the reference values (rank
    ceil(k*n/bins)), found with a distributed global rank; the cut table has
    bins - 1 rows per feature, so it is broadcast.
    """
    year = F.year("date")
    # Staged, as the reference rows are ranked before all rows are put into bins.
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])).alias("f")
    long = (
        features.where(year.isin(reference_year, current_year))
        .select((year == reference_year).alias("reference"), values)
        .select("reference", "f.feature", "f.value")
        .where(F.col("value").isNotNull())
        .checkpoint()
    )
    ref = long.where("reference").select("feature", "value")
    n_ref = ref.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    ks = F.array(*[F.lit(k) for k in range(1, bins)])
    wanted = n_ref.select(
        "feature",
        F.explode(F.transform(ks, lambda k: F.struct(k.alias("k"), F.ceil(k * F.col("n") / F.lit(bins)).alias("rk")))).alias("s"),
    ).select("feature", "s.k", "s.rk")
    ranked = global_rank(ref, ["value"], group=["feature"], name="rk")
    cut_rows = ranked.join(F.broadcast(wanted.select("feature", "rk").distinct()), ["feature", "rk"])
    cut_arr = (
        wanted.join(cut_rows, ["feature", "rk"])
        .groupBy("feature")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("k", "value"))), lambda s: s["value"]).alias("cuts"))
    )
    bin_of = sum(F.when(F.col("value") > F.col("cuts")[i], F.lit(1)).otherwise(F.lit(0)) for i in range(bins - 1))

    counts = long.join(F.broadcast(cut_arr), "feature", "left").groupBy("feature", bin_of.alias("bin")).agg(
        F.count_if("reference").alias("ref_n"), F.count_if(~F.col("reference")).alias("cur_n")
    )
    totals = counts.groupBy("feature").agg(F.sum("ref_n").alias("reference_rows"), F.sum("cur_n").alias("current_rows"))
    # A bin without rows on either side adds nothing, so it may be missing here.
    ri = F.greatest(F.try_divide("ref_n", "reference_rows"), F.lit(0.0001))
    si = F.greatest(F.try_divide("cur_n", "current_rows"), F.lit(0.0001))
    drift = counts.join(totals, "feature").groupBy("feature").agg(F.sum((si - ri) * F.log(si / ri)).alias("psi"))
    names = features.sparkSession.createDataFrame([(f,) for f in FEATURES], "feature string")
    return names.join(totals, "feature", "left").join(drift, "feature", "left").select(
        "feature",
        F.coalesce("reference_rows", F.lit(0)).cast("bigint").alias("reference_rows"),
        F.coalesce("current_rows", F.lit(0)).cast("bigint").alias("current_rows"),
        F.when((F.col("reference_rows") > 0) & (F.col("current_rows") > 0), F.col("psi")).alias("psi"),
    )
