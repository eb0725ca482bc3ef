"""Daily calendars and forward fill of stored bars.

Two routes give the same gap-free daily series:

* :func:`forward_fill` (the production route) takes each bar's next bar date
  with ``lead`` and explodes the bar over ``date .. next - 1``; the last bar
  covers only itself.  One scan, one exchange (hash on ticker), and only the
  stored bars enter the window.
* :func:`ticker_date_bounds` -> :func:`daily_calendar` ->
  :func:`calendar_left_join` -> :func:`fill_groups` -> :func:`carry_first_value`
  builds the calendar first, joins the bars to it, numbers fill groups with a
  running count and copies each group's opening bar.  It is kept as public
  operators because the intermediate results locate gaps, and it cross-checks
  the production route.

Windows partition by ticker.  (ticker, date) is the table's key, so a
ticker's partition holds at most one row per calendar day; even the hottest
ticker stays a few thousand rows, whatever the table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.schema import VALUES

def one_day():
    """A one-day calendar step for ``sequence`` over dates."""
    return F.expr("INTERVAL 1 DAY")


def _by_ticker(ticker: str = "ticker", date: str = "date"):
    return Window.partitionBy(ticker).orderBy(date)


def forward_fill(bars: DataFrame, ticker: str = "ticker", date: str = "date", values: list[str] | None = None) -> DataFrame:
    """Every calendar day from each ticker's first to last bar, carrying the latest bar forward.

    Values (volume included) are copied unchanged; nothing is back-filled or
    carried past the last bar, and there is no gap limit.
    """
    values = values or VALUES
    nxt = F.lead(date).over(_by_ticker(ticker, date))
    spans = bars.select(ticker, date, *values, nxt.alias("_next"))
    end = F.greatest(F.col(date), F.coalesce(F.date_sub("_next", 1), F.col(date)))
    return spans.select(
        ticker,
        F.explode(F.sequence(F.col(date), end, one_day())).alias(date),
        *values,
    )


def ticker_date_bounds(bars: DataFrame) -> DataFrame:
    """First and last stored date of each ticker."""
    return bars.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def daily_calendar(bars: DataFrame) -> DataFrame:
    """One row per ticker and calendar day between its first and last date, inclusive."""
    return ticker_date_bounds(bars).select(
        "ticker", F.explode(F.sequence("first_date", "last_date", one_day())).alias("date")
    )


def calendar_left_join(bars: DataFrame) -> DataFrame:
    """The daily calendar with each day's stored bar, or nulls on gap days."""
    return daily_calendar(bars).join(bars.select("ticker", "date", *VALUES), ["ticker", "date"], "left")


def fill_groups(bars: DataFrame, keep_values: bool = False) -> DataFrame:
    """Calendar days numbered so that a bar and the gap days after it share ``grp``."""
    joined = calendar_left_join(bars)
    grp = F.count("close").over(_by_ticker().rangeBetween(Window.unboundedPreceding, Window.currentRow))
    cols = ["ticker", "date"] + (VALUES if keep_values else [])
    return joined.select(*cols, grp.alias("grp"))


def carry_first_value(bars: DataFrame) -> DataFrame:
    """Each fill group's opening bar copied to its gap days: the forward-filled series."""
    w = Window.partitionBy("ticker", "grp").orderBy("date")
    grouped = fill_groups(bars, keep_values=True)
    return grouped.select("ticker", "date", *[F.first(c).over(w).alias(c) for c in VALUES])


def gap_report(bars: DataFrame) -> DataFrame:
    """Per ticker: span, bar count, missing calendar days and the longest run of them."""
    nxt = F.lead("date").over(_by_ticker())
    gaps = bars.select("ticker", "date", (F.datediff(nxt, F.col("date")) - 1).alias("_gap"))
    agg = gaps.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"),
    )
    calendar_days = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return agg.select(
        "ticker",
        "first_date",
        "last_date",
        calendar_days.alias("calendar_days"),
        "bars",
        (calendar_days - F.col("bars")).alias("missing_days"),
        F.col("longest_gap").cast("bigint").alias("longest_gap"),
    )


def upsert_count(bars: DataFrame) -> DataFrame:
    """Rows the forward fill upserts: the sum of each ticker's calendar span; 0 when empty."""
    spans = ticker_date_bounds(bars).select((F.datediff("last_date", "first_date") + 1).alias("days"))
    return spans.agg(F.coalesce(F.sum("days"), F.lit(0)).cast("bigint").alias("rows_upserted")).select(
        F.lit("success").alias("status"), "rows_upserted"
    )
