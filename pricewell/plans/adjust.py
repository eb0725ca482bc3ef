"""Stored closes on one price basis.

Older bars may have been stored before a split, so the step between two stored
closes is not always a return.  A download is consistent in itself.  The step
between neighbouring bars is therefore taken from the newest good download that
holds both, and from the stored closes only where there is none.  From the last bar
backwards, the steps give each close on the last one's basis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators.landed import prepare_landed
from pricewell.plans.ingest import SUCCESS, batch_outcomes


def download_steps(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """(ticker, date, from_download, ratio): the newest download's step from each stored bar to the next one.

    A downloaded close is sent to both steps that it may belong to, so no two rows of a ticker are compared.
    """
    prepared = prepare_landed(landed)
    good = batch_outcomes(prepared).where(F.col("status") == SUCCESS).select("batch_id", F.col("fetched_at").alias("fetched"))
    first = prepared.join(good, "batch_id").groupBy("ticker", "batch_id", "fetched", "date").agg(F.min_by("close", "row_no").cast("double").alias("close"))
    in_order = Window.partitionBy("ticker").orderBy("date")
    neighbours = stored.select("ticker", "date", F.lag("date").over(in_order).alias("before"))
    none = F.lit(None).cast("double")
    parts = F.explode(
        F.array(
            F.struct(F.col("date").alias("date"), F.col("close").alias("earlier"), none.alias("later")),
            F.struct(F.col("before").alias("date"), none.alias("earlier"), F.col("close").alias("later")),
        )
    )
    sides = first.join(neighbours, ["ticker", "date"]).select("ticker", "batch_id", "fetched", parts.alias("p")).where("p.date IS NOT NULL")
    both = sides.groupBy("ticker", "p.date", "batch_id", "fetched").agg((F.max("p.earlier") / F.max("p.later")).alias("ratio")).where("ratio IS NOT NULL")
    newest = both.groupBy("ticker", "date").agg(F.max(F.struct("fetched", "batch_id", "ratio")).alias("n"))
    return newest.select("ticker", "date", F.col("n.batch_id").alias("from_download"), "n.ratio")


def adjusted_closes(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per stored bar with its close, the close on the last bar's basis, and the download that gave the step to the next bar."""
    in_order = Window.partitionBy("ticker").orderBy("date")
    own = F.col("close").cast("double") / F.lead("close").over(in_order).cast("double")
    steps = stored.select("ticker", "date", "close", own.alias("own")).join(download_steps(landed, stored), ["ticker", "date"], "left")
    backwards = Window.partitionBy("ticker").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    step = F.coalesce("ratio", "own", F.lit(1.0))  # the last bar has none
    adjusted = F.first(F.col("close").cast("double")).over(backwards) * F.product(step).over(backwards)
    return steps.select("ticker", "date", "close", adjusted.alias("adjusted_close"), "from_download")
