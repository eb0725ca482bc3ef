"""Filter interaction audit: what each quality filter removes, for every order in which five filters can run.

Which document a filter gets to remove depends on the filters before it.  The
audit reads each text once and keeps the set of filters that it fails (its
mask).  All 120 orders then follow from the number of documents per mask.

The orders are numbered alphabetically (their Lehmer rank), so orders that begin
alike are neighbours.  A document goes at the first filter of its mask; it is
removed at step s by all orders that begin with s - 1 filters outside the mask
and one inside, which is one interval of ranks for each such beginning.  Adding a
mask's documents at each interval's start, taking them away at its end, and
summing along the ranks gives all orders at once.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = "[#$%&*|]"
COPY = 1 << FILTERS.index("E")

SPACE = "[\\x20\\x09-\\x0D]+"
COUNTS = ["documents", "good", "toxic"]


def text_mask(text: Column) -> Column:
    """Bits of the filters A to D that a text fails: few words, few different words, capitals, symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    sizes = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    failed = [
        sizes["all"] < MIN_WORDS,
        100 * sizes["distinct"] < MIN_DISTINCT_PERCENT * sizes["all"],
        100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failed)), F.lit(0))


def mask_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, mask, documents, good, toxic) for each set of filters that documents of a part fail.

    Filter E fails copies of a text under a smaller id.  All rows of a text are
    first counted as copies; then those with its smallest id are moved to the
    mask without E.  So no row has to find its text's other rows again.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # A row without an id has no smaller one: it is no copy, and its text is not looked up.
    digest = F.when(F.col("doc_id").isNotNull(), F.unhex(F.sha2(text, 256)))
    read = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), digest.alias("digest"), text_mask(text).alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = read.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kind = ["part", "mask", "good", "toxic"]
    by_id = marked.groupBy("doc_id", "digest", *kind).agg(F.count(F.lit(1)).alias("n"))
    by_text = by_id.groupBy("digest", *kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    own = by_text.where("digest IS NULL").select(*kind, "n")
    copies = by_text.where("digest IS NOT NULL").select(*kind, "n", "first", "digest")
    firsts = copies.groupBy("digest").agg(F.min(F.struct("first", *kind)).alias("f")).select("f.*").select(*kind, F.col("first.n").alias("n"))
    as_copy = lambda rows, n: rows.select("part", (F.col("mask") + COPY).alias("mask"), "good", "toxic", n.alias("n"))
    moved = as_copy(copies, F.col("n")).union(as_copy(firsts, -F.col("n"))).union(firsts).union(own)
    total = [F.sum("n"), F.sum(F.col("n") * F.col("good")), F.sum(F.col("n") * F.col("toxic"))]
    return moved.groupBy("part", "mask").agg(*[t.alias(c) for t, c in zip(total, COUNTS, strict=True)])


def removal_intervals() -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, rank after the last) of the orders that remove a document of that mask at that step."""
    found = []
    for mask in range(1, 1 << len(FILTERS)):
        inside = {f for bit, f in enumerate(FILTERS) if mask >> bit & 1}
        for step in range(1, len(FILTERS) + 1):
            width = factorial(len(FILTERS) - step)
            for rank in range(0, len(ORDERS), width):
                *before, now = ORDERS[rank][:step]
                if now in inside and not inside.intersection(before):
                    found.append((mask, step, rank, rank + width))
    return found


def audit_orders(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of :func:`mask_counts`."""
    spark = counts.sparkSession
    intervals = F.broadcast(spark.createDataFrame(removal_intervals(), "mask int, step int, start int, end int"))
    ends = F.explode(F.array(F.struct(F.col("start").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign"))))
    changes = counts.join(intervals, "mask").select("part", "step", ends.alias("at"), *COUNTS)
    changes = changes.select("part", "step", "at.rank", *[(F.col(c) * F.col("at.sign")).alias(c) for c in COUNTS])

    failing = lambda bit: F.sum(F.when(F.col("mask").bitwiseAND(1 << bit) > 0, F.col("documents")).otherwise(0))
    alone = lambda bit: F.sum(F.when(F.col("mask") == 1 << bit, F.col("documents")).otherwise(0))
    totals = counts.groupBy("part").agg(
        F.sum("documents").alias("total"),
        F.array(*[failing(bit) for bit in range(len(FILTERS))]).alias("failing"),
        F.array(*[alone(bit) for bit in range(len(FILTERS))]).alias("alone"),
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    ranks = F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))).alias("rank")
    grid = totals.select("part", steps).select("part", "step", ranks, *[F.lit(0).cast("long").alias(c) for c in COUNTS])
    along = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    summed = changes.union(grid).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])
    removed = summed.select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in COUNTS]).where(F.col("rank") < len(ORDERS))

    order = F.element_at(F.array(*map(F.lit, ORDERS)), F.col("rank") + 1)
    named = removed.withColumn("filter_order", order).withColumn("filter", F.substr("filter_order", F.col("step"), F.lit(1)))
    bit = F.instr(F.lit(FILTERS), F.col("filter"))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    of_filter = Window.partitionBy("part", "filter")
    return named.join(totals, "part").select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.sum("documents").over(so_far)).alias("kept"),
        F.col("documents").alias("removed"),
        (F.element_at("failing", bit) - F.col("documents")).alias("redundant"),
        F.element_at("alone", bit).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("documents").over(of_filter).alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Audit the five filters over ``docs`` for each value of column ``part``.

    A null text is empty, and a null part is the empty string.  Documents without
    a label count as neither good nor toxic.  Rows that repeat an id within a part
    count each, and none of them is a copy of the others; an id that recurs in
    another part counts as a copy there.  No documents give no rows.
    """
    return audit_orders(mask_counts(docs, labels, part))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the filters over every document of ``documents``."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
