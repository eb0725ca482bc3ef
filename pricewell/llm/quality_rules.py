"""Quality rules: word and symbol counts per document, and lines that recur across a host's documents.

A line that many different documents of one host carry (a banner, a menu, a
footer) says nothing about any of them.  Lines are hashed after trimming and
lower-casing; per host, the distinct documents of each line are counted, and
lines above the limit are removed.  A document that loses more than half of its
characters is depleted and is rejected.

Copies of a text count as one document.  Near copies are told by a sketch, the
eight smallest hashes of three-word windows: a line is not frequent while most of
its documents share their sketches, as documents that agree in over nine tenths do.
Otherwise a page copied a thousand times would make all of its own lines frequent
and vanish altogether.

Everything runs in built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.workspace import new_workspace

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is frequent in this many distinct documents of its host, whatever the host's size ...
MIN_LINE_DOCUMENTS = 10
#: ... if they have at least this many different sketches per document.
MIN_SKETCH_SHARE = 0.5
SKETCH_SIZE = 8
#: A document is depleted when frequent lines hold more than this share of the characters in its lines.
MAX_LOST_SHARE = 0.5

SPACE = "[\\x20\\x09-\\x0D]+"
SPACES = " \t\n\x0b\f\r"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def line_key(host: Column, line: Column) -> Column:
    """Hash of a host's line, equal for lines that differ in case or outer white space only."""
    return F.xxhash64(host, F.lower(F.trim(line, F.lit(SPACES))))


def _windows(words: Column) -> Column:
    """Hash of each run of three words, in order."""
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    return F.when(F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)).otherwise(
        F.array().cast("array<bigint>")
    )


def _repeated_words(windows: Column) -> Column:
    """Number of words inside windows that occur twice or more.

    Each window's position takes the low bits of its hash, as many as the text
    needs; once sorted, equal windows are neighbours.
    """
    room = F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(F.size(windows) + 1)).cast("int"))

    def starts(low: Column) -> Column:
        packed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(low)) + i))
        alike = lambda x, y: F.coalesce(x.bitwiseXOR(y) <= low, F.lit(False)) & (x.bitwiseXOR(y) >= 0)
        repeated = bind(packed, lambda w: F.filter(w, lambda x, i: alike(x, F.get(w, i + 1)) | alike(x, F.get(w, i - 1))))
        return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))

    zero = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
    step = lambda acc, p: F.struct(p.alias("last"), (acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n"))
    counted = F.aggregate(bind(room - 1, starts), zero, step, lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(counted)


def measure(docs: DataFrame, host: str, *kept: Column) -> DataFrame:
    """Per document: a number for the row, the base counts, text and sketch hashes, and its lines as (key, characters)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counts = bind(
        words_of(text),
        lambda words: bind(
            _windows(words),
            lambda windows: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                _repeated_words(windows).alias("n_repeat_words"),
                F.xxhash64(F.lower(F.array_join(words, " "))).alias("whole"),
                F.xxhash64(F.slice(F.sort_array(windows), 1, SKETCH_SIZE)).alias("sketch"),
            ),
        ),
    )
    by_line = bind(
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")),
        lambda lines: F.struct(
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.transform(lines, lambda x: F.struct(line_key(F.col(host), x).alias("key"), F.length(x).alias("chars"))).alias("lines"),
        ),
    )
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), counts.alias("c"), by_line.alias("l"), symbols, *kept)
    return rows.select("row", "c.*", "l.*", "n_symbols", *[c for c in rows.columns[4:]])


def frequent_lines(carried: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS, min_share: float = MIN_SKETCH_SHARE) -> DataFrame:
    """Keys of the frequent lines, from (key, whole, sketch) of each document that has them.

    Repeated combinations are counted before they are shuffled, so a line in every document gathers nowhere.
    """
    texts = carried.select("key", "whole", "sketch").distinct()
    by_sketch = texts.groupBy("key", "sketch").agg(F.count(F.lit(1)).alias("n"))
    by_line = by_sketch.groupBy("key").agg(F.sum("n").alias("documents"), F.count(F.lit(1)).alias("sketches"))
    return by_line.where((F.col("documents") >= min_documents) & (F.col("sketches") >= min_share * F.col("documents"))).select("key")


def judge(docs: DataFrame, host: str, *kept: Column, max_lost_share: float = MAX_LOST_SHARE) -> DataFrame:
    """Measure all documents and add ``frequent`` (keys of their frequent lines), ``lost_chars``, ``base_failed`` and ``kept``.

    The measures are written first, so that no text is read again for its lines.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "quality-rules")
    measure(docs, host, *kept).write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    carried = measured.select("row", "whole", "sketch", F.explode(F.array_distinct(F.transform("lines", lambda x: x["key"]))).alias("key"))
    frequent_lines(carried).write.parquet(f"{folder}/frequent")
    found = carried.select("row", "key").join(spark.read.parquet(f"{folder}/frequent"), "key").groupBy("row").agg(F.collect_list("key").alias("frequent"))

    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    lost = chars(F.filter("lines", lambda x: F.array_contains(F.col("frequent"), x["key"])))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.join(found, "row", "left")
        .withColumn("lost_chars", F.when(F.col("frequent").isNull(), F.lit(0).cast("long")).otherwise(lost))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("lost_chars") <= max_lost_share * chars(F.col("lines"))))
    )


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document with its counts and whether it is kept.

    A null text has no words and fails the base rules; documents without a
    host form one host of their own; repeated rows are judged one by one.
    """
    return judge(docs, host, F.col("doc_id")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars"
    )


def apply_quality_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """The kept documents with the frequent lines taken out of their texts; all other columns stay as they are.

    Rows are judged one by one, also those that share an id.  Null texts go, as they
    have no words, and documents without a host form one host.
    """
    kept = judge(docs, host, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).where("kept")
    lines = F.filter(F.split("doc.text", "\n"), lambda x: ~F.array_contains(F.col("frequent"), line_key(F.col("doc")[host], x)))
    text = F.when(F.col("frequent").isNull(), F.col("doc.text")).otherwise(F.array_join(lines, "\n"))
    return kept.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of ``documents``."""
    return quality_verdicts(spark.read.parquet(f"{folder}/documents.parquet"))
