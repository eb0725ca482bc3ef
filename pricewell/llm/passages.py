"""Repeated passages: find text that recurs, with small edits, across documents, and cut the later copies.

1. Each text is sampled into seeds: the smallest hash among any 16 successive
   five-word runs.  Any 20 words that two texts share hold a common seed.
2. Seeds are joined to the earliest document (smallest doc_id) that has them, so
   a passage in a thousand documents gives a thousand links, not a million.
3. Per pair of documents, seed matches that advance in both texts are chained
   with a gap cost; a Fenwick tree finds the best predecessor of each match.
   A match without any other counts if the words around it are alike too: each
   seed carries a 32-bit set of the 16 words before it and one of the 16 after.
4. Along each chain the two texts are aligned word by word.  Aligned stretches of
   at least 80 % equal words are joined where they touch, and those of 50 words
   or more are repeated passages.  Of a stretch with fewer equal words, the parts
   that reach both limits count, so loosely similar text beside a passage does
   not hide it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewell.llm.text import Words, blocks, mix, utf8
from pricewell.workspace import new_workspace

SEED_WORDS = 5
SEED_WINDOW = 16  # a power of two
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
#: A text that repeats a seed gives it once for every so many words; in a row of one repeated word, each place would have it.
REPEAT_WORDS = 32
#: Share of a seed's surrounding words, on one side at least, that must recur if no other seed confirms it.
MIN_AROUND = 0.7
GAP_COST = 0.05  # per word skipped in either text; a seed gains SEED_WORDS
#: Bytes read before and after a chain, room for the words between its last seed and the next.
MARGIN = 600
#: Words that an edit may insert, delete or replace inside a passage.
MAX_EDIT = 12
RESUME = 3  # equal words that end an edit
#: Stretches this many words apart form one passage.
MAX_APART = 3

LOW = 0xFFFFFFFF


def _slide(values: np.ndarray, best) -> np.ndarray:
    """``best`` of each run of SEED_WINDOW successive values, by doubling."""
    width = 1
    while width < SEED_WINDOW:
        values = best(values[:-width], values[width:])
        width *= 2
    return values


def _around(words: Words, first: np.ndarray) -> np.ndarray:
    """Sets of the SEED_WINDOW words before (low half) and after (high half) each seed; empty where the text has fewer."""
    if not len(first):
        return np.zeros(0, np.uint64)
    edge = np.zeros(SEED_WINDOW, np.uint64)
    sets = _slide(np.concatenate((edge, np.uint64(1) << (words.hash >> np.uint64(59)), edge)), np.bitwise_or)
    after = first + SEED_WORDS
    has_after = after + SEED_WINDOW <= words.first[words.doc[first] + 1]
    before = np.where(words.position[first] >= SEED_WINDOW, sets[first], edge[0])
    return before | np.where(has_after, sets[np.minimum(after + SEED_WINDOW, len(sets) - 1)], edge[0]) << np.uint64(32)


def seed_places(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of the sampled five-word runs of many texts."""
    n = len(words) - SEED_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    run = np.zeros(n, np.uint64)
    for i in range(SEED_WORDS):
        run = run * np.uint64(0x9E3779B97F4A7C15) + words.hash[i : i + n]
    none = np.uint64(2**64 - 1)
    run = np.where(words.doc[:n] == words.doc[SEED_WORDS - 1 :], mix(run), none)
    edge = np.full(SEED_WINDOW - 1, none)
    least = _slide(np.concatenate((edge, run, edge)), np.minimum)  # of all runs of 16 that touch a text
    chosen = np.flatnonzero((_slide(least, np.maximum) == run) & (run != none))
    return run[chosen], chosen


def seeds(docs: DataFrame) -> DataFrame:
    """(key, doc_id, place, around, again): sampled seeds with the words around them.

    ``place`` is word number * 2**32 + byte offset; ``again`` marks repeats in a text.
    """

    def run(batches):
        for batch in blocks(batches):
            words = Words(utf8(batch.column("text")))
            key, first = seed_places(words)
            order = np.lexsort((key, words.doc[first]))
            key, first = key[order], first[order]
            doc, stretch = words.doc[first], words.position[first] // REPEAT_WORDS
            again = np.zeros(len(key), bool)
            again[1:] = (np.diff(doc) == 0) & (key[1:] == key[:-1])
            kept = ~again
            kept[1:] |= np.diff(stretch) != 0
            key, first, doc, again = key[kept], first[kept], doc[kept], again[kept]
            place = (words.position[first] << 32) | words.start[first]
            ids = batch.column("doc_id").take(pa.array(doc))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), ids, pa.array(place), pa.array(_around(words, first).view(np.int64)), pa.array(again)],
                names=["key", "doc_id", "place", "around", "again"],
            )

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "key long, doc_id long, place long, around long, again boolean")


def similar_around(one: str, other: str) -> Column:
    """Whether two seeds have like words before them, or after them."""

    def side(half: int) -> Column:
        a, b = (F.col(name).bitwiseAND(F.lit(half)) for name in (one, other))
        larger = F.greatest(F.bit_count(a), F.bit_count(b))
        return (larger > 0) & (F.bit_count(a.bitwiseAND(b)) >= MIN_AROUND * larger)

    return side(LOW) | side(~LOW)


def matches(found: DataFrame, folder: str) -> DataFrame:
    """Each seed with the earliest other document that has it: (doc_id, source_id, place, source_place, alike)."""
    earliest = (
        found.where(~F.col("again"))
        .groupBy("key")
        .agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last"), F.min_by(F.struct("place", "around"), "doc_id").alias("source"))
        .where("last > source_id")
        .select("key", "source_id", F.col("source.place").alias("source_place"), F.col("source.around").alias("source_around"))
    )
    earliest.write.parquet(f"{folder}/earliest")
    earliest = found.sparkSession.read.parquet(f"{folder}/earliest")
    alike = similar_around("around", "source_around").cast("long").alias("alike")
    return found.join(earliest, "key").where("doc_id > source_id").select("doc_id", "source_id", "place", "source_place", alike)


def chain(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """Split matches, ordered by x, into chains that advance in x and y, best first.

    A match adds SEED_WORDS to the best chain it can follow, less GAP_COST for each
    word between.  With the position sums taken out, that chain is a prefix maximum
    over y, which the Fenwick tree keeps.
    """
    ranks = np.unique(y, return_inverse=True)[1] + 1
    top = int(ranks.max()) + 1
    best, owner = [-1e18] * top, [-1] * top
    score, previous = [0.0] * len(x), [-1] * len(x)
    for i, (at, rank) in enumerate(zip((GAP_COST * (x + y)).tolist(), ranks.tolist(), strict=True)):
        value, who, r = -1e18, -1, rank - 1
        while r > 0:
            if best[r] > value:
                value, who = best[r], owner[r]
            r &= r - 1
        score[i] = SEED_WORDS
        if value - at > 0:
            score[i], previous[i] = SEED_WORDS + value - at, who
        value, r = score[i] + at, rank
        while r < top:
            if value > best[r]:
                best[r], owner[r] = value, i
            r += r & -r
    used, chains = [False] * len(x), []
    for i in sorted(range(len(x)), key=score.__getitem__, reverse=True):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(i)
            i = previous[i]
        if path:
            chains.append(path[::-1])
    return chains


def chains(links: DataFrame) -> DataFrame:
    """(doc_id, source_id, places, source_places): the chained matches of each pair of documents."""

    def pair(doc: int, source: int, place: np.ndarray, other: np.ndarray, alike: np.ndarray) -> Iterator[tuple]:
        for path in chain(place >> 32, other >> 32) if len(place) > 1 else [[0]]:
            if len(path) > 1 or alike[path[0]]:
                yield doc, source, place[path].tolist(), other[path].tolist()

    schema = pa.schema(
        [("doc_id", pa.int64()), ("source_id", pa.int64()), ("places", pa.list_(pa.int64())), ("source_places", pa.list_(pa.int64()))]
    )

    def run(batches):
        rest = np.zeros((5, 0), np.int64)  # the pair that may go on in the next batch: at most one text's matches
        for batch in batches:
            rows = np.concatenate((rest, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
            if not rows.shape[1]:
                continue
            cuts = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            bounds = np.concatenate(([0], cuts))
            rest = rows[:, bounds[-1] :]
            large = np.flatnonzero((np.diff(bounds) > 1) | (rows[4, bounds[:-1]] > 0))
            out = [c for i in large for c in pair(*rows[:2, bounds[i]].tolist(), *rows[2:, bounds[i] : bounds[i + 1]])]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, c, strict=True)) for c in out], schema)
        if rest.shape[1]:
            out = list(pair(*rest[:2, 0].tolist(), *rest[2:]))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, c, strict=True)) for c in out], schema)

    ordered = links.repartition("doc_id").sortWithinPartitions("doc_id", "source_id", "place")
    return ordered.mapInArrow(run, "doc_id long, source_id long, places array<long>, source_places array<long>")


_EDITS = sorted(((i, j) for i in range(MAX_EDIT + 1) for j in range(MAX_EDIT + 1) if i + j), key=lambda e: (max(e), abs(e[0] - e[1])))


def follow(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Align two word sequences from their start, across edits: the runs of equal words as (place in a, place in b, words).

    An edit ends at RESUME equal words.  If it replaces as many words as it removes,
    equal words inside it count.  One replaced word may also precede two equal ones.
    """
    i = j = 0
    runs = []
    while i < len(a) and j < len(b):
        size = min(len(a) - i, len(b) - j, 512)
        differs = np.flatnonzero(a[i : i + size] != b[j : j + size])
        n = int(differs[0]) if len(differs) else size
        if n:
            runs.append((i, j, n))
        i, j = i + n, j + n
        if n == size:
            continue
        left, right = a[i : i + MAX_EDIT + RESUME].tolist(), b[j : j + MAX_EDIT + RESUME].tolist()
        for di, dj in _EDITS:
            ahead = left[di : di + RESUME]
            if len(ahead) == RESUME and ahead == right[dj : dj + RESUME]:
                if di == dj:
                    runs += [(i + k, j + k, 1) for k in range(di) if left[k] == right[k]]
                i, j = i + di, j + dj
                break
        else:
            if len(left) < 3 or left[1:3] != right[1:3]:
                break
            i, j = i + 1, j + 1
    return runs


def alike(runs: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of ``a`` with enough equal words: all the runs if they reach that together, else the longest parts of ``min_words`` or more."""
    if not len(runs):
        return
    x, y, n = runs.T
    equal = np.cumsum(n)
    if equal[-1] >= MIN_SIMILARITY * max(x[-1] + n[-1] - x[0], y[-1] + n[-1] - y[0]):
        yield int(x[0]), int(x[-1] + n[-1])
        return
    longest, first, last = min_words - 1, 0, -1
    for k in range(len(runs)):
        if x[-1] + n[-1] - x[k] <= longest:
            break
        size = np.maximum(x[k:] + n[k:] - x[k], y[k:] + n[k:] - y[k])
        enough = np.flatnonzero(equal[k:] - equal[k] + n[k] >= MIN_SIMILARITY * size)
        end = k + int(enough[-1])  # a run alone is enough
        if x[end] + n[end] - x[k] > longest:
            longest, first, last = x[end] + n[end] - x[k], k, end
    if last >= 0:
        yield from alike(runs[:first], min_words)
        yield int(x[first]), int(x[last] + n[last])
        yield from alike(runs[last + 1 :], min_words)


def align(a: np.ndarray, b: np.ndarray, anchors: list[tuple[int, int]], min_words: int = MIN_WORDS) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) of ``a`` that repeat ``b`` along the anchors, with enough equal words."""
    done = 0
    for i, j in anchors:
        if i < done:
            continue
        back = [(i - x - n, j - y - n, n) for x, y, n in reversed(follow(a[done:i][::-1], b[:j][::-1]))]
        ahead = [(i + x, j + y, n) for x, y, n in follow(a[i:], b[j:])]
        yield from alike(np.array(back + ahead), min_words)
        done = max(ahead[-1][0] + ahead[-1][2] if ahead else i, i + 1)


def stretches(found: DataFrame, docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, source_id, first, last, start, end): aligned stretches as word numbers and byte offsets, ends excluded."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    offset = lambda place: place.bitwiseAND(F.lit(LOW).cast("long"))

    def cut(places: str) -> tuple[Column, Column]:
        start = F.greatest(offset(F.col(places)[0]) - MARGIN, F.lit(0))
        return start, F.call_function(
            "substring", F.col("text"), (start + 1).cast("int"), (offset(F.element_at(places, -1)) + MARGIN - start).cast("int")
        )

    start, part = cut("source_places")
    both = found.join(texts.withColumnRenamed("doc_id", "source_id"), "source_id").select(
        "doc_id", "source_id", "places", "source_places", start.alias("source_start"), part.alias("source_part")
    )
    start, part = cut("places")
    both = both.join(texts, "doc_id").select(
        "doc_id", "source_id", "places", "source_places", "source_start", "source_part", start.alias("start"), part.alias("part")
    )
    names = ["doc_id", "source_id", "first", "last", "start", "end"]

    def run(batches):
        for batch in blocks(batches, "part"):
            a, b = Words(utf8(batch.column("part"))), Words(utf8(batch.column("source_part")))
            ids, columns = batch.select(["doc_id", "source_id"]).to_pylist(), batch.to_pydict()
            out = []
            for k, row in enumerate(ids):
                of_a, of_b = slice(*a.first[k : k + 2]), slice(*b.first[k : k + 2])
                places, others = np.array(columns["places"][k]), np.array(columns["source_places"][k])
                begin = columns["start"][k]
                x = np.searchsorted(a.start[of_a], (places & LOW) - begin)
                y = np.searchsorted(b.start[of_b], (others & LOW) - columns["source_start"][k])
                number = int(places[0] >> 32) - int(x[0])  # of the part's first word
                for s, e in align(a.hash[of_a], b.hash[of_b], list(zip(x.tolist(), y.tolist(), strict=True)), min_words):
                    where = (begin + a.start[of_a][s], begin + a.end[of_a][e - 1])
                    out.append((row["doc_id"], row["source_id"], number + s, number + e, *map(int, where)))
            arrays = [pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 6)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return both.mapInArrow(run, ", ".join(f"`{n}` long" for n in names))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage that an earlier document already has: its place, length and the documents it repeats.

    ``start`` and ``end`` are byte offsets in the UTF-8 text.  Texts without words
    and rows without doc_id have no passages; a doc_id is taken to name one text.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "passages")
    chains(matches(seeds(docs), folder)).write.parquet(f"{folder}/chains")
    found = stretches(spark.read.parquet(f"{folder}/chains"), docs, min_words)
    ordered = Window.partitionBy("doc_id").orderBy("first", "last")  # of one text
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > before + MAX_APART, F.lit(True)).cast("int")
    return (
        found.withColumn("_apart", apart)
        .withColumn("_passage", F.sum("_apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "_passage")
        .agg(
            (F.max("last") - F.min("first")).alias("n_words"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
        .where(F.col("n_words") >= min_words)
        .drop("_passage")
    )


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with each repeated passage left in its earliest document only.

    Documents that hold nothing else afterwards are dropped.  Null and empty texts
    stay, and so do rows without an id.  Rows that repeat an id are taken for copies
    of one document, and are cut alike.
    """
    folder = new_workspace(docs.sparkSession, "passages-cut")
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias("id")).agg(spans).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"), "text")
    data = F.col("text").cast("binary")
    part = lambda start, end: F.call_function("substring", data, (start + 1).cast("int"), (end - start).cast("int"))
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["end"]))
    starts = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.octet_length("text").cast("long")))
    kept = F.array_join(F.zip_with(ends, starts, lambda a, b: part(a, b).cast("string")), "")
    return (
        rows.join(found, F.col("row.doc_id") == F.col("id"), "left")
        .withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(kept))
        .where(F.col("spans").isNull() | F.col("text").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]"))
        .select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
    )


def passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Find the repeated passages of all ``documents``."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
