"""Quality classifier: perplexity under an interpolated, modified Kneser-Ney bigram model of trusted text.

Words are hashed into 2**18 classes, so a rare word shares its class with others
and the tables of single words have a fixed size, which makes them safe to
send to every task.  Pair counts have no such bound: they are spread over 4096
shards by a hash of the pair, and every document's pairs are joined to them there.

The join moves packed pairs instead of rows.  A shard knows 12 of a pair's 36
bits, so 24 bits and the number of the document within its block of 256 make
four bytes a word.  A row has the pairs of several blocks, as it costs as much
space itself as a dozen of pairs.  A shard's trusted pairs sort before the pairs to score, so a
task counts the first and scores the second as they pass; it holds the distinct
pairs of one shard, which are 2**24 at most.

A trusted document is scored with its own counts taken out, as if the model had
not seen it.  Per language, a quantile of the trusted documents' perplexities is
the highest that any document may have.

Toxic text can be fluent, so it needs a measure of its own: how much likelier
each word is in the texts labelled toxic than in trusted ones.  The two word
tables are small, so documents are measured as their pairs are read.  Here, too,
labelled documents are measured without their own counts, and a quantile of the
trusted documents of each language is the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.text import SOLID, Words, blocks, mix, utf8
from pricewell.workspace import new_workspace

CLASS_BITS = 18
CLASSES = 1 << CLASS_BITS
KEY_BITS = 24
SHARDS = 1 << (2 * CLASS_BITS - KEY_BITS)
BLOCK_ROWS = 256
#: Blocks whose pairs share a row; fewer if their texts are long.
JOINED = 8
HELD = 4_000_000
QUANTILE = 0.995
TOXIC_QUANTILE = 0.99
#: Words of trusted text mixed into the toxic ones, so that only words found there again and again count as toxic.
PRIOR_WORDS = 10_000_000
#: Up to so many ids of trusted documents (8 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

_LOW = np.uint64(CLASSES - 1)
_KEY = np.uint64((1 << KEY_BITS) - 1)
_CLASS_SHIFT, _KEY_SHIFT = np.uint64(CLASS_BITS), np.uint64(KEY_BITS)


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its text, the class of the word before it (0 at the start), and its own class."""
    words = Words(texts, SOLID)
    word = words.hash >> np.uint64(64 - CLASS_BITS)
    before = np.roll(word, 1)
    before[words.position == 0] = 0
    return words.doc, before, word


def _scatter(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 36-bit key of each pair, evenly spread, from which ``_gather`` gets the pair back."""
    word = word ^ mix(before + np.uint64(1)) & _LOW
    return (before ^ mix(word + np.uint64(1)) & _LOW) << _CLASS_SHIFT | word


def _gather(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    word = key & _LOW
    before = key >> _CLASS_SHIFT ^ mix(word + np.uint64(1)) & _LOW
    return before, word ^ mix(before + np.uint64(1)) & _LOW


def _by_shard(sizes: np.ndarray, data: np.ndarray, width: int) -> tuple[np.ndarray, pa.Array]:
    """The shards that have entries, and their parts of ``data`` as binary values."""
    shards = np.flatnonzero(sizes)
    ends = np.concatenate(([0], np.cumsum(sizes[shards]))) * width
    return shards, pa.Array.from_buffers(pa.binary(), len(shards), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def _pack_sorted(keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Per shard, the steps between its sorted keys: all low bytes, then all middle, then all high ones, which compress."""
    keys = np.sort(keys)
    shard = (keys >> _KEY_SHIFT).astype(np.int64)
    sizes = np.bincount(shard, minlength=SHARDS)
    first = np.cumsum(sizes) - sizes
    rest = (keys & _KEY).astype(np.int64)
    step = np.diff(rest, prepend=0)
    step[first[sizes > 0]] = rest[first[sizes > 0]]
    at, out = np.arange(len(keys)) + 2 * first[shard], np.empty(3 * len(keys), np.uint8)
    for plane in range(3):
        out[at + plane * sizes[shard]] = step >> 8 * plane & 255
    return _by_shard(sizes, out, 3)


def _unpack_sorted(data: np.ndarray) -> np.ndarray:
    low, middle, high = data.reshape(3, -1).astype(np.int64)
    return np.cumsum(low | middle << 8 | high << 16)


def by_shard(rows: DataFrame, *order: str) -> DataFrame:
    """Bring each shard's rows together, in order.

    Every partition gives one partial sum for each class or document, so these
    are a quarter as many as the session's shuffle partitions.
    """
    partitions = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    return rows.repartition(partitions, "shard").sortWithinPartitions("shard", *order)


def labelled_pairs(docs: DataFrame) -> DataFrame:
    """(shard, pairs): all word pairs of the texts, packed."""

    def run(batches):
        held, size = [], 0
        for batch in blocks(batches):
            _, before, word = word_pairs(utf8(batch.column("text")))
            held.append(_scatter(before, word))
            size += len(word)
            if size >= HELD:
                shards, data = _pack_sorted(np.concatenate(held))
                held, size = [], 0
                yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), data], names=["shard", "pairs"])
        if size:
            shards, data = _pack_sorted(np.concatenate(held))
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), data], names=["shard", "pairs"])

    return docs.select("text").mapInArrow(run, "shard int, pairs binary")


class Tally:
    """Distinct keys of one shard with their counts."""

    def __init__(self):
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.held, self.size = [], 0

    def add(self, keys: np.ndarray) -> None:
        self.held.append(keys)
        self.size += len(keys)
        if self.size >= HELD:
            self.settle()

    def settle(self) -> None:
        """Count the keys added since the last call."""
        if self.held:
            keys = np.concatenate([self.keys, *self.held])
            weights = np.concatenate([self.counts, np.ones(self.size, np.int64)])
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            new = np.flatnonzero(np.diff(keys, prepend=-1))
            self.keys, self.counts = keys[new], np.add.reduceat(weights[order], new) if len(new) else self.counts
            self.held, self.size = [], 0

    def count(self, keys: np.ndarray) -> np.ndarray:
        """How often each of ``keys`` was added."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return ends, np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


CLASS_STATS = ["total", "ones", "twos", "threes", "fours", "more", "before", "words"]


def class_statistics(pairs: DataFrame) -> DataFrame:
    """Per class: words after it, distinct pairs it starts by count (1, 2, 3, 4, more), distinct pairs it ends, and its own count."""

    def run(batches):
        table, held, size = np.zeros((len(CLASS_STATS), CLASSES), np.int64), [], 0
        shard, tally = None, Tally()

        def fold():
            keys, counts = (np.concatenate(part) for part in zip(*held, strict=True))
            before, word = (part.astype(np.int64) for part in _gather(keys))
            table[0] += np.bincount(before, counts, CLASSES).astype(np.int64)
            for times in range(1, 6):
                table[times] += np.bincount(before[np.minimum(counts, 5) == times], minlength=CLASSES)
            table[6] += np.bincount(word, minlength=CLASSES)
            table[7] += np.bincount(word, counts, CLASSES).astype(np.int64)
            held.clear()

        def close():
            tally.settle()
            held.append((np.uint64(shard) << _KEY_SHIFT | tally.keys.astype(np.uint64), tally.counts))
            return len(tally.keys)

        for batch in batches:
            ends, data = _binary(batch.column("pairs"))
            for i, at in enumerate(batch.column("shard").to_pylist()):
                if at != shard:
                    size += close() if shard is not None else 0
                    shard, tally = at, Tally()
                    if size >= HELD:
                        fold()
                        size = 0
                tally.add(_unpack_sorted(data[ends[i] : ends[i + 1]]))
        if shard is not None:
            close()
            fold()
        used = np.flatnonzero(table.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(row[used]) for row in table)], names=["class", *CLASS_STATS])

    stats = by_shard(pairs).mapInArrow(run, "class long, " + ", ".join(f"{name} long" for name in CLASS_STATS))
    return stats.groupBy("class").agg(*[F.sum(name).alias(name) for name in CLASS_STATS])


class Model:
    """What all tasks need besides the pair counts: discounts and the tables of single classes."""

    def __init__(self, stats: DataFrame):
        # One row per class, so 2**18 at most.
        rows = stats.toPandas()
        n1, n2, n3, n4 = (max(1, int(rows[name].sum())) for name in ("ones", "twos", "threes", "fours"))
        share = n1 / (n1 + 2 * n2)
        self.discounts = np.array([0.0] + [max(0.1, k - (k + 1) * share * above / of) for k, above, of in ((1, n2, n1), (2, n3, n2), (3, n4, n3))])
        self.kinds = int(rows["before"].sum())
        self.total, self.taken, self.before, self.words = np.zeros((4, CLASSES))
        at = rows["class"].to_numpy(np.int64)
        self.total[at], self.before[at], self.words[at] = rows["total"], rows["before"], rows["words"]
        self.taken[at] = self.discounts[1] * rows["ones"] + self.discounts[2] * rows["twos"] + self.discounts[3] * (rows["threes"] + rows["fours"] + rows["more"])

    def log_probability(self, before: np.ndarray, word: np.ndarray, count: np.ndarray, own: np.ndarray | int = 0) -> np.ndarray:
        """Of each pair seen ``count`` times, with ``own`` of them taken out."""
        left = np.maximum(count - own, 0)
        ends = np.maximum(self.before[word] - ((own > 0) & (left == 0)), 0)
        base = (ends + 1) / (self.kinds + CLASSES)
        total = np.maximum(self.total[before] - own, 1)
        seen = (left - self.discounts[np.minimum(left, 3)] + np.minimum(self.taken[before], total) * base) / total
        return np.log(np.where(self.total[before] > 0, seen, base))


class ToxicWords:
    """How much likelier each class of words is in toxic than in trusted text."""

    def __init__(self, trusted: np.ndarray, toxic: np.ndarray):
        self.trusted, self.toxic = trusted, toxic
        self.n_trusted, self.n_toxic = trusted.sum() + CLASSES / 2, toxic.sum()

    def measure(self, doc: np.ndarray, word: np.ndarray, n_docs: int) -> list[np.ndarray]:
        """Per document, the sum of its words' log ratios: as it is, without its counts in trusted, and without those in toxic text."""
        key, own = np.unique(doc.astype(np.int64) << CLASS_BITS | word.astype(np.int64), return_counts=True)
        doc, word = key >> CLASS_BITS, key & CLASSES - 1

        def total(of_trusted: np.ndarray | int, of_toxic: np.ndarray | int) -> np.ndarray:
            usual = (np.maximum(self.trusted[word] - of_trusted, 0) + 0.5) / self.n_trusted
            ratio = (np.maximum(self.toxic[word] - of_toxic, 0) / usual + PRIOR_WORDS) / (self.n_toxic + PRIOR_WORDS)
            return np.bincount(doc, own * np.log(ratio), n_docs).astype(float)  # without words, bincount gives integers

        return [total(0, 0), total(own, 0), total(0, own)]


#: What is known of each document before its pairs are scored.
HEAD = {"doc_id": "long", "lang": "string", "n_words": "long", "toxic_seen": "double", "toxic_as_trusted": "double", "toxic_as_toxic": "double"}
HEAD_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in HEAD.items())
REQUEST = f"shard int, row long, sizes binary, pairs binary, {HEAD_SCHEMA}"


def _no_head(n: int) -> list[pa.Array]:
    return [pa.nulls(n, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind]) for kind in HEAD.values()]


def _pack_blocks(row: int, held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row per shard with the pairs of successive blocks, the first of which starts at ``row``, and how many each has."""
    shard, packed = (np.concatenate(part) for part in zip(*held, strict=True))
    place = np.repeat(np.arange(len(held)), [len(part) for part, _ in held])
    sizes = np.bincount(shard.astype(np.int64) * JOINED + place, minlength=SHARDS * JOINED).reshape(SHARDS, JOINED)
    total = sizes.sum(axis=1)
    shards, data = _by_shard(total, packed[np.argsort(shard, kind="stable")], 4)
    _, sizes = _by_shard((total > 0) * JOINED, sizes[shards].astype(np.uint32), 4)
    columns = [pa.array(shards, pa.int32()), pa.array(np.full(len(shards), row)), sizes, data, *_no_head(len(shards))]
    return pa.RecordBatch.from_arrays(columns, names=["shard", "row", "sizes", "pairs", *HEAD])


def pairs_to_score(docs: DataFrame, toxic_words: ToxicWords) -> DataFrame:
    """Packed word pairs by shard and blocks, and one row per document that names it.

    Rows are told apart by partition and place, so ``docs`` should be a written
    table: a task that runs again must find the same rows.
    """

    def run(batches):
        row, held = TaskContext.get().partitionId() << 40, []
        for block in blocks(batches):
            for start in range(0, block.num_rows, BLOCK_ROWS):
                batch = block.slice(start, BLOCK_ROWS)
                doc, before, word = word_pairs(utf8(batch.column("text")))
                key = _scatter(before, word)
                held.append(((key >> _KEY_SHIFT).astype(np.uint16), (key & _KEY | doc.astype(np.uint64) << _KEY_SHIFT).astype(np.uint32)))
                rows = row + np.arange(batch.num_rows)
                n_words = np.bincount(doc, minlength=batch.num_rows)
                named = [batch.column("doc_id"), batch.column("lang").cast(pa.string()), pa.array(n_words, pa.int64())]
                named += map(pa.array, toxic_words.measure(doc, word, batch.num_rows))
                columns = [pa.array(rows % SHARDS, pa.int32()), pa.array(rows), *[pa.nulls(len(rows), pa.binary())] * 2, *named]
                yield pa.RecordBatch.from_arrays(columns, names=["shard", "row", "sizes", "pairs", *HEAD])
                row += BLOCK_ROWS
                if len(held) == JOINED or sum(len(part) for part, _ in held) >= HELD // 4:
                    yield _pack_blocks(row - len(held) * BLOCK_ROWS, held)
                    held = []
        if held:
            yield _pack_blocks(row - len(held) * BLOCK_ROWS, held)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text").mapInArrow(run, REQUEST)


def _sums(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Add up (row, seen, unseen) by row."""
    row, seen, unseen = (np.concatenate(part) for part in zip(*parts, strict=True))
    rows, at = np.unique(row, return_inverse=True)
    return rows, np.bincount(at, seen, len(rows)), np.bincount(at, unseen, len(rows))


PARTS = ["block", "row", *HEAD, "sums"]


def _pack_sums(row: np.ndarray, seen: np.ndarray, unseen: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per block, with both sums of each of its documents."""
    blocks_, at = np.unique(row // BLOCK_ROWS, return_inverse=True)
    for start in range(0, len(blocks_), 4096):
        first, last = np.searchsorted(at, (start, start + 4096))
        block, rows = blocks_[start : start + 4096], slice(first, last)
        table = np.zeros((len(block), 2, BLOCK_ROWS))
        table[at[rows] - start, 0, row[rows] % BLOCK_ROWS] = seen[rows]
        table[at[rows] - start, 1, row[rows] % BLOCK_ROWS] = unseen[rows]
        none = [pa.nulls(len(block), pa.int64()), *_no_head(len(block))]
        yield pa.RecordBatch.from_arrays([pa.array(block), *none, pa.array([part.tobytes() for part in table], pa.binary())], names=PARTS)


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document to the sum of its parts; the rows of a block follow each other."""
    current, total, heads = None, np.zeros((2, BLOCK_ROWS)), []

    def close():
        for head in heads:
            n_words, slot = head.column("n_words").to_numpy(), head.column("row").to_numpy() % BLOCK_ROWS
            means = [pa.array(part[slot] / np.maximum(n_words, 1), mask=n_words == 0) for part in total]
            yield pa.RecordBatch.from_arrays([*map(head.column, HEAD), *means], names=[*HEAD, "seen", "unseen"])

    for batch in batches:
        block = batch.column("block").to_numpy()
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(block)], strict=True):
            if block[start] != current:
                yield from close()
                current, total, heads = block[start], np.zeros((2, BLOCK_ROWS)), []
            part = batch.slice(start, end - start)
            heads.append(part.filter(part.column("row").is_valid()))
            for sums in part.column("sums").drop_null().to_pylist():
                total += np.frombuffer(sums).reshape(2, BLOCK_ROWS)
    yield from close()


def score(docs: DataFrame, trusted: DataFrame, toxic: DataFrame, folder: str) -> DataFrame:
    """One row per document: the columns of HEAD, and the mean log probability per word with (seen) and without (unseen) its own counts."""
    counted = labelled_pairs(trusted)
    class_statistics(counted).write.parquet(f"{folder}/classes")
    model = Model(docs.sparkSession.read.parquet(f"{folder}/classes"))
    class_statistics(labelled_pairs(toxic)).write.parquet(f"{folder}/toxic-classes")
    toxic_words = ToxicWords(model.words, Model(docs.sparkSession.read.parquet(f"{folder}/toxic-classes")).words)

    def run(batches):
        shard, tally, parts, size = None, Tally(), [], 0
        for batch in batches:
            heads = batch.filter(batch.column("n_words").is_valid())
            if heads.num_rows:
                row = heads.column("row").to_numpy()
                named = map(heads.column, HEAD)
                yield pa.RecordBatch.from_arrays([pa.array(row // BLOCK_ROWS), pa.array(row), *named, pa.nulls(len(row), pa.binary())], names=PARTS)
                batch = batch.filter(batch.column("n_words").is_null())
            ends, data = _binary(batch.column("pairs"))
            size_ends, sizes = _binary(batch.column("sizes"))
            rows, shards = (batch.column(name).to_numpy() for name in ("row", "shard"))
            starts = np.flatnonzero(np.diff(shards, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(shards)], strict=True):
                if shards[start] != shard:
                    shard, tally = int(shards[start]), Tally()
                first = start + int(np.searchsorted(rows[start:end], 0))
                for i in range(start, first):
                    tally.add(_unpack_sorted(data[ends[i] : ends[i + 1]]))
                tally.settle()
                packed = np.frombuffer(data[ends[first] : ends[end]].tobytes(), np.uint32).astype(np.int64)
                if not len(packed):
                    continue
                in_blocks = np.frombuffer(sizes[size_ends[first] : size_ends[end]].tobytes(), np.uint32)
                block = np.repeat(np.arange(len(in_blocks)), in_blocks)
                pair, own = np.unique(block << 32 | packed, return_counts=True)
                key = pair & int(_KEY)
                before, word = (part.astype(np.int64) for part in _gather(np.uint64(shard) << _KEY_SHIFT | key.astype(np.uint64)))
                count = tally.count(key)
                block = pair >> 32
                row = rows[first:end][block // JOINED] + block % JOINED * BLOCK_ROWS + (pair >> KEY_BITS & 255)
                parts.append((row, own * model.log_probability(before, word, count), own * model.log_probability(before, word, count, own)))
                size += len(row)
                if size >= HELD:
                    parts = [_sums(parts)]
                    size = len(parts[0][0])
                    if size >= HELD // 2:
                        yield from _pack_sums(*parts[0])
                        parts, size = [], 0
        if parts:
            yield from _pack_sums(*_sums(parts))

    # Trusted pairs carry row -1, which sorts them before the pairs to score.
    first = counted.select("shard", F.lit(-1).cast("long").alias("row"), "pairs")
    both = by_shard(pairs_to_score(docs, toxic_words).unionByName(first, allowMissingColumns=True), "row")
    parts = both.mapInArrow(run, f"block long, row long, {HEAD_SCHEMA}, sums binary")
    whole = parts.repartition("block").sortWithinPartitions("block")
    return whole.mapInArrow(_add_up, f"{HEAD_SCHEMA}, seen double, unseen double")


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, toxic_quantile: float = TOXIC_QUANTILE) -> DataFrame:
    """One row per document: words, perplexity, toxicity, its language's threshold of each, and whether it is kept.

    Trusted are the documents labelled as of good quality and not toxic.  Texts
    without words have no perplexity and are not kept; a language without trusted
    documents has no thresholds, and its documents are kept.  Rows that share a
    doc_id are scored one by one.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "perplexity")

    def labelled(name: str, condition: str) -> DataFrame:
        labels.where(condition).select("doc_id").distinct().write.parquet(f"{folder}/{name}")
        ids = spark.read.parquet(f"{folder}/{name}")
        return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    good, toxic = labelled("trusted", "quality = 1 and coalesce(toxic, 0) = 0"), labelled("toxic", "toxic = 1")
    score(docs, docs.join(good, "doc_id", "left_semi"), docs.join(toxic, "doc_id", "left_semi"), folder).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")
    log_ratio = F.when(F.col("trusted"), F.col("toxic_as_trusted")).when(F.col("toxic"), F.col("toxic_as_toxic")).otherwise(F.col("toxic_seen"))
    rows = (
        scores.join(good.withColumn("trusted", F.lit(True)), "doc_id", "left")
        .join(toxic.withColumn("toxic", F.lit(True)), "doc_id", "left")
        .select(
            "doc_id",
            "lang",
            "n_words",
            F.exp(-F.when(F.col("trusted"), F.col("unseen")).otherwise(F.col("seen"))).alias("perplexity"),
            # The sum over chance words grows with the root of their number.
            F.when(F.col("n_words") > 0, log_ratio / F.sqrt("n_words")).alias("toxicity"),
            "trusted",
        )
    )
    limits = rows.where("trusted").groupBy(F.col("lang").alias("_lang")).agg(
        F.percentile_approx("perplexity", quantile, 10_000).alias("threshold"),
        F.percentile_approx("toxicity", toxic_quantile, 10_000).alias("toxicity_threshold"),
    )
    within = lambda value, limit: F.coalesce(F.col(value) <= F.col(limit), F.lit(True))
    kept = F.col("perplexity").isNotNull() & within("perplexity", "threshold") & within("toxicity", "toxicity_threshold")
    return rows.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", "lang", "n_words", "perplexity", "threshold", "toxicity", "toxicity_threshold", kept.alias("kept")
    )


def perplexity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every document of ``documents``, with ``labels`` naming the trusted ones."""
    return classify(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
