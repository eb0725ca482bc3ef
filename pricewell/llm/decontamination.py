"""Benchmark decontamination: find test items inside training documents with a suffix automaton.

All test items go into one generalised suffix automaton over words.  A document
streams through it while the length of the longest match ending at each word is
tracked.  A match as long as a window (ten words, or a whole shorter item) marks
its words; marked spans are cut out of the text, and a document with too large a
marked share is dropped.

The items are a stated query set.  They are read in blocks of a bounded number
of words, and the documents pass each block's automaton in turn.  So workers hold
one automaton at a time, and need only this package's dependencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.llm.text import blocks, utf8
from pricewell.workspace import new_workspace

WINDOW = 10
#: A document is dropped when test items cover more than this share of its words.
MAX_COVERAGE = 0.5
#: Words of test items in one automaton, which holds at most twice as many states.
BLOCK_WORDS = 1_000_000

#: Lower-cases A-Z and turns every ASCII character that is neither digit nor letter into a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class Automaton:
    """Generalised suffix automaton of word sequences that knows which items own each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        #: For the state of a window's words: the items with that window.
        self.owners: dict[int, set[str]] = {}
        #: For each state: the nearest state up its suffix links, itself included, that is a whole short item.
        self.short: list[int] = []
        self.shortest = min((min(window, len(words)) for _, words in items if words), default=window)
        coded = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]) for item, words in items]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        for item, codes in coded:
            for state in {s for s, n in self.matches(codes) if n >= window}:
                self.owners.setdefault(state, set()).add(item)
            if 0 < len(codes) < window:
                self.owners.setdefault(self._walk(codes), set()).add(item)
        self.short = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            whole = state in self.owners and self.length[state] < window
            self.short[state] = state if whole else self.short[self.link[state]] if self.link[state] > 0 else -1

    def _extend(self, last: int, code: int) -> int:
        """Add one word after state ``last``; the state of the longer sequence."""
        known = self.next[last].get(code)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, code, known)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            old = self.next[last][code]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, code, old)
        return new

    def _state(self, edges: dict[int, int], length: int, link: int = 0) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, code: int, old: int) -> int:
        """Give the shorter sequences of ``old`` that end in ``at``'s plus ``code`` a state of their own."""
        copy = self._state(dict(self.next[old]), self.length[at] + 1, self.link[old])
        self.link[old] = copy
        while at >= 0 and self.next[at].get(code) == old:
            self.next[at][code] = copy
            at = self.link[at]
        return copy

    def _walk(self, codes: list[int]) -> int:
        state = 0
        for code in codes:
            state = self.next[state][code]
        return state

    def matches(self, codes: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest match that ends there.

        A match longer than the window is shortened to it, so that its state is that of the window.
        """
        edges, link, length, window = self.next, self.link, self.length, self.window
        state = size = 0
        for code in codes:
            while state and code not in edges[state]:
                state = link[state]
                size = length[state]
            if code in edges[state]:
                state = edges[state][code]
                size += 1
                while size > window and length[link[state]] >= window:
                    state = link[state]
                size = min(size, window)
            yield state, size

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie inside an occurrence of a window, and the items whose windows occur."""
        hit, found = np.zeros(len(words) + 1, np.int32), set()
        codes = np.fromiter(map(self.vocabulary.get, words, np.zeros(len(words), int).tolist()), np.int64, len(words))
        known = np.flatnonzero(np.diff(np.concatenate(([0], codes > 0, [0]))))
        for start, end in zip(known[::2], known[1::2], strict=True):  # no match crosses a word that no item has
            if end - start < self.shortest:
                continue
            for i, (state, size) in enumerate(self.matches(codes[start:end].tolist()), start + 1):
                if size == self.window:
                    hit[i - size] += 1
                    hit[i] -= 1
                    found |= self.owners[state]
                short = self.short[state]
                while short > 0:
                    if self.length[short] <= size:
                        hit[i - self.length[short]] += 1
                        hit[i] -= 1
                        found |= self.owners[short]
                    up = self.link[short]
                    short = self.short[up] if up > 0 else -1
        return np.cumsum(hit[:-1]) > 0, found


def automata(benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Iterator[Automaton]:
    """Automata over all items with words, each over a block of about ``block_words`` words."""
    items, size = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = (row[1] or "").encode().translate(NORMAL).split()
        if items and size + len(words) > block_words:
            yield Automaton(items, window)
            items, size = [], 0
        items.append((row[0], words))
        size += len(words)
    yield Automaton(items, window)


def _spans(text: bytes, hit: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges of the runs of marked words."""
    normal = np.frombuffer(text.translate(NORMAL), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([0], normal, [0]))))
    runs = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    return [(int(edges[2 * a]), int(edges[2 * b - 1])) for a, b in zip(runs[::2], runs[1::2], strict=True)]


def _pass(docs: DataFrame, automaton: Automaton) -> DataFrame:
    """Documents (row, text, hits, items) with the words and items that the automaton finds added."""
    # Pickled with this module by value: workers need not have it.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(automaton))

    def run(batches):
        find = cloudpickle.loads(shared.value).find
        for batch in blocks(batches):
            hits, items = [], []
            for text, before, known in zip(utf8(batch.column("text")), batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True):
                hit, found = find(text.translate(NORMAL).split())
                packed = np.packbits(hit)
                hits.append((packed | np.frombuffer(before, np.uint8) if before else packed).tobytes() if found or before else None)
                items.append(sorted(found.union(known)))
            made = [pa.array(hits, pa.binary()), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), *made], names=["row", "text", "hits", "items"])

    return docs.mapInArrow(run, docs.schema)


def mark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each document as ``row``, with ``n_words``, ``n_hit``, ``items`` (ids as sorted strings) and ``clean_text``.

    ``clean_text`` is the text without the marked spans; it is null where the text is.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    marked = docs.select(row, "text", F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"))
    for number, automaton in enumerate(automata(benchmark, window, block_words)):
        if number:  # written, so that the automata follow each other
            folder = new_workspace(docs.sparkSession, "decontamination")
            marked.write.parquet(folder)
            marked = docs.sparkSession.read.schema(marked.schema).parquet(folder)
        marked = _pass(marked, automaton)
    kinds = {"n_words": T.LongType(), "n_hit": T.LongType(), "clean_text": T.StringType()}
    schema = T.StructType([*marked.select("row", "items").schema.fields, *[T.StructField(*named) for named in kinds.items()]])

    def run(batches):
        for batch in blocks(batches):
            out = []
            for text, hits, valid in zip(utf8(batch.column("text")), batch.column("hits").to_pylist(), batch.column("text").is_valid().to_pylist(), strict=True):
                words = len(text.translate(NORMAL).split())
                if not hits:
                    out.append((words, 0, text if valid else None))
                    continue
                hit = np.unpackbits(np.frombuffer(hits, np.uint8), count=words)
                kept, at = [], 0
                for start, end in _spans(text, hit):
                    kept.append(text[at:start])
                    at = end
                out.append((words, int(hit.sum()), b"".join([*kept, text[at:]])))
            made = [pa.array(x, k) for x, k in zip(zip(*out), [pa.int64(), pa.int64(), pa.binary()], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("items"), *made[:2], made[2].cast(pa.string())], names=["row", "items", *kinds])

    return marked.mapInArrow(run, schema)


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, how many lie in test items, and a digest of those items' ids.

    Null and empty texts have no words and are clean.  Repeated rows are reported each.
    """
    return mark(docs.select("doc_id", "text"), benchmark).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without the spans that repeat test items, and without those that are mostly test items.

    Null and empty texts stay as they are, and repeated rows are treated each.
    """
    marked = mark(docs, benchmark).where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return marked.select(*[F.col("clean_text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report every document of ``documents`` against all items of ``benchmark``."""
    return contamination_report(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
