"""SimHash near-duplicates: 64-bit fingerprints that differ in a few bits, grouped into components.

A fingerprint is cut into two halves.  Of at most three differing bits, one half
holds at most one, so two near fingerprints agree on that half once one bit of
it is left out.  Each fingerprint is therefore indexed under its 64 variants with
one bit of one half left out; an equality shuffle brings candidates together, and
their bit distance is verified.

Copies share a fingerprint, so only distinct fingerprints are compared.  Inside a
bucket the search spreads from one fingerprint to all near ones and takes them
out, which yields a link per fingerprint rather than one per pair.  A bucket that
many fingerprints share is divided once more by the same rule on the other half;
its parts leave 18 bits open, so no task ever holds more than 2**18 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.components import connected_components
from pricewell.llm.text import blocks, utf8
from pricewell.workspace import new_workspace

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Fingerprints with one half in common beyond which their buckets are divided again.
CROWDED = 20_000


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()  # of bytes: lower-cases A-Z only and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle + 1)
    stops = ends[min(shingle, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), stops.tolist(), strict=True)), ">u8", n
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 4096):
        counts += np.unpackbits(hashes[at : at + 4096].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    def run(batches):
        for batch in blocks(batches):
            made = [fingerprint(t, shingle) for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made, pa.int64())], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def _one_out(start: int, bits: int) -> list[int]:
    """Masks of a run of bits with each one left out in turn."""
    whole = ((1 << bits) - 1) << start
    return [whole & ~(1 << (start + b)) for b in range(bits)]


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def _masks(masks: list[int]) -> Column:
    return F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks]))


def signatures(distinct: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """(mask, bits, fingerprint): near fingerprints share a mask and the bits under it."""
    under = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits")
    halves = {start: _signed(((1 << 32) - 1) << start) for start in (0, 32)}
    rows = distinct.select("fingerprint", _masks([m for start in halves for m in _one_out(start, 32)]).alias("mask"))
    rows = rows.select("mask", under, "fingerprint")
    full = distinct.select("fingerprint", _masks(list(halves.values())).alias("mask")).groupBy("mask", under).count()
    full = full.where(F.col("count") > crowded)
    if full.isEmpty():
        return rows
    divided = []
    for start, half in halves.items():
        # A crowded half shares a bucket with each half one bit away, in 32 buckets; these are divided.
        buckets = full.where(F.col("mask") == half).select(_masks(_one_out(start, 32)).alias("mask"), F.col("bits").alias("of"))
        buckets = buckets.select("mask", F.col("of").bitwiseAND(F.col("mask")).alias("bits")).distinct()
        quarters = [m for quarter in (32 - start, 48 - start) for m in _one_out(quarter, 16)]
        inside = rows.join(buckets, ["mask", "bits"], "left_semi").select("fingerprint", "mask", _masks(quarters).alias("more"))
        divided.append(inside.select("fingerprint", F.col("mask").bitwiseOR(F.col("more")).alias("mask")).select("mask", under, "fingerprint"))
        rows = rows.join(buckets, ["mask", "bits"], "left_anti").select("mask", "bits", "fingerprint")
    return rows.union(divided[0]).union(divided[1])


def spread(members: np.ndarray, distance: int = MAX_DISTANCE) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join exactly those members of a bucket that near ones connect: (member, newly reached members)."""
    left, queue = members, []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        node = queue.pop()
        near = np.bitwise_count((left ^ node).view(np.uint64)) <= distance
        if near.any():
            found = left[near]
            yield node, found
            queue.extend(found)
            left = left[~near]


def near_links(distinct: DataFrame, distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Links (node > other) between distinct fingerprints, enough to connect all near ones."""

    def link(groups: list[np.ndarray]) -> pa.RecordBatch:
        pairs = [(np.full(len(found), node), found) for g in groups for node, found in spread(g, distance)]
        a, b = (np.concatenate([p[i] for p in pairs] or [np.zeros(0, np.int64)]) for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["node", "other"])

    def run(batches):
        rest: list[np.ndarray] = []  # the bucket that may go on in the next batch
        last = None
        for batch in batches:
            mask, bits, member = (c.to_numpy() for c in batch.columns)
            cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(bits) != 0)) + 1
            bounds = np.concatenate(([0], cuts, [len(mask)])) if len(mask) else np.zeros(1, int)
            if not len(mask):
                continue
            done = []
            if last is not None and last != (mask[0], bits[0]):
                done.append(np.concatenate(rest))
                rest = []
            rest.append(member[: bounds[1]])
            if len(bounds) > 2:
                done.append(np.concatenate(rest))
                several = np.flatnonzero(np.diff(bounds[1:-1]) > 1) + 1
                done += [member[bounds[i] : bounds[i + 1]] for i in several]
                rest = [member[bounds[-2] :]]
            last = (mask[-1], bits[-1])
            yield link(done)
        if rest:
            yield link([np.concatenate(rest)])

    sorted_buckets = signatures(distinct, crowded).repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint")
    return sorted_buckets.mapInArrow(run, "node long, other long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, crowded: int = CROWDED
) -> DataFrame:
    """One row per document: its fingerprint in hex and the smallest doc_id it is connected with.

    Texts without words, null ones included, have fingerprint zero and are linked like any other.
    A component without any doc_id has a null component_id.
    """
    spark, folder = docs.sparkSession, new_workspace(docs.sparkSession, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{folder}/fingerprints")
    rows = spark.read.parquet(f"{folder}/fingerprints")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    roots = connected_components(near_links(distinct.select("fingerprint"), distance, crowded))
    member = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    member.join(smallest, "root").select("fingerprint", "component_id").write.parquet(f"{folder}/components")
    components = spark.read.parquet(f"{folder}/components")
    return rows.join(components, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without those connected to one of smaller doc_id; rows without doc_id stay."""
    found = near_duplicates(docs, shingle, distance).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def simhash_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group every document of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
