"""SimHash groups against fingerprints by definition and all pairwise distances."""

import random
import re

import numpy as np
import xxhash

from pricewell.llm.components import connected_components
from pricewell.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links


def by_definition(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(values, distance=3):
    """Smallest index connected with each value, by comparing all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def test_documents_group_by_bit_distance(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "One", "one", "a b", "a b c", "A\x0bb c É", "x " * 5000]
    for _ in range(12):
        words = [rng.choice("abcdefghij") * rng.randrange(1, 5) for _ in range(300)]
        for _ in range(6):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(300)] = "new"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    values = [by_definition(t) for t in texts]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{v:016x}", c) for i, (v, c) in enumerate(zip(values, grouped(values), strict=True))}
    assert len(set(grouped(values))) < len(set(values))  # some groups hold different fingerprints
    kept = sorted(r.doc_id for r in drop_near_duplicates(docs).collect())
    assert kept == sorted(set(grouped(values)))


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(5)
    values = {0, 1, 2**63}
    for base in (rng.getrandbits(64), rng.getrandbits(64) & 0xFFFFFFFF):
        for _ in range(150):  # many share a half, some are near
            high = base ^ (rng.getrandbits(32) & rng.getrandbits(32) & rng.getrandbits(32))
            values |= {high, high ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))}
    values = sorted(values)
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = grouped(values)
    for crowded in (20_000, 20):
        found = {r.node: r.root for r in connected_components(near_links(distinct, crowded=crowded)).collect()}
        roots = [found.get(v, v) for v in signed]
        same = lambda labels: {frozenset(i for i, x in enumerate(labels) if x == label) for label in labels}
        assert same(roots) == same(want)


def test_long_chains_become_one_component(spark):
    chain = [(i + 1, i) for i in range(200)] + [(501, 500)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "node long, other long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {501: 500}


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d", 1), (5, "a b c d", 2), (5, "a b c d", 2), (None, "q w e r", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()) == [(0, 0), (0, 5), (5, 5), (5, 5)]
    assert drop_near_duplicates(docs).count() == 4
    assert near_duplicates(docs.limit(0)).collect() == []


def test_fingerprint_of_one_shingle_is_its_hash():
    assert fingerprint(b"Two words") % 2**64 == xxhash.xxh64_intdigest(b"two words", 42)
