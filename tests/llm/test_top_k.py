"""Exact search against sorting all inner products, with ties, odd vectors and blocks of any size."""

import math
import random

import pytest

from pricewell.llm import top_k as search

SCHEMA = "vec_id long, embedding array<float>, rank int, score string"


def by_sorting(rows, queries, k):
    whole = lambda v: [math.floor(1024 * x) for x in v]
    good = [(i, whole(v)) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in good:
        if q in queries:
            held = lambda s: max(-search.LONG, min(search.LONG, s))
            scores = sorted((-held(sum(x * y for x, y in zip(a, b, strict=False))), i) for i, b in good if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(8192, 32768), (3, 17)])
def test_search_equals_sorting(spark, monkeypatch, blocks):
    monkeypatch.setattr(search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(search, "VECTOR_BLOCK", blocks[1])
    monkeypatch.setattr(search, "SMALLEST_BLOCK", 1)
    rng = random.Random(12)
    vector = lambda: [rng.choice([0.0, 0.0, rng.gauss(0, 1)]) for _ in range(rng.choice([6, 6, 5]))]
    vectors = [vector() for _ in range(60)]
    rows = [(i, rng.choice(vectors)) for i in range(-20, 130)]  # many equal vectors, so many ties
    rows += [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")] * 6), (204, []), (None, [1.0] * 6)]
    rows = [(*r, 1, "x") for r in rows]
    queries = {i for i in range(-20, 205) if i % 7 == 0} | {204}
    frame = spark.createDataFrame(rows, SCHEMA)
    got = search.top_k(frame, frame.where(frame.vec_id.isin(list(queries)))).collect()
    assert sorted(map(tuple, got)) == by_sorting(rows, queries, 10)


def test_large_components_and_small_tables(spark):
    rows = [(0, [1e6, -1.0], 1, ""), (1, [1e6, 1.0], 1, ""), (2, [-3e38, 5.0], 1, ""), (3, [3e38, 5.0], 1, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, search.top_k(frame, frame).collect())) == by_sorting(rows, range(4), 10)
    assert search.top_k(frame.limit(0), frame.limit(0)).collect() == []
    assert search.top_k(frame, frame.limit(1)).count() == 3
    repeated = frame.limit(1).union(frame)
    assert [tuple(r) for r in search.top_k(repeated, frame.where("vec_id = 1"), 2).collect()] == [(1, 1, 3, search.LONG), (1, 2, 0, 1_024_000_000**2 - 1024**2)]
