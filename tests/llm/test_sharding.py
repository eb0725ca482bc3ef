"""Placement on shards: what moves when shards are added or change weight, and how rows are spread."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from pricewell.llm.sharding import assign_shards, even_tree, shard_documents


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(8000).selectExpr("id as doc_id", "repeat('é', cast(id % 7 as int)) as text", "'x' as shard")
    rows = shard_documents(docs).collect()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(40)) and all(120 < n < 290 for n in sizes.values())
    assert all(r.grown_shard in (r.shard, 40) for r in rows) and sum(r.grown_shard == 40 for r in rows) > 100
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(40) for i in range(sizes[s])]
    text = lambda r: ("é" * (r.doc_id % 7)).encode()
    assert all(r.size == len(text(r)) + 16 and r.text_crc32 == zlib.crc32(text(r)) for r in rows)


def test_movement_stays_in_subtrees_whose_weights_change(spark):
    tree = even_tree(12, per_rack=2, per_region=3)
    heavier = [[[(s, 3.0 if s == 5 else w) for s, w in rack] for rack in region] for region in tree]
    keys = spark.range(6000).withColumnRenamed("id", "doc_id")
    before, after = ({r.doc_id: (r.region, r.rack, r.shard) for r in assign_shards(keys, t).collect()} for t in (tree, heavier))
    grown = (0, 2, 5)  # the heavier region, rack and shard
    for key, old in before.items():
        level = next((i for i in range(3) if old[i] != after[key][i]), None)
        assert level is None or after[key][: level + 1] == grown[: level + 1]
    assert all(after[key] == grown for key, old in before.items() if old == grown)
    assert 1100 < sum(new == grown for new in after.values()) < 1500  # three of fourteen parts


def test_each_level_decides(spark):
    keys = spark.range(3000).withColumnRenamed("id", "doc_id")
    flat, deep = ({r.doc_id: r.shard for r in assign_shards(keys, t).collect()} for t in (even_tree(12, 12, 1), even_tree(12, 2, 3)))
    assert sum(flat[k] != deep[k] for k in flat) > 2000
    unused = [[[(0, 0.0), (1, 1.0)]], [[(2, 0.0)]]]
    assert {r.shard for r in assign_shards(keys, unused).collect()} == {1}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    rows = shard_documents(docs).collect()
    assert len(rows) == 4 and len({(r.shard, r.slot) for r in rows}) == 4
    assert shard_documents(docs.where(F.lit(False))).collect() == []
