"""Exact top-k search: the highest inner products of query vectors with all vectors, by exhaustive accumulation.

Vectors are turned into whole numbers and stored by component ("term") as
postings: the vectors with a weight there, and the weights.  A query adds its own
weight times those postings, term after term, to an array with one score per
vector.  A partition selection then finds its k best, and the best of all blocks
are merged.

Vectors and queries are dealt into blocks of bounded size, and every query block
meets every vector block in a task of its own.  No block grows with the table,
and a lost executor costs the pairs of blocks that it was working on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 10
SCALE = 1024.0
QUERY_BLOCK = 8_192
VECTOR_BLOCK = 32_768
#: Blocks are made smaller than that for small tables, so that all cores have work.
SMALLEST_BLOCK = 1_024
LONG = 2**63 - 1

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def whole_numbers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and whole weight of each non-zero component; weights are exact doubles."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    weights = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    used = np.flatnonzero(weights)
    return rows[used], terms[used], weights[used]


def number_type(vectors: np.ndarray, queries: np.ndarray, terms: int) -> type:
    """The narrowest type that holds every score: 32 or 64 bits, or Python's unbounded integers."""
    largest = terms * float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
    return np.int32 if largest < 2**31 else np.int64 if largest < 2**62 else object


def as_type(weights: np.ndarray, kind: type) -> np.ndarray:
    return np.array([int(w) for w in weights], object) if kind is object else weights.astype(kind)


def postings(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
    """For each term the vectors that have it and their weights; a slice where all vectors do."""
    order = np.argsort(terms, kind="stable")
    rows, weights = rows[order], weights[order]
    names, starts = np.unique(terms[order], return_index=True)
    parts = zip(names.tolist(), np.split(rows, starts[1:]), np.split(weights, starts[1:]), strict=True) if len(names) else []
    return {t: (slice(None) if len(r) == size else r, w) for t, r, w in parts}


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; the earlier place wins a tie."""
    if len(scores) <= k:
        return np.arange(len(scores))
    limit = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > limit)
    return np.concatenate((above, np.flatnonzero(scores == limit)[: k - len(above)]))


def search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best vectors of one block for each query of another."""
    vectors = vectors.sort_by("vec_id")
    ids = vectors.column("vec_id").to_numpy()
    rows, terms, weights = whole_numbers(vectors.column("embedding"))
    q_rows, q_terms, q_weights = whole_numbers(queries.column("embedding"))
    kind = number_type(weights, q_weights, int(terms.max(initial=0)) + 1)
    index = postings(rows, terms, as_type(weights, kind), len(ids))
    q_weights = as_type(q_weights, kind)
    starts = np.searchsorted(q_rows, np.arange(queries.num_rows + 1))
    found = []
    for row, query in enumerate(queries.column("vec_id").to_pylist()):
        scores = np.zeros(len(ids), kind)
        for at in range(starts[row], starts[row + 1]):
            if q_terms[at] in index:
                where, there = index[q_terms[at]]
                scores[where] += q_weights[at] * there
        if kind is object:
            scores = np.clip(scores, -LONG, LONG).astype(np.int64)
        own = ids == query
        places = best(scores, k + int(own.sum()))
        places = places[~own[places]]
        found.append(pa.Table.from_arrays([pa.array([query] * len(places), pa.int64()), pa.array(ids[places], pa.int64()), pa.array(scores[places], pa.int64())], schema=FOUND))
    return pa.concat_tables(found) if found else FOUND.empty_table()


def dealt(rows: DataFrame, own: int, other: int, cell: Column) -> DataFrame:
    """Rows in ``own`` blocks by id, each row once for every one of the ``other`` side's blocks."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(own)).alias("own")
    paired = rows.select("vec_id", "embedding", block, F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias("other"))
    return paired.select("vec_id", "embedding", cell.cast("int").alias("cell")).repartition(own * other, "cell")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k rows of ``vectors`` with the highest scores for each row of ``queries``: (query_id, rank, vec_id, score).

    Both have the columns vec_id and embedding.  A vector never finds rows of its
    own id; ties go to the smaller id.  Rows without an id, without a vector, or
    with components that are null or not finite take no part.  Vectors of unequal
    length are compared in the components that both have.  A repeated query id
    searches once, with its smallest vector; repeated vectors are found as often
    as they occur.  Scores beyond 64 bits are held at that limit.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    vectors, queries = (rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite) for rows in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    n_vectors, n_queries = vectors.count(), queries.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    size = min(VECTOR_BLOCK, max(SMALLEST_BLOCK, n_vectors // (4 * cores)))
    v_blocks, q_blocks = -(-max(n_vectors, 1) // size), -(-max(n_queries, 1) // QUERY_BLOCK)
    left = dealt(queries, q_blocks, v_blocks, F.col("other") * q_blocks + F.col("own"))
    right = dealt(vectors, v_blocks, q_blocks, F.col("own") * q_blocks + F.col("other"))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        return search_block(a, b, k)

    found = left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search all of ``embeddings`` with every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
