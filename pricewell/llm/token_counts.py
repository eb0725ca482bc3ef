"""Token counts with a digest cache: each distinct text is encoded once per tokenizer, ever.

The cache is a Parquet table of (digest, n_tokens), where the digest covers the
tokenizer's file and the text.  Texts whose digest is stored take the stored
count.  The others are reduced to distinct ones, encoded, and appended.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.llm.text import blocks, utf8
from pricewell.workspace import new_workspace

TOKENIZER = "piece_bpe_32k.model"
LIMIT = 4096
CACHE_SCHEMA = "digest string, n_tokens long"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def counter(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """Function that counts the tokens of texts: sentencepiece for ``.model`` files, tokenizers for ``.json`` files."""
    if kind == ".model":
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_proto=model).encode
        return lambda texts: [len(ids) for ids in encode(texts, num_threads=1)]
    if kind != ".json":
        raise ValueError(f"no tokenizer library for {kind!r} files")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(found) for found in tokenizer.encode_batch(texts, add_special_tokens=False)]


def encode_misses(texts: DataFrame, model: bytes, kind: str) -> DataFrame:
    """(digest, n_tokens) of distinct (digest, text) rows."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        count = counter(shared.value, kind)
        for batch in blocks(batches):
            made = count([t.decode() for t in utf8(batch.column("text"))])
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(made, pa.int64())], names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, CACHE_SCHEMA)


def read_cache(spark: SparkSession, cache: str) -> DataFrame:
    """The stored counts, one per digest even if two runs stored the same text; none if the cache is new."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """One row per document: UTF-8 bytes, tokens, and whether they exceed ``limit``.  A null text counts as empty.

    ``cache`` is a folder on shared storage; keep it to have later runs encode new texts only.
    """
    spark, model, kind = docs.sparkSession, Path(tokenizer).read_bytes(), Path(tokenizer).suffix
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(sha256(model).hexdigest()), text), 256)
    keyed = docs.select("doc_id", text.alias("text"), digest.alias("digest"))
    misses = keyed.select("digest", "text").dropDuplicates(["digest"]).join(read_cache(spark, cache), "digest", "left_anti")
    encode_misses(misses, model, kind).write.mode("append").parquet(cache)
    # Written first: Spark can divide a much-copied text's rows in a join of plain tables, but not beside an aggregation.
    counts = new_workspace(spark, "text-counts")
    read_cache(spark, cache).write.parquet(counts)
    return keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest").join(
        spark.read.schema(CACHE_SCHEMA).parquet(counts), "digest"
    ).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document of ``documents``, starting from an empty cache."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, new_workspace(spark, "token-counts"), tokenizer_path())
