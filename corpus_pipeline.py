"""Prepare a text corpus for training: from raw documents to token sequences.

Each stage takes (spark, docs, folder) and returns the documents that it keeps,
as it leaves their texts; the last one returns tokens.  ``run`` writes every
stage's result to the shared checkpoint folder and reads it back for the next,
so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell.llm.decontamination import decontaminate
from pricewell.llm.passages import cut_repeated_passages
from pricewell.llm.quality_rules import apply_quality_rules
from pricewell.llm.sentence_pieces import encode_texts
from pricewell.llm.simhash import drop_near_duplicates
from pricewell.llm.token_counts import tokenizer_path
from pricewell.workspace import new_workspace


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject short, repetitive and depleted documents, and take out lines that recur across a host."""
    return apply_quality_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave each long passage in its earliest document only."""
    return cut_repeated_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out the test items of ``benchmark``, and drop documents that mostly consist of them."""
    return decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as vocabulary pieces."""
    return encode_texts(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    work = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
