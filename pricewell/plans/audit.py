"""Audit records in the services' common log schema, appended as JSON lines.

Each service logs its own shape; the audit store keeps one nullable superset
(request_id, ticker, model_version, latency_ms, status_code, rows_ingested,
path, method, service) plus the key of the record's source row.  Records are
derived from a batch of outcomes, so a record exists for every outcome, not
only for successes.  Each run writes its own folder under the audit root, and
a retried run rewrites that folder, so records land once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.functions.values import elapsed_ms
from pricewell.operators.lookup import mark_known, with_normalized_ticker
from pricewell.plans.recommend import RECOMMENDATION, TRANSFORM, on_path, request_id
from pricewell.schema import AUDIT_SCHEMA, DEFAULT_MODEL_VERSION


def recommendation_audit(answers: DataFrame) -> DataFrame:
    """One api record per recommendation answer; the model version is the default even for 400 and 404."""
    return answers.select(
        "seq",
        "request_id",
        F.coalesce(F.col("ticker"), F.lit("")).alias("ticker"),
        F.lit(DEFAULT_MODEL_VERSION).alias("model_version"),
        F.lit(None).cast("bigint").alias("latency_ms"),
        F.col("status_code").cast("int").alias("status_code"),
        F.lit(None).cast("bigint").alias("rows_ingested"),
        F.lit("/recommendation").alias("path"),
        F.lit("GET").alias("method"),
        F.lit("api").alias("service"),
    )


def reply_audit(requests: DataFrame, replies: DataFrame, bars: DataFrame) -> DataFrame:
    """One api record per answered recommendation or transform request, with its latency.

    A dependency that could not be reached fails the request: the database
    before the ticker is looked up, the model after it.
    """
    asked = on_path(requests, RECOMMENDATION, TRANSFORM).where(F.col("service") == "api")
    answered = asked.withColumn("request_id", request_id()).join(replies.select("seq", "replied_at", "unreachable"), "seq")
    marked = mark_known(with_normalized_ticker(answered), bars)
    looked_up = F.col("path") == RECOMMENDATION
    status = (
        F.when(looked_up & F.col("ticker").isNull(), 400)
        .when(F.col("unreachable") == "database", 500)
        .when(looked_up & ~F.col("known"), 404)
        .when(looked_up & (F.col("unreachable") == "model"), 502)
        .otherwise(200)
    )
    return marked.select(
        "seq",
        "request_id",
        F.coalesce(F.col("ticker"), F.lit("")).alias("ticker"),
        F.lit(DEFAULT_MODEL_VERSION).alias("model_version"),
        elapsed_ms("received_at", "replied_at").alias("latency_ms"),
        status.cast("int").alias("status_code"),
        "path",
        "method",
        "service",
    )


def ingest_audit(summary: DataFrame) -> DataFrame:
    """One ingestion record per download outcome."""
    status = (
        F.when(F.col("status") == "success", F.lit(200))
        .when(F.col("status") == "invalid", F.lit(400))
        .when(F.col("status") == "failed", F.lit(500))
    )
    return summary.select(
        "batch_id",
        F.concat(F.lit("req-"), F.col("batch_id").cast("string")).alias("request_id"),
        F.coalesce(F.col("ticker"), F.lit("")).alias("ticker"),
        F.lit(None).cast("string").alias("model_version"),
        F.lit(None).cast("bigint").alias("latency_ms"),
        status.cast("int").alias("status_code"),
        F.when(status == 200, F.col("rows_ingested")).cast("bigint").alias("rows_ingested"),
        F.lit("/ingest").alias("path"),
        F.lit("POST").alias("method"),
        F.lit("ingestion").alias("service"),
    )


def append_audit(records: DataFrame, audit_root: str, run_id: str) -> str:
    """Write records as one JSON object per line under ``<audit_root>/run=<run_id>``; returns the folder."""
    out = f"{audit_root.rstrip('/')}/run={run_id}"
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    return out


def read_audit(spark: SparkSession, folder: str, key: T.StructField) -> DataFrame:
    """Read audit records back with their declared schema."""
    schema = T.StructType([key] + list(AUDIT_SCHEMA.fields))
    return spark.read.schema(schema).json(folder)
