"""Statistics over the parsed service logs: latency, error rates, traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.values import utc_date
from pricewell.sources.logs import INGESTION_FAILURE_PREFIX, classify_lines

# percentile_approx accuracy: relative rank error 1/accuracy (here 0.01%).
PERCENTILE_ACCURACY = 10000


def latency_percentiles(parsed: DataFrame) -> DataFrame:
    """p50/p95/p99 latency per (service, path) from lines that carry a latency.

    ``percentile_approx`` merges per-partition sketches, so a hot path never
    needs its values in one place; the rank error is far below 1%.
    """
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    agg = parsed.where(F.col("latency_ms").isNotNull()).groupBy("service", "path").agg(
        F.count(F.lit(1)).alias("requests"), q.alias("_q")
    )
    return agg.select(
        "service", "path", "requests", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p95", "p99"])]
    )


def log_events(logs: DataFrame) -> DataFrame:
    """Request events: parsed lines with a status, plus ingestion failure lines as 500s on /ingest."""
    lines = classify_lines(logs)
    failure = ~F.col("parsed") & F.col("line").startswith(INGESTION_FAILURE_PREFIX)
    return lines.where((F.col("parsed") & F.col("status_code").isNotNull()) | failure).select(
        "line_id",
        F.when(failure, F.lit("ingestion")).otherwise(F.col("service")).alias("service"),
        F.when(failure, F.lit("/ingest")).otherwise(F.col("path")).alias("path"),
        "logged_at",
        F.when(failure, F.lit(500)).otherwise(F.col("status_code")).alias("status_code"),
    )


def error_rates(logs: DataFrame) -> DataFrame:
    """Requests, server and client errors per service, path and UTC day."""
    ev = log_events(logs)
    agg = ev.groupBy("service", "path", utc_date("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status_code") >= 500, F.lit(1))).alias("server_errors"),
        F.count(F.when(F.col("status_code").between(400, 499), F.lit(1))).alias("client_errors"),
    )
    return agg.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


def request_traces(parsed: DataFrame) -> DataFrame:
    """Each non-empty request id across services: line count, services, first/last time, worst status."""
    return (
        parsed.where(F.col("request_id").isNotNull() & (F.col("request_id") != ""))
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_set("service")).alias("services"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.max("status_code").alias("max_status"),
        )
    )


def model_served_per_request(parsed: DataFrame) -> DataFrame:
    """Successful api recommendations with the model versions the model service logged for their id."""
    api = parsed.where(
        (F.col("service") == "api") & (F.col("path") == "/recommendation") & (F.col("status_code") == 200)
    ).select("line_id", "request_id", "logged_at", F.col("model_version").alias("api_model_version"))
    served = (
        parsed.where((F.col("service") == "model") & (F.col("path") == "/predict") & F.col("request_id").isNotNull())
        .groupBy("request_id")
        .agg(F.array_sort(F.collect_set("model_version")).alias("served_versions"))
    )
    return api.join(served, "request_id", "left").select(
        "line_id",
        "request_id",
        "logged_at",
        "api_model_version",
        F.coalesce(F.col("served_versions"), F.array().cast("array<string>")).alias("served_versions"),
    )
