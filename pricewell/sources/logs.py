"""Raw service log lines parsed into one typed audit table.

The api writes ``YYYY/MM/DD HH:MM:SS `` then compact JSON; the model and
ingestion services write bare JSON; failures are plain text, sometimes with a
multi-line trace.  A line parses when the text from its first '{' to its end
is one complete JSON object.  Fields are read as text and then cast, so a
quoted number does not void the whole line.  The log shipper repeats some
lines under a new ``line_id``: a line equal in service, logged_at and text to
an earlier one is dropped (a map-side-combined aggregate, so heavy repeats
never gather in one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.json import from_first_brace, is_one_object, wrapped_parse

FIELDS = {
    "request_id": "string",
    "ticker": "string",
    "model_version": "string",
    "latency_ms": "bigint",
    "status_code": "int",
    "rows_ingested": "bigint",
    "path": "string",
    "method": "string",
}
_JSON_TYPE = "struct<" + ", ".join(f"{k}:string" for k in FIELDS) + ">"
_BASE = ["line_id", "service", "logged_at", "line"]
INGESTION_FAILURE_PREFIX = "Ingestion failed for "


def drop_repeats(logs: DataFrame) -> DataFrame:
    """Keep the earliest line_id of each (service, logged_at, line)."""
    return logs.groupBy("service", "logged_at", "line").agg(F.min("line_id").alias("line_id"))


def classify_lines(logs: DataFrame) -> DataFrame:
    """De-duplicated lines with ``parsed`` and, when parsed, the typed fields.

    Each line is parsed once, in its own projection (the text wrapped as a
    one-element JSON array, which also proves it is one complete object).
    """
    text = drop_repeats(logs).select(*_BASE, from_first_brace(F.col("line")).alias("_text"))
    wrapped = text.select(*_BASE, "_text", wrapped_parse(F.col("_text"), _JSON_TYPE).alias("_w"))
    ok = is_one_object(F.col("_text"), F.col("_w"))
    rec = F.col("_w")[0]
    fields = [F.when(ok, rec[k].try_cast(t) if t != "string" else rec[k]).alias(k) for k, t in FIELDS.items()]
    return wrapped.select(*_BASE, ok.alias("parsed"), *fields)


def parse_service_logs(logs: DataFrame) -> DataFrame:
    """Parsed, non-repeated lines in the common audit schema."""
    return classify_lines(logs).where("parsed").select("line_id", "service", "logged_at", *FIELDS)


def unparsed_lines(logs: DataFrame) -> DataFrame:
    """Non-repeated lines that do not parse: the quarantine."""
    return classify_lines(logs).where(~F.col("parsed")).select("line_id", "service", "logged_at", "line")


def write_parsed_logs(logs: DataFrame, folder: str) -> DataFrame:
    """Write all lines in one pass, those that do not parse in a partition of their own; returns the parsed ones.

    The quarantine is the partition ``parsed=false``, with the text of its lines.
    """
    lines = classify_lines(logs).withColumn("line", F.when(~F.col("parsed"), F.col("line")))
    lines.write.mode("overwrite").partitionBy("parsed").parquet(folder)
    written = logs.sparkSession.read.schema(lines.schema).parquet(folder)
    return written.where("parsed").select("line_id", "service", "logged_at", *FIELDS)
