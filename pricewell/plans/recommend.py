"""Recommendation and prediction answers for batches of requests.

One output row per request.  The recommendation service refuses a blank
ticker (400), answers not found for a ticker without stored bars (404) and
otherwise attaches the regime score of the default model version (200).
The prediction service scores any non-blank ticker, known or not, with the
version the caller asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.functions.tickers import normalize_ticker, strip_unicode_space
from pricewell.operators.lookup import mark_known
from pricewell.operators.scoring import SCORE_COLUMNS, Scorer, placeholder_scorer, resolve_model_version
from pricewell.schema import DEFAULT_MODEL_VERSION, MODEL_NAME, NO_DATA_FOUND, TICKER_NOT_FOUND, TICKER_REQUIRED

RECOMMENDATION = "/recommendation"
PREDICT = "/predict"
INGEST = "/ingest"
TRANSFORM = "/transform"


def request_id(header: str = "request_id", seq: str = "seq") -> Column:
    """The caller's correlation id without surrounding white space, else ``req-<seq>``.

    Generated ids derive from the arrival sequence, not the clock, so a
    retried task produces the same id.
    """
    stripped = strip_unicode_space(header)
    return F.coalesce(F.nullif(stripped, F.lit("")), F.concat(F.lit("req-"), F.col(seq).cast("string")))


def on_path(requests: DataFrame, *paths: str) -> DataFrame:
    return requests.where(F.col("path").isin(list(paths)))


def recommend(requests: DataFrame, bars: DataFrame, scorer: Scorer = placeholder_scorer, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Answer '/recommendation' requests: status, error and, for 200 only, the scores."""
    reqs = on_path(requests, RECOMMENDATION).select(
        "seq", "received_at", request_id().alias("request_id"), normalize_ticker("ticker").alias("ticker")
    )
    marked = mark_known(reqs, bars)
    status = F.when(F.col("ticker").isNull(), F.lit(400)).when(~F.col("known"), F.lit(404)).otherwise(F.lit(200))
    error = F.when(status == 400, F.lit(TICKER_REQUIRED)).when(status == 404, F.lit(TICKER_NOT_FOUND))
    answered = marked.withColumns({"status_code": status.cast("int"), "error": error})
    scored = scorer(answered.withColumn("model_version", F.lit(model_version)))
    ok = F.col("status_code") == 200
    return scored.select(
        "seq",
        "received_at",
        "request_id",
        "ticker",
        "status_code",
        "error",
        *[F.when(ok, F.col(c)).alias(c) for c in ["model_version"] + SCORE_COLUMNS],
    )


def recommend_tickers(requests: DataFrame, bars: DataFrame, scorer: Scorer = placeholder_scorer) -> DataFrame:
    """The recommendation answers in their published shape."""
    return recommend(requests, bars, scorer).drop("received_at")


def predict_regime(requests: DataFrame, scorer: Scorer = placeholder_scorer) -> DataFrame:
    """Score every '/predict' request with a non-blank ticker, known or not."""
    reqs = on_path(requests, PREDICT).select(
        "seq", normalize_ticker("ticker").alias("ticker"), resolve_model_version("model_version").alias("model_version")
    )
    return scorer(reqs.where(F.col("ticker").isNotNull())).select("seq", "ticker", "model_version", *SCORE_COLUMNS)


def resolve_model_versions(requests: DataFrame) -> DataFrame:
    """Each '/predict' request with the model name and the version that serves it."""
    return on_path(requests, PREDICT).select(
        "seq", F.lit(MODEL_NAME).alias("model_name"), resolve_model_version("model_version").alias("model_version")
    )


def reject_blank_ticker(requests: DataFrame) -> DataFrame:
    """Ticker-taking requests with status 400 when the ticker is blank, else null (the request goes on)."""
    reqs = on_path(requests, RECOMMENDATION, PREDICT, INGEST)
    ticker = normalize_ticker("ticker")
    return reqs.select(
        "seq", "path", ticker.alias("ticker"), F.when(ticker.isNull(), F.lit(400)).cast("int").alias("status_code")
    )


def ingest_request_outcomes(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Answer '/ingest' requests: 400 blank, 404 when no landed row has the ticker, else 200."""
    reqs = on_path(requests, INGEST).select("seq", normalize_ticker("ticker").alias("ticker"))
    landed_tickers = landed.select(normalize_ticker("ticker").alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    marked = reqs.join(landed_tickers.withColumn("_has", F.lit(True)), "ticker", "left")
    status = F.when(F.col("ticker").isNull(), F.lit(400)).when(F.col("_has").isNull(), F.lit(404)).otherwise(F.lit(200))
    detail = F.when(status == 400, F.lit(TICKER_REQUIRED)).when(status == 404, F.lit(NO_DATA_FOUND))
    return marked.select("seq", "ticker", status.cast("int").alias("status_code"), detail.alias("detail"))


def prediction_distribution_daily(answers: DataFrame) -> DataFrame:
    """Successful recommendations per UTC day, most probable regime and risk level."""
    from pricewell.functions.values import utc_date
    from pricewell.operators.scoring import top_regime

    ok = answers.where(F.col("status_code") == 200)
    return ok.groupBy(
        utc_date("received_at").alias("day"), top_regime().alias("regime"), F.col("risk_signal")
    ).agg(F.count(F.lit(1)).alias("predictions"))
