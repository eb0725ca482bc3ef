"""Stored regime models, and recommendation answers scored by them.

Each registered model version names its training window (train_start,
train_end; a missing bound is open).  ``store_fits`` fits every version to every
ticker on the returns of that window, and keeps the fit for good: later runs add
only what is not stored yet.

A request is scored by the version active when it arrived (following activations
and rollbacks), at the ticker's latest bar strictly before the request's UTC day,
given the returns from train_start on.  Only the versions, tickers and days that
requests ask for are scored.

confidence is the largest probability; risk_signal is 'high' when bear has at
least even odds, 'low' when bull has, else 'moderate'.  A request answered 200
without an estimate (no active version, no fitted model, or no earlier bar)
keeps null scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewell.functions import hmm
from pricewell.functions.values import utc_date
from pricewell.operators.features import FEATURES
from pricewell.operators.regimes import FIT_SCHEMA, fit_versions, probabilities_at, probabilities_map, risk_from
from pricewell.operators.requests import active_model_at, latest_bar_asof, shadow_intervals, version_in_force
from pricewell.plans.recommend import recommend
from pricewell.sources.store import TableStore
from pricewell.workspace import new_run

FITS = "regime_fits"


def registered_versions(releases: DataFrame) -> DataFrame:
    """Feature version and training window of each registered version (its latest register event wins)."""
    settings = F.struct("feature_version", "train_start", "train_end")
    latest = releases.where(F.col("action") == "register").groupBy("model_version").agg(F.max_by(settings, "release_id").alias("r"))
    return latest.select("model_version", "r.*")


def store_fits(store: TableStore, bars: DataFrame, releases: DataFrame) -> DataFrame:
    """Fit what is not stored yet, one row per version and ticker, and return all stored fits."""
    schema = StructType.fromDDL(FIT_SCHEMA)
    # One entry per registered version, so the list stays short; each ticker gets a row for each of them.
    versions = [F.struct(*[F.lit(value).cast(kind).alias(name) for name, kind, value in zip(row.asDict(), ("string", "string", "date", "date"), row)])
                for row in registered_versions(releases).collect()]
    if versions:
        wanted = bars.select("ticker").distinct().select("ticker", F.explode(F.array(*versions)).alias("v")).select("ticker", "v.*")
        missing = wanted.join(store.read(FITS, schema), ["model_version", "ticker"], "left_anti")
        if not missing.isEmpty():
            # Staged, as inserting reads the rows twice.
            fits = f"{store.scratch_dir(new_run('fits'))}/fits"
            fit_versions(bars, missing).write.parquet(fits)
            store.insert(FITS, store.spark.read.schema(schema).parquet(fits), ["ticker", "model_version"])
    return store.read(FITS, schema)


def _answers(requests: DataFrame, bars: DataFrame, releases: DataFrame) -> DataFrame:
    """The recommendation answers with ``active_version`` and ``bar_date``, the bar to score at."""
    answers = recommend(requests, bars).select("seq", "received_at", "request_id", "ticker", "status_code", "error")
    dated = latest_bar_asof(answers.withColumn("_day", F.date_sub(utc_date("received_at"), 1)), bars, "_day")
    return active_model_at(dated.drop("_day", "first_date", "bars_so_far"), releases)


def _scored(answers: DataFrame, version: str, probabilities: DataFrame) -> DataFrame:
    """Add the probabilities that ``version`` gives at the answer's bar, as p_bull, p_bear and p_sideways."""
    keyed = probabilities.withColumnsRenamed({"model_version": version, "date": "bar_date"})
    return answers.join(keyed, [version, "ticker", "bar_date"], "left")


def _asked(answers: DataFrame, version: str) -> DataFrame:
    return answers.where("status_code = 200").select(F.col(version).alias("model_version"), "ticker", F.col("bar_date").alias("date"))


def regime_scores(requests: DataFrame, bars: DataFrame, releases: DataFrame, fits: DataFrame) -> DataFrame:
    """One row per recommendation request with model-based regime scores."""
    answers = _answers(requests, bars, releases)
    scored = _scored(answers, "active_version", probabilities_at(_asked(answers, "active_version"), bars, fits))
    ok = (F.col("status_code") == 200) & F.col("p_bull").isNotNull()
    return scored.select(
        "seq",
        "request_id",
        "ticker",
        "status_code",
        "error",
        F.when(F.col("status_code") == 200, F.col("active_version")).alias("model_version"),
        F.when(ok, probabilities_map()).alias("regime_probabilities"),
        F.when(ok, F.greatest("p_bull", "p_bear", "p_sideways")).alias("confidence"),
        F.when(ok, risk_from(F.col("p_bull"), F.col("p_bear"))).alias("risk_signal"),
        F.when(ok, F.array(*[F.lit(f) for f in FEATURES])).alias("top_features"),
        F.when(ok, F.col("bar_date")).alias("as_of_bar"),
    )


def compare_shadow(requests: DataFrame, bars: DataFrame, releases: DataFrame, fits: DataFrame) -> DataFrame:
    """How the newest version not yet activated would have answered, against the active one.

    One row per pair of active and shadow version.  A request counts as unscored
    when one of the two has no estimate for it.
    """
    served = _answers(requests, bars, releases).where("status_code = 200 and active_version is not null")
    both = version_in_force(served, shadow_intervals(releases), "shadow_version").where("shadow_version is not null")
    probabilities = probabilities_at(_asked(both, "active_version").unionByName(_asked(both, "shadow_version")), bars, fits)
    columns = [f"p_{r}" for r in hmm.REGIMES]
    first = _scored(both, "active_version", probabilities).withColumnsRenamed({c: f"active_{c}" for c in columns})
    rows = _scored(first, "shadow_version", probabilities)

    def top(prefix: str) -> F.Column:
        values = F.array(*[F.col(prefix + c) for c in columns])
        return F.array_position(values, F.array_max(values))

    scored = F.col("p_bull").isNotNull() & F.col("active_p_bull").isNotNull()
    risks = risk_from(F.col("p_bull"), F.col("p_bear")), risk_from(F.col("active_p_bull"), F.col("active_p_bear"))
    distance = sum(F.abs(F.col(c) - F.col(f"active_{c}")) for c in columns) / 2
    return rows.groupBy(F.col("active_version").alias("model_version"), "shadow_version").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~scored).alias("unscored"),
        F.count_if(scored & (top("") == top("active_"))).alias("same_regime"),
        F.count_if(scored & (risks[0] == risks[1])).alias("same_risk"),
        F.avg(F.when(scored, distance)).alias("mean_distance"),
    )
