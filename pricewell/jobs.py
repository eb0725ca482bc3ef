"""Ready-to-run jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.  Jobs
that write tables do so in a fresh workspace under ``spark.checkpoint.dir``
(or under ``warehouse`` when given) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions import tickers as _tickers
from pricewell.operators import explore, fill, landed, lookup
from pricewell.plans import recommend as rec
from pricewell.plans.ingest import failed_batches as _failed_batches
from pricewell.plans.transform import forward_fill_prices as _forward_fill_prices
from pricewell.schema import VALUES
from pricewell.sources.store import TableStore
from pricewell.sources.tables import read_table, table_exists
from pricewell.workspace import new_run, new_workspace
from pricewell.plans import adjust as _adjust
from pricewell.plans import audit as _audit
from pricewell.plans import backfill as _backfill
from pricewell.plans import merges as _merges
from pricewell.plans.ingest import ingest_landed as _ingest_landed
from pricewell.plans.transform import incremental_refresh as _incremental_refresh
from pricewell.schema import PRICE_SCHEMA
from pricewell.operators import breaks as _breaks
from pricewell.operators import features as _features
from pricewell.operators import latency as _latency
from pricewell.operators import logstats as _logstats
from pricewell.operators import regimes as _regimes
from pricewell.operators import requests as _req_stats
from pricewell.operators import walkforward as _walkforward
from pricewell.plans import calibration as _calibration
from pricewell.plans import direction as _dir
from pricewell.plans import model_scores as _model_scores
from pricewell.plans import payloads as _payload_plan
from pricewell.plans import retrain as _retrain
from pricewell.sources import logs as _log_src
from pricewell.sources import payloads as _payload_src

FIVE_YEARS_AS_OF = dt.date(2026, 12, 31)


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bars; none if the table does not exist yet."""
    if not table_exists(spark, folder, "stored_bars"):
        return spark.createDataFrame([], PRICE_SCHEMA)
    return read_table(spark, folder, "stored_bars")


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_bars")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_requests")


# -- stored price table ------------------------------------------------------
def scan_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The stored price table exactly as stored, with its declared schema."""
    return _bars(spark, folder)


def filter_ticker(spark: SparkSession, folder: str, ticker: str = "QXV") -> DataFrame:
    """One ticker's stored bars by exact match."""
    return lookup.filter_ticker(_bars(spark, folder), ticker).select("date", *VALUES)


def ticker_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return fill.ticker_date_bounds(_bars(spark, folder))


def daily_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return fill.daily_calendar(_bars(spark, folder))


def calendar_left_join(spark: SparkSession, folder: str) -> DataFrame:
    return fill.calendar_left_join(_bars(spark, folder))


def fill_groups(spark: SparkSession, folder: str) -> DataFrame:
    return fill.fill_groups(_bars(spark, folder))


def carry_first_value(spark: SparkSession, folder: str) -> DataFrame:
    return fill.carry_first_value(_bars(spark, folder))


def forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """The forward-filled daily series, without writing it."""
    return fill.forward_fill(_bars(spark, folder))


def gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return fill.gap_report(_bars(spark, folder))


def upsert_count(spark: SparkSession, folder: str) -> DataFrame:
    return fill.upsert_count(_bars(spark, folder))


def distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return explore.distinct_tickers(_bars(spark, folder))


def sorted_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return explore.sorted_tickers(_bars(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return explore.preview_rows(_bars(spark, folder), n)


CENSUS_TABLES = ["landed_bars", "stored_bars", "price_payloads", "api_requests", "service_logs", "model_releases"]


def table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each price-service table present in ``folder``."""
    present = {t: read_table(spark, folder, t) for t in CENSUS_TABLES if table_exists(spark, folder, t)}
    return explore.table_census(spark, present)


def forward_fill_prices(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Fill the stored bars and upsert them into the clean table; returns the rows upserted."""
    store = TableStore(spark, warehouse or new_workspace(spark, "forward-fill"))
    rows, _ = _forward_fill_prices(spark, _bars(spark, folder), store, run_id=new_run("fill"))
    return rows


# -- landed downloads --------------------------------------------------------
def dedupe_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return landed.dedupe_landed_rows(_landed(spark, folder))


def conform_bars(spark: SparkSession, folder: str) -> DataFrame:
    return landed.conform_bars(_landed(spark, folder))


def coerce_types(spark: SparkSession, folder: str) -> DataFrame:
    return landed.coerce_types(_landed(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return landed.check_not_null(_landed(spark, folder))


def check_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    return landed.check_ohlcv(_landed(spark, folder))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return landed.validation_summary(_landed(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return landed.duplicate_keys(_landed(spark, folder))


def future_dated_bars(spark: SparkSession, folder: str) -> DataFrame:
    return landed.future_dated_bars(_landed(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return landed.ingest_counts(_landed(spark, folder))


def failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return _failed_batches(_landed(spark, folder))


# -- requests ----------------------------------------------------------------
def recommend_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return rec.recommend_tickers(_requests(spark, folder), _bars(spark, folder))


def known_tickers(spark: SparkSession, folder: str) -> DataFrame:
    reqs = rec.on_path(_requests(spark, folder), rec.RECOMMENDATION)
    return lookup.known_tickers(reqs, _bars(spark, folder)).select("seq", "ticker")


def unknown_tickers(spark: SparkSession, folder: str) -> DataFrame:
    reqs = rec.on_path(_requests(spark, folder), rec.RECOMMENDATION)
    return lookup.unknown_tickers(reqs, _bars(spark, folder)).select("seq", "ticker")


def reject_blank_ticker(spark: SparkSession, folder: str) -> DataFrame:
    return rec.reject_blank_ticker(_requests(spark, folder))


def predict_regime(spark: SparkSession, folder: str) -> DataFrame:
    return rec.predict_regime(_requests(spark, folder))


def resolve_model_version(spark: SparkSession, folder: str) -> DataFrame:
    return rec.resolve_model_versions(_requests(spark, folder))


def ingest_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return rec.ingest_request_outcomes(_requests(spark, folder), _landed(spark, folder))


def prediction_distribution_daily(spark: SparkSession, folder: str) -> DataFrame:
    answers = rec.recommend(_requests(spark, folder), _bars(spark, folder))
    return rec.prediction_distribution_daily(answers)


# -- jobs that write the stored price table ----------------------------------
STORED = "stored_prices"
CLEAN = "clean_prices"


def _store_with_prices(spark: SparkSession, folder: str, label: str, warehouse: str | None) -> TableStore:
    """A store whose price table starts as the folder's stored bars."""
    return TableStore(spark, warehouse or new_workspace(spark, label), initial={STORED: _bars(spark, folder)})


def ingest_landed_bars(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Validate downloads and insert new keys into the stored table; returns the per-download summary."""
    store = _store_with_prices(spark, folder, "ingest", warehouse)
    summary, _ = _ingest_landed(spark, _landed(spark, folder), store, run_id=new_run("ingest"), table=STORED)
    return summary


def resume_ingest_after_stop(spark: SparkSession, folder: str, warehouse: str | None = None, chunks_per_call: int = 3) -> DataFrame:
    """Run the ingest in slices of ``chunks_per_call`` fetch months, each call resuming the last; returns the table."""
    store = _store_with_prices(spark, folder, "resume", warehouse)
    landed_df = _landed(spark, folder)
    run, finished = new_run("resume"), False
    while not finished:
        _, finished = _ingest_landed(
            spark, landed_df, store, run_id=run, table=STORED, max_chunks=chunks_per_call, chunk_unit="month"
        )
    return store.read(STORED, PRICE_SCHEMA)


def insert_if_absent(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Insert the first valid landed row of each new key; returns the table after."""
    store = _store_with_prices(spark, folder, "insert", warehouse)
    return _merges.insert_good_rows(_landed(spark, folder), store, table=STORED)


def upsert_bars(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Upsert the last valid landed row of each key; returns the table after."""
    store = _store_with_prices(spark, folder, "upsert", warehouse)
    return _merges.upsert_good_rows(_landed(spark, folder), store, run_id=new_run("upsert"), table=STORED)


def seed_price_table(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Seed the price table with the three seed bars where their keys are missing; returns the table."""
    store = _store_with_prices(spark, folder, "seed", warehouse)
    return _merges.seed_prices(spark, store, table=STORED)


def quarantine_bad_bars(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Quarantine rule-breaking landed rows and insert the rest; returns the quarantine table."""
    store = _store_with_prices(spark, folder, "quarantine", warehouse)
    return _merges.quarantine_then_insert(
        _landed(spark, folder), store, quarantine_dir=f"{store.root}/quarantined_bars", table=STORED
    )


def restated_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _merges.restated_bars(_landed(spark, folder), _bars(spark, folder))


def stale_tickers(spark: SparkSession, folder: str, as_of: dt.date = FIVE_YEARS_AS_OF, max_age_days: int = 5) -> DataFrame:
    return _merges.stale_tickers(_landed(spark, folder), _bars(spark, folder), as_of, max_age_days)


def load_bars(spark: SparkSession, folder: str, as_of: dt.date = FIVE_YEARS_AS_OF) -> DataFrame:
    return _backfill.load_bars(_landed(spark, folder), _requests(spark, folder), as_of)


def backfill_five_years(spark: SparkSession, folder: str, warehouse: str | None = None, as_of: dt.date = FIVE_YEARS_AS_OF) -> DataFrame:
    """Ingest five years of landed bars for every ticker requested for ingest; returns the summary."""
    store = _store_with_prices(spark, folder, "backfill", warehouse)
    return _backfill.backfill(spark, _landed(spark, folder), _requests(spark, folder), store, new_run("backfill"), as_of, STORED)


def incremental_refresh_clean(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Ingest new landed bars and refill the tickers that got any; returns the clean table.

    The first call on a warehouse fills the clean table from the stored bars.
    """
    store = _store_with_prices(spark, folder, "refresh", warehouse)
    if not store.exists(CLEAN):
        _forward_fill_prices(spark, store.read(STORED, PRICE_SCHEMA), store, run_id=new_run("initial-fill"), table=CLEAN)
    _incremental_refresh(spark, _landed(spark, folder), store, run_id=new_run("daily"), raw_table=STORED, clean_table=CLEAN)
    return store.read(CLEAN, PRICE_SCHEMA)


def audit_recommendations(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append one api audit record per recommendation request; returns the records written."""
    root = warehouse or new_workspace(spark, "audit")
    answers = rec.recommend(_requests(spark, folder), _bars(spark, folder))
    out = _audit.append_audit(_audit.recommendation_audit(answers), f"{root}/audit", new_run("recommendations"))
    return _audit.read_audit(spark, out, _audit.T.StructField("seq", _audit.T.LongType()))


def audit_api_replies(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Append one api audit record with its latency per answered request; returns the records written."""
    root = warehouse or new_workspace(spark, "audit")
    records = _audit.reply_audit(_requests(spark, folder), read_table(spark, folder, "api_replies"), _bars(spark, folder))
    out = _audit.append_audit(records, f"{root}/audit", new_run("replies"))
    return _audit.read_audit(spark, out, _audit.T.StructField("seq", _audit.T.LongType())).drop("rows_ingested")


def audit_ingest_batches(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Ingest the landed downloads and append one ingestion audit record per download; returns the records."""
    store = _store_with_prices(spark, folder, "audit-ingest", warehouse)
    summary, _ = _ingest_landed(spark, _landed(spark, folder), store, run_id=new_run("ingest"), table=STORED)
    out = _audit.append_audit(_audit.ingest_audit(summary), f"{store.root}/audit", new_run("ingest"))
    return _audit.read_audit(spark, out, _audit.T.StructField("batch_id", _audit.T.LongType()))


def latency_sketches(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Store a latency summary of each hour that has none yet; returns weekly percentiles drawn from the summaries."""
    store = TableStore(spark, warehouse or new_workspace(spark, "latencies"))
    _latency.store_latencies(store, _requests(spark, folder), read_table(spark, folder, "api_replies"))
    return _latency.latency_percentiles_by_week(store.read(_latency.SKETCHES, _latency.SKETCH_SCHEMA))


# -- payloads, logs and analytics --------------------------------------------
def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_payloads")


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_logs")


def _releases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_releases")


def parse_daily_payload(spark: SparkSession, folder: str) -> DataFrame:
    return _payload_src.parse_daily_payload(_payloads(spark, folder)).drop("fetched_at")


def payload_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    return _payload_src.payload_parse_failures(_payloads(spark, folder))


def ingest_price_payloads(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Decode payloads, validate each as a batch and insert new keys; returns the per-payload report."""
    store = _store_with_prices(spark, folder, "payloads", warehouse)
    return _payload_plan.ingest_payloads(spark, _payloads(spark, folder), store, run_id=new_run("payloads"), table=STORED)


def parse_service_logs(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the parsed audit table and the quarantine of unparsed lines; returns the parsed table."""
    return _log_src.write_parsed_logs(_logs(spark, folder), f"{warehouse or new_workspace(spark, 'logs')}/audit_lines")


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return _logstats.latency_percentiles(_log_src.parse_service_logs(_logs(spark, folder)))


def error_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _logstats.error_rates(_logs(spark, folder))


def request_traces(spark: SparkSession, folder: str) -> DataFrame:
    return _logstats.request_traces(_log_src.parse_service_logs(_logs(spark, folder)))


def model_served_per_request(spark: SparkSession, folder: str) -> DataFrame:
    return _logstats.model_served_per_request(_log_src.parse_service_logs(_logs(spark, folder)))


def active_model_at_request(spark: SparkSession, folder: str) -> DataFrame:
    reqs = rec.on_path(_requests(spark, folder), rec.RECOMMENDATION, rec.PREDICT).select("seq", "received_at")
    return _req_stats.active_model_at(reqs, _releases(spark, folder))


def approx_distinct_tickers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return _req_stats.approx_distinct_tickers_per_day(_requests(spark, folder))


def top_requested_tickers(spark: SparkSession, folder: str) -> DataFrame:
    reqs = rec.on_path(_requests(spark, folder), rec.RECOMMENDATION, rec.PREDICT)
    return _req_stats.top_requested_tickers(reqs)


def _known_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    reqs = rec.on_path(_requests(spark, folder), rec.RECOMMENDATION)
    return lookup.known_tickers(reqs, _bars(spark, folder))


def request_data_window(spark: SparkSession, folder: str) -> DataFrame:
    return _req_stats.request_data_window(_known_recommendations(spark, folder), _bars(spark, folder))


def point_in_time_features(spark: SparkSession, folder: str) -> DataFrame:
    bars = _bars(spark, folder)
    feats = _features.rolling_features(bars)
    return _req_stats.point_in_time_features(_known_recommendations(spark, folder), bars, feats)


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return _features.daily_returns(_bars(spark, folder))


def rolling_features(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the feature table; returns it read back."""
    out = f"{warehouse or new_workspace(spark, 'features')}/features"
    _features.rolling_features(_bars(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def ma_crossover_signal(spark: SparkSession, folder: str) -> DataFrame:
    return _features.ma_crossover_signal(_bars(spark, folder))


def backtest_ma_crossover(spark: SparkSession, folder: str) -> DataFrame:
    return _features.backtest_ma_crossover(_bars(spark, folder))


def return_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return _features.return_quantiles(_bars(spark, folder))


def feature_drift_psi(spark: SparkSession, folder: str) -> DataFrame:
    return _features.feature_drift_psi(_features.rolling_features(_bars(spark, folder)))


def normalize_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw ticker string of requests, downloads and payloads with its canonical form."""
    raw = (
        _requests(spark, folder).select(F.col("ticker").alias("raw"))
        .unionByName(_landed(spark, folder).select(F.col("ticker").alias("raw")))
        .unionByName(_payloads(spark, folder).select(F.col("symbol").alias("raw")))
    )
    return _tickers.ticker_map(raw)


def hmm_regime_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Three-state Gaussian regime model fitted per ticker on its whole return history."""
    return _regimes.hmm_regime_fit(_bars(spark, folder))


def _release_fits(spark: SparkSession, folder: str, warehouse: str | None) -> DataFrame:
    store = TableStore(spark, warehouse or new_workspace(spark, "regime-fits"))
    return _model_scores.store_fits(store, _bars(spark, folder), _releases(spark, folder))


def store_release_fits(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Fit each registered model version to each ticker, unless that fit is stored already; returns the stored fits."""
    return _release_fits(spark, folder, warehouse).drop("iterations", "converged", "means", "stds", "transition", "start")


def regime_scores_from_model(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Recommendation answers scored by the stored fit of the model version active at each request."""
    fits = _release_fits(spark, folder, warehouse)
    return _model_scores.regime_scores(_requests(spark, folder), _bars(spark, folder), _releases(spark, folder), fits)


def compare_shadow_model(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """How the newest version not yet activated would have answered the requests that the active one served."""
    fits = _release_fits(spark, folder, warehouse)
    return _model_scores.compare_shadow(_requests(spark, folder), _bars(spark, folder), _releases(spark, folder), fits)


def regime_drift(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Monthly shift of the market's mix of regimes since each model version was trained."""
    return _regimes.regime_drift(_bars(spark, folder), _release_fits(spark, folder, warehouse))


def walk_forward_backtest(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Quarterly walk-forward metrics of each registered model version; each run's results are kept in a folder of their own."""
    out = f"{warehouse or new_workspace(spark, 'walk-forward')}/walk_forward/{new_run('backtest')}"
    versions = _model_scores.registered_versions(_releases(spark, folder))
    _walkforward.walk_forward(_bars(spark, folder), versions).write.parquet(out)
    return spark.read.parquet(out)


def calibrate_confidence(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Learn from past forecasts how often each version's confidence comes true, store that, and check it on the latest quarter."""
    root = f"{warehouse or new_workspace(spark, 'calibration')}/calibration/{new_run('fit')}"
    versions = _model_scores.registered_versions(_releases(spark, folder))
    _walkforward.forecast_days(_bars(spark, folder), versions).write.partitionBy("model_version").parquet(f"{root}/forecasts")
    days = spark.read.schema("ticker string, fold_start date, date date, confidence double, correct int, model_version string").parquet(f"{root}/forecasts")
    _calibration.fit_calibrations(days).write.parquet(f"{root}/steps")
    return _calibration.check_calibration(days, spark.read.parquet(f"{root}/steps"))


def regime_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The segments of steady behaviour in each ticker's returns."""
    return _breaks.regime_breaks(_bars(spark, folder))


def _direction(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, _dir.DirectionModel | None]:
    """The model's inputs, written once, and the model; its weights are kept with their training period."""
    _dir.model_inputs(_bars(spark, folder)).write.mode("overwrite").parquet(f"{root}/inputs")
    inputs = spark.read.parquet(f"{root}/inputs")
    model = _dir.train_direction(inputs)
    if model:
        spark.createDataFrame([asdict(model)], _dir.MODEL_SCHEMA).write.parquet(f"{root}/models/{new_run('direction')}")
    return inputs, model


def regime_direction_model(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Train the direction model, store it, and test it on later bars; how often it was right is stored beside it."""
    root = warehouse or new_workspace(spark, "direction")
    inputs, model = _direction(spark, folder, root)
    _dir.score_later_bars(inputs, _bars(spark, folder), model).write.mode("overwrite").parquet(f"{root}/tested")
    tested = spark.read.parquet(f"{root}/tested")
    _dir.direction_accuracy(tested).write.mode("overwrite").parquet(f"{root}/accuracy")
    return tested


def explain_recommendation(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """What drove the direction model's score of each recommendation request of a known ticker."""
    inputs, model = _direction(spark, folder, warehouse or new_workspace(spark, "direction"))
    return _dir.explain_recommendations(_known_recommendations(spark, folder), _bars(spark, folder), inputs, model)


def adjusted_close_history(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write each ticker's closes on one price basis to a table of their own; returns it."""
    out = f"{warehouse or new_workspace(spark, 'adjusted')}/adjusted_closes"
    _adjust.adjusted_closes(_landed(spark, folder), _bars(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def retrain_online(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Add a version of the Markov regime model for each month since the last call on this warehouse; returns all versions."""
    store = TableStore(spark, warehouse or new_workspace(spark, "markov"))
    _retrain.retrain(store, _bars(spark, folder))
    return _retrain.versions(store)
