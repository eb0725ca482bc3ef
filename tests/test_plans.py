"""Physical-plan checks: no Python in the hot path, one exchange for the fill, pruned scans."""

import os

import pytest

from pricewell import jobs
from pricewell.operators import fill
from pricewell.sources.tables import read_table
from tests.conftest import data_dir

READ_ONLY_JOBS = [
    "forward_fill", "calendar_left_join", "carry_first_value", "gap_report", "conform_bars", "coerce_types",
    "check_not_null", "check_ohlcv", "validation_summary", "duplicate_keys", "failed_batches", "recommend_tickers",
    "predict_regime", "known_tickers", "unknown_tickers", "restated_bars", "stale_tickers", "load_bars",
    "parse_daily_payload", "payload_parse_failures", "latency_percentiles", "error_rates", "request_traces",
    "model_served_per_request", "active_model_at_request", "top_requested_tickers", "request_data_window",
    "point_in_time_features", "rolling_features", "ma_crossover_signal", "backtest_ma_crossover",
    "return_quantiles_approx", "feature_drift_psi", "sorted_tickers",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_udfs(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


def test_forward_fill_has_one_exchange(spark, folder):
    bars = read_table(spark, folder, "stored_bars")
    text = plan_text(fill.forward_fill(bars))
    assert text.count("Exchange hashpartitioning") == 1


def test_filter_ticker_is_pushed_into_the_scan(spark, folder):
    text = plan_text(jobs.filter_ticker(spark, folder))
    assert "PushedFilters: [IsNotNull(ticker), EqualTo(ticker,QXV)]" in text


def test_five_year_window_is_pushed_into_the_scan(spark, folder):
    text = plan_text(jobs.load_bars(spark, folder))
    assert "GreaterThanOrEqual(bar_time" in text and "LessThan(bar_time" in text


def test_validation_stays_in_codegen(spark, folder):
    from pricewell.operators.landed import prepare_landed

    landed = read_table(spark, folder, "landed_bars")
    text = plan_text(prepare_landed(landed).select("violations"))
    assert "lambdafunction" not in text


# Single-partition steps allowed only over tables bounded by construction: per-partition offsets
# of exact ranks (one row per Spark partition) and the model-release registry.
BOUNDED_SINGLE_PARTITION = {"sorted_tickers", "feature_drift_psi", "active_model_at_request"}


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_single_partition_exchange(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    if name not in BOUNDED_SINGLE_PARTITION:
        assert "SinglePartition" not in text
