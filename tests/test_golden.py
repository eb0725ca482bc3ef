"""Golden cases worked out by hand from the price service's rules."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pricewell.functions.tickers import normalize_ticker
from pricewell.operators import explore, fill
from pricewell.operators.landed import prepare_landed
from pricewell.plans import audit, recommend
from pricewell.plans.transform import forward_fill_prices
from pricewell.schema import PAYLOAD_SCHEMA, PRICE_SCHEMA
from pricewell.sources.payloads import parse_daily_payload
from pricewell.sources.store import TableStore
from tests.builders import GAPS, SEED, bar, bars_df, d, landed_df, landed_row, request, requests_df


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fill_of_seed_is_the_seed_every_run(spark, workdir):
    store = TableStore(spark, workdir)
    seed = bars_df(spark, SEED)
    for run in ("a", "b"):
        filled, report = forward_fill_prices(spark, seed, store, run_id=run)
        assert filled.count() == 3
        assert report.first()["rows_upserted"] == 3
    assert store.read("clean_prices", PRICE_SCHEMA).count() == 3


def test_fill_of_empty_table_is_empty(spark, workdir):
    filled, report = forward_fill_prices(spark, bars_df(spark, []), TableStore(spark, workdir), run_id="e")
    assert filled.count() == 0 and report.first()["rows_upserted"] == 0


EXPECTED_GAPS = [
    ("AAPL", "2025-01-02", "192.3000", 55000000, 1),
    ("AAPL", "2025-01-03", "193.6000", 42000000, 2),
    ("AAPL", "2025-01-04", "193.6000", 42000000, 2),
    ("AAPL", "2025-01-05", "193.6000", 42000000, 2),
    ("AAPL", "2025-01-06", "195.0000", 40000000, 3),
    ("LEAP", "2024-02-28", "10.5000", 100, 1),
    ("LEAP", "2024-02-29", "10.5000", 100, 1),
    ("LEAP", "2024-03-01", "12.5000", 200, 2),
    ("MSFT", "2025-01-02", "378.9000", 21000000, 1),
]


def test_gaps_filled_by_both_routes(spark):
    bars = bars_df(spark, GAPS)
    want = [(t, d(day), Decimal(c), v) for t, day, c, v, _ in EXPECTED_GAPS]
    assert rows(fill.forward_fill(bars), "ticker", "date", "close", "volume") == want
    assert rows(fill.carry_first_value(bars), "ticker", "date", "close", "volume") == want
    assert rows(fill.fill_groups(bars), "ticker", "date", "grp") == [(t, d(day), g) for t, day, _, _, g in EXPECTED_GAPS]
    gaps = {r["ticker"]: r for r in fill.gap_report(bars).collect()}
    assert gaps["AAPL"]["missing_days"] == 2 and gaps["AAPL"]["longest_gap"] == 2
    assert gaps["MSFT"]["longest_gap"] == 0


# (open, high, low, close, volume, accepted)
VALIDATION = [
    (10, 11, 9, 10, 100, True),
    (10, 10, 10, 10, 1, True),
    (20, 11, 9, 5, 100, True),
    (10, 11, 0.00005, 10, 100, True),
    (10, 11, 9, 10, 0.6, True),
    (10, 11, 0.00004, 10, 100, False),
    (10, 11, 9, 10, 0, False),
    (10, 9, 11, 10, 100, False),
    (-1, 11, 9, 10, 100, False),
    (10, 11, 9, None, 100, False),
    (10, 100000000, 9, 10, 100, False),
    (10, 11, 9, float("nan"), 100, False),
]


def test_validation_rules(spark):
    landed = landed_df(spark, [landed_row(1, i, "T", "2025-01-02", *case[:5]) for i, case in enumerate(VALIDATION)])
    got = {r["row_no"]: r["violations"] for r in prepare_landed(landed).collect()}
    for i, case in enumerate(VALIDATION):
        assert (got[i] == []) == case[5], (case, got[i])
    assert got[5] == ["low_not_positive"]
    assert got[10] == ["high_out_of_range"]
    assert got[11] == ["close_null"]


def test_null_ticker_or_date_rejected(spark):
    landed = landed_df(spark, [landed_row(1, 0, None, "2025-01-02", 1, 1, 1, 1, 1), landed_row(1, 1, "T", None, 1, 1, 1, 1, 1)])
    got = {r["row_no"]: r["violations"] for r in prepare_landed(landed).collect()}
    assert got == {0: ["ticker_null"], 1: ["date_null"]}


def ingest_batch(spark):
    return landed_df(
        spark,
        [
            landed_row(1, 0, "AAPL", "2025-01-03", 1, 1, 1, 1, 1),
            landed_row(1, 1, "AAPL", "2025-01-06", 194, 196, 193, 195, 40000000),
            landed_row(1, 2, "AAPL", "2025-01-06", 2, 2, 2, 2, 2),
            landed_row(2, 0, "MSFT", "2025-01-03", 379, 381, 377, 380, 1000),
            landed_row(2, 1, "MSFT", "2025-01-06", 380, 382, 378, 381, 0),
        ],
    )


def test_ingest_requests_not_found(spark):
    reqs = requests_df(spark, [request(1, "/ingest", "AAPL"), request(2, "/ingest", "NONE"), request(3, "/ingest", "  ")])
    out = recommend.ingest_request_outcomes(reqs, ingest_batch(spark))
    assert rows(out, "seq", "status_code") == [(1, 200), (2, 404), (3, 400)]


def test_late_bar_upsert(spark, workdir):
    store = TableStore(spark, workdir)
    gaps = bars_df(spark, GAPS)
    forward_fill_prices(spark, gaps, store, run_id="r1")
    store.insert("clean_prices", bars_df(spark, [bar("OLD", "2020-01-01", 1, 1, 1, 1, 1)]))
    late = bars_df(spark, GAPS + [bar("AAPL", "2025-01-04", 193, 194, 192, "193.5", 1000)])
    filled, report = forward_fill_prices(spark, late, store, run_id="r2")
    assert report.first()["rows_upserted"] == 9
    clean = store.read("clean_prices", PRICE_SCHEMA)
    assert clean.count() == 10
    jan = {r["date"]: r["close"] for r in clean.where(F.col("ticker") == "AAPL").collect()}
    assert jan[d("2025-01-04")] == Decimal("193.5000") and jan[d("2025-01-05")] == Decimal("193.5000")
    assert clean.where(F.col("ticker") == "OLD").count() == 1


def test_ticker_normalisation(spark):
    raw = [" brk.b ", "\t aapl\n", " msft ", "", "   ", None, "straße"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r["t"] for r in df.select(normalize_ticker("raw").alias("t")).collect()]
    assert got == ["BRK.B", "AAPL", "MSFT", None, None, None, "STRASSE"]


def test_recommendations_against_seed(spark):
    reqs = requests_df(
        spark,
        [
            request(1, "/recommendation", "AAPL", "smoke-test-001"),
            request(2, "/recommendation", " msft ", "  "),
            request(3, "/recommendation", "APPL"),
            request(4, "/recommendation", "  "),
        ],
    )
    out = {r["seq"]: r for r in recommend.recommend_tickers(reqs, bars_df(spark, SEED)).collect()}
    assert [out[i]["status_code"] for i in (1, 2, 3, 4)] == [200, 200, 404, 400]
    assert out[1]["ticker"] == "AAPL" and out[1]["request_id"] == "smoke-test-001"
    assert out[2]["request_id"] == "req-2" and out[2]["model_version"] == "v0.1.0"
    assert out[1]["regime_probabilities"] == {"bull": 0.61, "bear": 0.19, "sideways": 0.20}
    assert out[1]["top_features"] == ["return_5d", "volatility_20d", "momentum_14d"]
    assert out[3]["error"] == "ticker not found in seeded dataset" and out[3]["confidence"] is None
    assert out[4]["error"] == "ticker is required"


def test_recommendation_audit_records(spark, workdir):
    reqs = requests_df(spark, [request(1, "/recommendation", "AAPL", "x"), request(2, "/recommendation", "", " ")])
    answers = recommend.recommend(reqs, bars_df(spark, SEED))
    folder = audit.append_audit(audit.recommendation_audit(answers), workdir, "r")
    lines = [json.loads(x) for x in spark.read.text(folder).toPandas()["value"]]
    by_seq = {x["seq"]: x for x in lines}
    assert by_seq[2]["request_id"] == "req-2" and by_seq[2]["status_code"] == 400 and by_seq[2]["ticker"] == ""
    assert by_seq[1]["model_version"] == "v0.1.0" and by_seq[1]["latency_ms"] is None


def test_payloads(spark):
    body = '{"series": {"2025-01-02": {"open": "10", "high": "11", "low": "9", "close": "10.5", "volume": "100"}}}'
    at = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(1, "IBM", at, body), (2, "IBM", at, '{"note": "no data"}'), (3, "IBM", at, '{"series": {')], PAYLOAD_SCHEMA)
    got = {r["payload_id"]: r for r in parse_daily_payload(df).collect()}
    assert got[1]["parsed"] and got[1]["close"] == Decimal("10.5000") and got[1]["volume"] == 100
    assert not got[2]["parsed"] and got[2]["ticker"] == "IBM"
    assert not got[3]["parsed"]


def test_exploration(spark):
    bars = bars_df(spark, GAPS)
    assert rows(explore.sorted_tickers(bars), "position", "ticker") == [(1, "AAPL"), (2, "LEAP"), (3, "MSFT")]
    assert explore.preview_rows(bars).count() == 5
    census = {r["table_name"]: r for r in explore.table_census(spark, {"raw_prices": bars, "clean_prices": bars.limit(0)}).collect()}
    assert census["raw_prices"]["row_count"] == 6 and census["clean_prices"]["is_empty"]


def test_active_model_follows_activations_rollbacks_and_ties(spark):
    from pricewell.operators.requests import active_model_at
    from pricewell.schema import RELEASE_SCHEMA

    def t(hour):
        return dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc)

    releases = spark.createDataFrame(
        [
            (1, "m", "v1", "register", t(1), None, None, None, None),
            (2, "m", "v1", "activate", t(2), None, None, None, None),
            (3, "m", "v2", "activate", t(5), None, None, None, None),
            (4, "m", "v3", "activate", t(5), None, None, None, None),
            (5, "m", "v1", "rollback", t(8), None, None, None, None),
            (6, "m", "v3", "retire", t(9), None, None, None, None),
        ],
        RELEASE_SCHEMA,
    )
    reqs = spark.createDataFrame([(1, t(0)), (2, t(2)), (3, t(6)), (4, t(10))], "seq long, received_at timestamp")
    got = {r["seq"]: r["active_version"] for r in active_model_at(reqs, releases).collect()}
    assert got == {1: None, 2: "v1", 3: "v3", 4: "v1"}


def test_log_lines_parse_repeat_and_quarantine(spark):
    from pricewell.schema import LOG_SCHEMA
    from pricewell.sources.logs import parse_service_logs, unparsed_lines

    at = dt.datetime(2026, 1, 5, 3, 18, tzinfo=dt.timezone.utc)
    # Made-up log lines for the test: a prefixed api line, its shipper repeat, a cut-off line,
    # a line with trailing text, and a plain failure line with a trace.
    api = '2026/01/05 03:18:00 {"latency_ms":14,"method":"GET","path":"/recommendation","request_id":"rq-1","status_code":200,"ticker":"QXV"}'
    lines = [
        (1, "api", at, api),
        (2, "api", at, api),
        (3, "model", at, '{"request_id": "rq-1", "ticker": "QXV", "latency_ms": 0, "status_code": 200, "path": "/predict"'),
        (4, "model", at, '{"request_id": "rq-2", "status_code": 200} extra'),
        (5, "ingestion", at, "Ingestion failed for QXV: store unreachable\n  frame 0 in handler"),
    ]
    logs = spark.createDataFrame(lines, LOG_SCHEMA)
    parsed = {r["line_id"]: r for r in parse_service_logs(logs).collect()}
    assert set(parsed) == {1}
    assert parsed[1]["latency_ms"] == 14 and parsed[1]["status_code"] == 200 and parsed[1]["rows_ingested"] is None
    assert sorted(r["line_id"] for r in unparsed_lines(logs).collect()) == [3, 4, 5]
