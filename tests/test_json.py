"""What counts as one JSON object, and payloads that list a day twice.  All texts are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewell.functions.json import is_json_object
from pricewell.schema import TABLE_SCHEMAS
from pricewell.sources.payloads import parse_daily_payload

WHOLE = ['{"a": 1}', ' \n{"a": {}}\n', "{}", '{"a": [1, [2, {}]], "b": "]"}', '{"a": "x},{}] y"}', '{"a": null, "b": -1.5e3}']
NOT = [
    '{"a": 1}] trailing', "{'a': 1}", '{"a": 1', '{"a":1},{"a":2}', "[]", "", " ", "null", "1", '"a"', "junk",
    '{"a":1},{}] junk', '{"a":1},{}]', '{"a":1}] [{}', '{"a":1},{}', '{"a":1},', '{"a":NaN}', '{"a":Infinity}', '{"a":1} {}', '{"a":1},{},{}] x',
]


@pytest.mark.parametrize("text", [*WHOLE, *NOT, None])
def test_only_one_complete_object_counts(spark, text):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(is_json_object(F.col("t"))).first()[0] == (text in WHOLE)


def test_a_day_listed_twice_gives_one_row(spark):
    entry = lambda close: f'{{"open": "1", "high": "9", "low": "1", "close": "{close}", "volume": "5"}}'
    body = f'{{"series": {{"2026-01-02": {entry(2)}, "2026-01-05": {entry(3)}, "2026-01-02": {entry(4)}}}}}'
    row = (1, dt.datetime(2026, 2, 1), "abc", body)
    payloads = spark.createDataFrame([row], "payload_id long, fetched_at timestamp, symbol string, body string")
    assert set(payloads.columns) == set(TABLE_SCHEMAS["price_payloads"].fieldNames())
    got = sorted((r.day_key, int(r.close)) for r in parse_daily_payload(payloads).collect())
    assert got == [("2026-01-02", 4), ("2026-01-05", 3)]
