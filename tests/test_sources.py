"""Landed files read the same from Parquet, JSON and CSV with the declared schema; catalog census."""

import os

from pricewell.operators.explore import catalog_census
from pricewell.operators.landed import prepare_landed
from pricewell.schema import LANDED_SCHEMA
from pricewell.sources.tables import read_table
from tests.conftest import data_dir

# Text formats keep microseconds only with an explicit pattern.
MICROS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


# CSV trims surrounding white space unless told not to; raw tickers keep theirs,
# and a ticker holding a newline needs multi-line records.
CSV_KEEP = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}


def test_landed_bars_in_three_formats(spark, workdir):
    folder = os.path.join(data_dir(), "sf0.001")
    landed = read_table(spark, folder, "landed_bars")
    landed.write.options(**MICROS).json(f"{workdir}/landed_bars.json")
    landed.write.options(**MICROS, **CSV_KEEP).option("header", "true").csv(f"{workdir}/landed_bars.csv")
    want = sorted(map(tuple, prepare_landed(landed).collect()), key=repr)
    for fmt in ("json", "csv"):
        opts = {**MICROS, **(CSV_KEEP if fmt == "csv" else {})}
        other = read_table(spark, workdir, "landed_bars", fmt=fmt, options=opts)
        assert other.schema == LANDED_SCHEMA
        assert sorted(map(tuple, prepare_landed(other).collect()), key=repr) == want


def test_catalog_census_counts_registered_tables(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    read_table(spark, folder, "stored_bars").createOrReplaceTempView("raw_prices")
    read_table(spark, folder, "stored_bars").limit(0).createOrReplaceTempView("clean_prices")
    got = {r["table_name"]: (r["row_count"], r["is_empty"]) for r in catalog_census(spark).collect()}
    assert got["raw_prices"][0] == read_table(spark, folder, "stored_bars").count()
    assert got["clean_prices"] == (0, True)
