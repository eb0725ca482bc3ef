"""Scans of the input tables, always with a declared schema (no inference).

An input folder holds one Parquet dataset per table, named ``<table>.parquet``.
Declared schemas keep the column types stable and let Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    ``fmt`` may be ``parquet``, ``json`` or ``csv``; files are then expected
    at ``<folder>/<name>.<fmt>``.  ``options`` go to the reader (for example a
    ``timestampFormat`` for text files).
    """
    schema = TABLE_SCHEMAS[name]
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists on any file system that Spark can reach."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """True when the table's dataset exists in ``folder``."""
    return path_exists(spark, table_path(folder, name))
