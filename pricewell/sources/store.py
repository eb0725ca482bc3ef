"""Keyed tables in plain Parquet, partitioned by a hash of their first key column.

    <root>/<table>/bucket=<k>/part-*.parquet

``insert`` appends the rows whose key the table lacks.  A run that is repeated
after a failure finds the rows that it wrote before, and adds the others.

``upsert`` replaces the buckets that hold the incoming keys, and no others.
Their new content is written to a folder of the run first, and then takes the
place of the old by Spark's dynamic partition overwrite.  A run that failed on
the way is repeated from that folder, so no bucket can stay half written.

One writer per table at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewell.operators.merge import new_keys
from pricewell.schema import KEY
from pricewell.sources.tables import path_exists

BUCKET = "bucket"


class TableStore:
    """Tables under one root folder (for example ``<warehouse>/prices``).

    ``initial`` gives the rows of tables that do not exist yet.  They are read where
    they are until the table's first write takes them over.  ``buckets`` is the
    number of partitions of every table here: choose it for the size that the
    largest will reach, and keep it.
    """

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, DataFrame] | None = None, buckets: int = 16):
        self.spark, self.root = spark, root.rstrip("/")
        self.initial, self.buckets = initial or {}, buckets

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def scratch_dir(self, run_id: str) -> str:
        """Folder for a run's staged results."""
        return f"{self.root}/_runs/{run_id}"

    def is_done(self, path: str) -> bool:
        """True when a Spark write to ``path`` was completed."""
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def exists(self, name: str) -> bool:
        return self.is_done(self.table_dir(name))

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def _read_buckets(self, path: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Current rows of ``name``; a table that does not exist has its initial rows, or none."""
        if self.exists(name):
            return self._read_buckets(self.table_dir(name), schema).drop(BUCKET)
        rows = self.initial.get(name)
        return self.spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())

    def read_near(self, name: str, schema: T.StructType, rows: DataFrame, column: str) -> DataFrame:
        """Rows of ``name`` that may share the first key column with ``column`` of ``rows``: only their buckets are read."""
        if not self.exists(name):
            return self.read(name, schema)
        touched = [r[0] for r in rows.select(self._bucket(column)).distinct().collect()]
        return self._read_buckets(self.table_dir(name), schema).where(F.col(BUCKET).isin(touched)).drop(BUCKET)

    def _write(self, rows: DataFrame, column: str, path: str) -> None:
        """Write by bucket; rows are gathered first, so that a bucket gets as many files as its size asks for."""
        placed = rows.withColumn(BUCKET, self._bucket(column)).hint("rebalance", BUCKET)
        placed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(path)

    def insert(self, name: str, rows: DataFrame, key: list[str] = KEY, staged: bool = False) -> None:
        """Add the rows (one per key) whose key the table lacks.

        Rows that are ``staged``, so cheap to read twice, are compared with their buckets only.
        """
        old = self.read_near(name, rows.schema, rows, key[0]) if staged else self.read(name, rows.schema)
        missing = new_keys(rows, old, key)
        if self.exists(name):
            placed = missing.withColumn(BUCKET, self._bucket(key[0])).hint("rebalance", BUCKET)
            placed.write.mode("append").partitionBy(BUCKET).parquet(self.table_dir(name))
        else:
            self._write(old.unionByName(missing), key[0], self.table_dir(name))

    def upsert(self, name: str, rows: DataFrame, run_id: str, key: list[str] = KEY, whole: DataFrame | None = None) -> None:
        """Let the rows (one per key) replace the table's rows of the same keys, or join them; nothing is deleted.

        If the rows are complete for each value of the first key column that they have, pass
        these values as ``whole``.  The list is sent to all tasks, and the table's rows are
        then told apart where they are read, without a shuffle.

        Pass the id of an earlier run only to repeat it after a failure, before anything else is written.
        """

        def merged(old: DataFrame) -> DataFrame:
            kept = new_keys(old, rows, key) if whole is None else old.join(F.broadcast(whole), key[0], "left_anti")
            return kept.unionByName(rows)

        if not self.exists(name):
            self._write(merged(self.read(name, rows.schema)), key[0], self.table_dir(name))
            return
        staged = f"{self.scratch_dir(run_id)}/{name}"
        if not self.is_done(staged):
            self._write(merged(self.read_near(name, rows.schema, rows if whole is None else whole, key[0])), key[0], staged)
        content = self._read_buckets(staged, rows.schema)
        content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.table_dir(name))
