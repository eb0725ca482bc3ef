"""Shared working folders for written tables and staged results.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder,
so that staged results survive the loss of an executor or of the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else its warehouse folder.

    Set ``spark.checkpoint.dir`` to shared storage on a cluster; the warehouse
    folder (``spark.sql.warehouse.dir``) is the fallback, as clusters point it
    at shared storage too.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job run, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pricewell/{label}-{uuid.uuid4().hex[:12]}"


def new_run(label: str) -> str:
    """An id for one run of a job; pass the same id again only to resume that run."""
    return f"{label}-{uuid.uuid4().hex[:12]}"
