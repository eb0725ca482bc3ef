"""Calibrated confidence: how often a forecast regime comes true, given how sure the model was.

Isotonic regression over past forecasts gives the non-decreasing step function
that fits best.  The steps of each model version are stored, and a new forecast
takes the value of the last step not above its confidence.

Spark pools the forecasts in parallel and merges what is left on its driver.
As outcomes are 0 or 1, pooling n forecasts leaves in the order of n**(2/3)
steps at most, and far fewer in practice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS_SCHEMA = "model_version string, fitted_before date, confidence array<double>, calibrated array<double>"
BANDS = 10


def fit_steps(days: DataFrame) -> tuple[list[float], list[float]]:
    """Where each step starts, and its value, for rows of (confidence, correct); there must be at least one."""
    points = days.groupBy("confidence").agg(F.avg("correct").alias("share"), F.count(F.lit(1)).cast("double").alias("days"))
    model = IsotonicRegression(featuresCol="confidence", labelCol="share", weightCol="days").fit(points)
    starts, values = model.boundaries.toArray(), model.predictions.toArray()
    rises = np.diff(values, prepend=-np.inf) > 0
    return starts[rises].tolist(), values[rises].tolist()


def fit_calibrations(days: DataFrame) -> DataFrame:
    """One row per model version: its steps, fitted to all forecasts before its latest quarter.

    A version with forecasts in a single quarter has nothing to learn from and gets no row.
    """
    quarters = days.groupBy("model_version").agg(F.min("fold_start").alias("first"), F.max("fold_start").alias("last"))
    rows = []
    for version in quarters.where("first < last").collect():  # one row per registered version
        earlier = days.where((F.col("model_version") == version.model_version) & (F.col("fold_start") < F.lit(version.last)))
        rows.append((version.model_version, version.last, *fit_steps(earlier)))
    return days.sparkSession.createDataFrame(rows, STEPS_SCHEMA)


def calibrated(calibrations: DataFrame) -> Column:
    """The calibrated value of ``confidence`` for the row's ``model_version``; null for versions without a calibration."""
    steps = {row.model_version: (np.array(row.confidence), np.array(row.calibrated)) for row in calibrations.collect()}

    @F.pandas_udf("double")
    def look_up(version: pd.Series, confidence: pd.Series) -> pd.Series:
        out = pd.Series(np.nan, confidence.index)
        for name, (starts, values) in steps.items():
            mine = (version == name) & confidence.notna()
            out[mine] = values[np.maximum(np.searchsorted(starts, confidence[mine], side="right") - 1, 0)]
        return out.astype(object).where(out.notna(), None)

    return look_up("model_version", "confidence")


def check_calibration(days: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Per version and band of confidence, on the latest quarter: mean confidence, its calibrated value, and the share that came true."""
    latest = calibrations.select("model_version", F.col("fitted_before").alias("fold_start"))
    held_out = days.join(latest, ["model_version", "fold_start"]).withColumn("calibrated", calibrated(calibrations))
    band = F.least(F.floor(F.col("confidence") * BANDS), F.lit(BANDS - 1)).cast("int").alias("band")
    means = [F.avg(c).alias(c) for c in ("confidence", "calibrated", "correct")]
    return held_out.groupBy("model_version", band).agg(F.count(F.lit(1)).alias("days"), *means)
