"""Regime scoring behind a replaceable ``DataFrame -> DataFrame`` scorer.

The served model is a placeholder: it reads no prices and returns the same
probabilities, confidence, risk level and feature names for every ticker.
A real model plugs in as another scorer with the same output columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.schema import (
    DEFAULT_MODEL_VERSION,
    MODEL_NAME,
    PLACEHOLDER_CONFIDENCE,
    PLACEHOLDER_REGIME_PROBABILITIES,
    PLACEHOLDER_RISK_SIGNAL,
    PLACEHOLDER_TOP_FEATURES,
)

Scorer = Callable[[DataFrame], DataFrame]
REGIME_NAMES = list(PLACEHOLDER_REGIME_PROBABILITIES)
SCORE_COLUMNS = ["regime_probabilities", "confidence", "risk_signal", "top_features"]


def resolve_model_version(requested: str | Column = "model_version", active: str = DEFAULT_MODEL_VERSION) -> Column:
    """The caller's version exactly as given when present, else the active one."""
    c = F.col(requested) if isinstance(requested, str) else requested
    return F.coalesce(c, F.lit(active))


def placeholder_scores() -> dict[str, Column]:
    """The constant answer of the placeholder model, as typed columns."""
    probs = F.create_map(*[x for k, v in PLACEHOLDER_REGIME_PROBABILITIES.items() for x in (F.lit(k), F.lit(float(v)))])
    return {
        "regime_probabilities": probs,
        "confidence": F.lit(float(PLACEHOLDER_CONFIDENCE)),
        "risk_signal": F.lit(PLACEHOLDER_RISK_SIGNAL),
        "top_features": F.array(*[F.lit(f) for f in PLACEHOLDER_TOP_FEATURES]),
    }


def placeholder_scorer(df: DataFrame) -> DataFrame:
    """Add the four score columns of the placeholder model."""
    return df.withColumns(placeholder_scores())


def stamp_model(df: DataFrame, requested: str | None = "model_version", active: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Add model_name and the resolved model_version."""
    version = resolve_model_version(requested, active) if requested else F.lit(active)
    return df.withColumns({"model_name": F.lit(MODEL_NAME), "model_version": version})


def top_regime(probabilities: str = "regime_probabilities") -> Column:
    """Regime with the largest probability; ties go to the smaller name.

    The regimes are the fixed three, so the choice is an ``array_min`` over
    three (negated probability, name) pairs: no lambda, so it stays inside
    whole-stage code generation.
    """
    probs = F.col(probabilities)
    neg = [F.coalesce(-probs[F.lit(r)], F.lit(float("inf"))) for r in sorted(REGIME_NAMES)]
    pairs = [F.struct(n.alias("neg"), F.lit(r).alias("key")) for n, r in zip(neg, sorted(REGIME_NAMES))]
    return F.array_min(F.array(*pairs))["key"]
