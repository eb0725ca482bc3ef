"""Will a ticker rise next?  A logistic model on price features and regime probabilities, and what drives its scores.

The model is trained on bars whose next bar lies before the test period, and is
tested on the later ones against the moving-average signal.  Its weights are kept
with their training period.  A score is a sum of weighted inputs, so each input's
contribution to it can be named.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.values import utc_date
from pricewell.operators.features import FEATURES, ma_crossover_signal, rolling_features
from pricewell.operators.regimes import fit_versions, probabilities_at
from pricewell.operators.requests import latest_bar_asof

TEST_START = dt.date(2026, 1, 1)
INPUTS = [*FEATURES, "bull", "bear"]
#: Weight of the squared weights in the loss, which Spark halves.
PENALTY = 0.005
TOP = 3
MODEL_SCHEMA = (
    "intercept double, weights map<string,double>, means map<string,double>, deviations map<string,double>, first_date date, last_date date"
)


def model_inputs(bars: DataFrame, test_start: dt.date = TEST_START) -> DataFrame:
    """Per bar: the five inputs, ``next_date`` and ``went_up``.

    The regime models are fitted to returns before ``test_start``; the
    probabilities at a bar use the returns up to it.
    """
    name = F.lit("direction").alias("model_version")
    until = [F.lit(None).cast("string").alias("feature_version"), F.lit(None).cast("date").alias("train_start"), F.lit(test_start - dt.timedelta(1)).alias("train_end")]
    fits = fit_versions(bars, bars.select("ticker").distinct().select(name, "ticker", *until)).checkpoint()
    regimes = probabilities_at(bars.select(name, "ticker", "date"), bars, fits).select("ticker", "date", F.col("p_bull").alias("bull"), F.col("p_bear").alias("bear"))
    in_order = Window.partitionBy("ticker").orderBy("date")
    outcome = bars.select("ticker", "date", F.lead("date").over(in_order).alias("next_date"), (F.lead("close").over(in_order) > F.col("close")).alias("went_up"))
    return rolling_features(bars).join(outcome, ["ticker", "date"]).join(regimes, ["ticker", "date"], "left")


@dataclass
class DirectionModel:
    """Weights of the standardised inputs, with the period that they were trained on."""

    intercept: float
    weights: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]
    first_date: dt.date
    last_date: dt.date

    def contribution(self, name: str) -> Column:
        """What an input adds to the log-odds; nothing if it never varied in training."""
        spread = self.deviations[name]
        weight = self.weights[name] / spread if spread else 0.0
        return (F.col(name) - self.means[name]) * weight

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-(self.intercept + sum(self.contribution(name) for name in INPUTS))))


def train_direction(inputs: DataFrame, test_start: dt.date = TEST_START) -> DirectionModel | None:
    """Fit the model to the bars followed by one before ``test_start``; None without both outcomes."""
    rows = inputs.where(F.col("next_date") < F.lit(test_start)).dropna(subset=INPUTS)
    measures = [m(c).alias(f"{m.__name__}_{c}") for c in INPUTS for m in (F.avg, F.stddev_pop)]
    found = rows.agg(F.min("date").alias("first"), F.max("date").alias("last"), F.count_distinct("went_up").alias("outcomes"), *measures).first()
    if found.outcomes < 2:
        return None
    means, deviations = ({c: found[f"{m}_{c}"] for c in INPUTS} for m in ("avg", "stddev_pop"))
    scaled = [(F.col(c) - means[c]) / deviations[c] if deviations[c] else F.lit(0.0) for c in INPUTS]
    data = rows.select(array_to_vector(F.array(*scaled)).alias("features"), F.col("went_up").cast("double").alias("label"))
    fit = LogisticRegression(regParam=2 * PENALTY, elasticNetParam=0.0, standardization=False, tol=1e-12, maxIter=500).fit(data)
    return DirectionModel(fit.intercept, dict(zip(INPUTS, map(float, fit.coefficients), strict=True)), means, deviations, found.first, found.last)


def score_later_bars(inputs: DataFrame, bars: DataFrame, model: DirectionModel | None, test_start: dt.date = TEST_START) -> DataFrame:
    """One row per later bar with all inputs: the model's probability of a rise, the moving-average signal, and the outcome."""
    up = model.probability() if model else F.lit(None).cast("double")
    later = inputs.where(F.col("date") >= F.lit(test_start)).dropna(subset=INPUTS)
    signal = ma_crossover_signal(bars).select("ticker", "date", F.col("signal").alias("baseline_signal"))
    return later.join(signal, ["ticker", "date"], "left").select("ticker", "date", up.alias("probability_up"), "baseline_signal", "went_up")


def direction_accuracy(tested: DataFrame) -> DataFrame:
    """How often the model and the signal were right on the same bars (those with an outcome and a signal either way)."""
    both = tested.where("went_up IS NOT NULL AND probability_up IS NOT NULL AND baseline_signal != 0")
    right = lambda says_up: F.avg((says_up == F.col("went_up")).cast("int"))
    return both.agg(
        F.count(F.lit(1)).alias("bars"), right(F.col("probability_up") > 0.5).alias("model_right"), right(F.col("baseline_signal") > 0).alias("baseline_right")
    )


def explain_recommendations(requests: DataFrame, bars: DataFrame, inputs: DataFrame, model: DirectionModel | None) -> DataFrame:
    """Per request of a known ticker: its score at the last bar before its day, and what each input contributed.

    The contributions and the intercept add up to the log-odds of the score.
    """
    asked = requests.select("seq", "ticker", F.date_sub(utc_date("received_at"), 1).alias("day"))
    dated = latest_bar_asof(asked, bars, "day").select("seq", "ticker", F.col("bar_date").alias("feature_date"))
    rows = dated.join(inputs.select("ticker", F.col("date").alias("feature_date"), *INPUTS), ["ticker", "feature_date"], "left")
    if model is None:
        scored = rows.withColumns({c: F.lit(None).cast("double") for c in (*INPUTS, "probability_up")})
    else:
        whole = F.when(sum(F.col(c) for c in INPUTS).isNotNull(), True)  # an input that is missing leaves all of them out
        scored = rows.withColumns({"probability_up": model.probability()} | {c: F.when(whole, model.contribution(c)) for c in INPUTS})
    largest = F.array_sort(F.array(*[F.struct(-F.abs(F.col(c)), F.lit(c).alias("name")) for c in INPUTS]))
    top = F.when(F.col("probability_up").isNotNull(), F.transform(F.slice(largest, 1, TOP), lambda x: x["name"]))
    return scored.select("seq", "ticker", "feature_date", "probability_up", *INPUTS, top.alias("top_features"))
