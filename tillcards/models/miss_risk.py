"""Estimate the probability that a store misses its monthly target from its month-to-date pace."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    when,
)

# Clip to between half and twice the required pace; more extreme values add no predictive signal.
PACE_LIMIT = 2.0


def with_miss_risk(history: DataFrame, current: DataFrame) -> DataFrame:
    """Add `risk` to the current store-months using a logistic regression fitted on `history`.

    Both DataFrames have `month_target`, `target_to_date`, `amount_to_date`, `elapsed` (the fraction
    of the month that has passed) and `idle` (the fraction of the month since the last sale).
    `history` also has the label, `missed`.

    Laplace smoothing adds one missed and one met month, spread over all training rows. If all n
    months had the same outcome, the other outcome still has probability 1 / (n + 2).
    """
    intercept, weights = _fit(history)
    logit = intercept + sum(
        feature * weight for feature, weight in zip(_build_features(), weights)
    )
    return current.withColumn("risk", F.round(1 / (1 + exp(-logit)), 6))


def _build_features() -> list[Column]:
    """Return log pace relative to elapsed time and to the target to date, plus idle time."""
    amount = col("amount_to_date")
    calendar_pace = amount / (col("month_target") * col("elapsed"))
    target_to_date = col("target_to_date")
    target_pace = when(target_to_date > 0, amount / target_to_date).otherwise(
        calendar_pace
    )
    min_pace = lit(1 / PACE_LIMIT)
    max_pace = lit(PACE_LIMIT)
    paces = [
        least(greatest(pace, min_pace), max_pace)
        for pace in (calendar_pace, target_pace)
    ]
    return [*map(log, paces), col("idle")]


def _fit(history: DataFrame) -> tuple[float, list[float]]:
    if not (num_months := history.count()):
        return 0.0, [0.0] * len(_build_features())
    train_df = history.withColumn("label", explode(lit([0.0, 1.0]))).select(
        array_to_vector(array(*_build_features())).alias("features"),
        "label",
        (expr("double(label = double(missed))") + 1 / num_months).alias("weight"),
    )
    regression = LogisticRegression(
        regParam=1e-3, maxIter=50, tol=1e-4, weightCol="weight"
    )
    model = regression.fit(train_df)
    return model.intercept, model.coefficients.toArray().tolist()
