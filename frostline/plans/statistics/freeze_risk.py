"""Estimate the probability that a sensor drops below freezing within its next ten readings.

Risk is modelled by logistic regression on the margin above freezing and the recent trend. Both are
binned into a grid of a few thousand cells, so one aggregation reduces a history of any size to a
small training table.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log1p,
    rint,
    when,
)

from frostline.functions.readings import (
    TRAINING_END,
    has_finite_temperature,
    received_before,
)
from frostline.functions.temperatures import FREEZING_THRESHOLD, is_freezing
from frostline.functions.weights import clamp, weighted_sum
from frostline.operators.routing import connect_streams
from frostline.operators.timeline import build_arrival_timeline
from frostline.sources.tables import READINGS
from frostline.storage import materialize, create_scratch_folder

HORIZON_READINGS = 10
TREND_READINGS = 3

# Feature caps in degrees; larger margins or steeper trends add no predictive value.
MAX_MARGIN = 200.0
MAX_TREND = 2.0

# A small ridge penalty keeps the coefficients finite when the classes are perfectly separable.
RIDGE_PENALTY = 1e-3


def with_features(
    readings: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Build features and labels for finite, non-freezing readings.

    ``froze`` is null until ten more readings have arrived. ``trains`` is true only if all ten
    arrived before ``training_end``, which prevents data leakage from the holdout period.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "earlier": lag("temperature", TREND_READINGS).over(window),
            "froze": F.max(is_freezing()).over(window.rowsBetween(1, HORIZON_READINGS)),
            "trains": lead(received_before(training_end), HORIZON_READINGS).over(
                window
            ),
        }

    timeline = build_arrival_timeline(readings.filter(has_finite_temperature()))
    windowed = timeline.nearby(
        build_window_columns, before=TREND_READINGS, after=HORIZON_READINGS
    ).to_frame()
    margin = least(col("temperature") - FREEZING_THRESHOLD, lit(MAX_MARGIN))
    trend = coalesce(col("temperature") - col("earlier"), lit(0.0))
    return windowed.filter(~is_freezing()).select(
        "reading_id",
        "received_at",
        "sensor_id",
        "temperature",
        when(isnotnull("trains"), col("froze")).alias("froze"),
        "trains",
        _round_to_step(log1p(margin), 1 / 32).alias("log_margin"),
        _round_to_step(clamp(trend, -MAX_TREND, MAX_TREND), 1 / 4).alias("trend"),
    )


def train(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a binomial GLM to the freeze rate of each grid cell, weighted by example count.

    Two synthetic examples, a positive at zero margin and a negative at the maximum margin, keep the
    fit well-defined when the training data is missing a class.
    """
    prior = examples.sparkSession.sql(
        "VALUES (0D, 0D, true), (ln(1 + :widest), 0D, false) AS prior(log_margin, trend, froze)",
        args={"widest": MAX_MARGIN},
    )
    cells = (
        connect_streams(examples, prior)
        .groupBy("log_margin", "trend")
        .agg(
            array_to_vector(array(*_feature_columns())).alias("features"),
            avg(col("froze").cast("int")).alias("label"),
            count("*").alias("examples"),
        )
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="examples", regParam=RIDGE_PENALTY, tol=1e-3
    )
    return regression.fit(materialize(cells, "cells"))


def score(examples: DataFrame, model: GeneralizedLinearRegressionModel) -> DataFrame:
    """Add the ``risk`` probability column (0 to 1) using a newly trained or loaded model."""
    log_odds = weighted_sum(_feature_columns(), model.coefficients, model.intercept)
    return examples.withColumn("risk", 1 / (1 + exp(-log_odds)))


def train_freeze_risk(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on readings before ``training_end``, save the model to ``output``, and score the rest."""
    readings = with_features(READINGS.read(spark, source), training_end)
    examples = materialize(readings.filter(isnotnull("froze")), "examples")
    model = train(examples.filter("trains"))
    model.write().overwrite().save(f"{output}/freeze_risk_model")
    scored = score(examples.filter(~received_before(training_end)), model)
    return scored.select("reading_id", "sensor_id", "temperature", "froze", "risk")


def freeze_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk and actual outcome of each non-freezing reading after the training period."""
    return train_freeze_risk(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "freeze-risk")
    )


def _feature_columns() -> list[Column]:
    """Return the log margin, a piecewise term for small margins, and the margin-scaled trend."""
    log_margin = col("log_margin")
    return [log_margin, least(log_margin, lit(2.0)), col("trend") / exp(log_margin)]


def _round_to_step(value: Column, step: float) -> Column:
    return rint(value / step) * step
