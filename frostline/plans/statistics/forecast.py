"""Forecast a sensor's next temperature from its recent readings.

The last value is a good baseline except after a spike, where the error equals the spike's size. A
linear model learns how much to adjust it towards the recent median and mean.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import array, avg, col, lag, lit, sort_array

from frostline.functions.readings import TRAINING_END, is_plausible, received_before
from frostline.functions.temperatures import JUMP_THRESHOLD
from frostline.functions.weights import clamp, weighted_sum
from frostline.operators.routing import connect_streams, split_side_output
from frostline.operators.timeline import build_arrival_timeline
from frostline.sources.tables import READINGS
from frostline.storage import materialize, create_scratch_folder

# Maximum lookback, in readings. A prediction requires at least three previous readings.
RECENT_READINGS = 7

# A small ridge penalty keeps the fit well-defined when features are collinear.
RIDGE_PENALTY = 1e-3

_TEMPERATURE_COLS = ("temperature", "last_temperature", "recent_median", "recent_mean")


def with_features(readings: DataFrame) -> DataFrame:
    """Build lag features for plausible readings that have at least three predecessors."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "last_three": array(
                *(lag("temperature", n).over(window) for n in (1, 2, 3))
            ),
            "recent_mean": avg("temperature").over(
                window.rowsBetween(-RECENT_READINGS, -1)
            ),
        }

    lagged = build_arrival_timeline(readings.filter(is_plausible())).nearby(
        build_lag_columns, before=RECENT_READINGS
    )
    last_three = col("last_three")
    return (
        lagged.to_frame()
        .filter(last_three[2].isNotNull())
        .select(
            "reading_id",
            "received_at",
            "sensor_id",
            last_three[0].alias("last_temperature"),
            "temperature",
            sort_array(last_three)[1].alias("recent_median"),
            "recent_mean",
        )
    )


def train(examples: DataFrame) -> LinearRegressionModel:
    """Fit a linear model of the change from the last temperature in a single pass."""
    delta = col("temperature") - col("last_temperature")
    # A synthetic zero-change example keeps the fit well-defined when the training set is empty.
    prior = examples.sparkSession.range(1).withColumns(
        dict.fromkeys(_TEMPERATURE_COLS, lit(0.0))
    )
    labelled = connect_streams(examples, prior).select(
        array_to_vector(array(*_feature_columns())).alias("features"),
        delta.alias("label"),
    )
    return LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(labelled)


def predict(examples: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add the ``predicted`` temperature column using a newly trained or loaded model."""
    delta = weighted_sum(_feature_columns(), model.coefficients, model.intercept)
    return examples.withColumn("predicted", col("last_temperature") + delta)


def train_forecast(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on readings before ``training_end``, save the model to ``output``, and predict the rest."""
    examples = materialize(with_features(READINGS.read(spark, source)), "examples")
    holdout, training = split_side_output(examples, received_before(training_end))
    model = train(training)
    model.write().overwrite().save(f"{output}/forecast_model")
    return predict(holdout, model).drop("received_at", "recent_median", "recent_mean")


def next_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual temperature of each reading after the training period."""
    return train_forecast(
        spark, READINGS.path(data_dir), create_scratch_folder(spark, "forecast")
    )


def _feature_columns() -> list[Column]:
    last = col("last_temperature")
    median_delta = col("recent_median") - last
    return [
        median_delta,
        clamp(median_delta, -JUMP_THRESHOLD, JUMP_THRESHOLD),
        col("recent_mean") - last,
    ]
