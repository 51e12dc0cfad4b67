"""Apply a fitted linear model with native column expressions, avoiding a UDF."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit


def weighted_sum(
    features: Sequence[Column], weights: Iterable[float], intercept: float
) -> Column:
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(intercept))


def clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
