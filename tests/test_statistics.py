"""Test approximations against error bounds, iterative jobs against NumPy, and models on holdout data."""

import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql.functions import col, when

from frostline.functions.readings import TRAINING_END, received_before
from frostline.plans.statistics import forecast, freeze_risk, profiles, sketches
from frostline.plans.words.trends import frequent_words_approx
from frostline.sources.tables import READINGS, TEXT_LINES
from tests.comparing import collect_sorted_rows, run_sql
from tests.tables import timestamp_at, write_table


def query_readings(condition: str, data_dir: str) -> pd.DataFrame:
    not_null_filter = (
        "sensor_id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL"
    )
    return run_sql(
        f"SELECT * FROM readings WHERE {not_null_filter} AND {condition}", data_dir
    ).to_pandas()


def assert_approx_quantiles(estimates, values, percentiles, rank_error):
    assert estimates["reading_count"] == len(values)
    for percentile in percentiles:
        estimate = estimates[f"p{percentile:02}"]
        quantile = percentile / 100
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (~labels).sum()


def assert_cluster_quality(result: pd.DataFrame) -> None:
    points = result[["low", "high"]]
    centroids = points.groupby(result.cluster_no).agg(statistics.mean)
    assert list(centroids.index) == list(
        range(1, min(4, len(points.drop_duplicates())) + 1)
    )
    assert centroids.to_numpy().tolist() == sorted(centroids.to_numpy().tolist())
    assigned_centroids = result[["centre_low", "centre_high"]].to_numpy()
    np.testing.assert_allclose(assigned_centroids, centroids.loc[result.cluster_no])

    assigned_sq_dists = ((points.to_numpy() - assigned_centroids) ** 2).sum(axis=1)
    all_sq_dists = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (assigned_sq_dists <= all_sq_dists.min(axis=1) + 1e-9).mean() >= 0.99
    sorted_profiles = result.assign(along=result.low + result.high).sort_values(
        ["along", "sensor_id"]
    )
    groups = np.array_split(
        sorted_profiles[["low", "high"]].to_numpy(), min(4, len(sorted_profiles))
    )
    assert (
        assigned_sq_dists.sum()
        <= sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups) + 1e-9
    )


def test_temperature_quantiles_are_within_rank_error(spark, medium_dir, odd_dir):
    for data_dir in (medium_dir, odd_dir):
        by_sensor = (
            query_readings("isfinite(temperature)", data_dir)
            .groupby("sensor_id")
            .temperature
        )
        result = sketches.temperature_quantiles_approx(spark, data_dir).collect()
        assert len(result) == len(by_sensor)
        for row in result:
            assert_approx_quantiles(
                row, by_sensor.get_group(row.sensor_id), (5, 50, 95), 0.01
            )


def test_delay_quantiles_are_within_rank_error(spark, medium_dir, odd_dir):
    for data_dir in (medium_dir, odd_dir):
        readings = query_readings("ts BETWEEN 0 AND 4294967295", data_dir)
        delays = readings.received_at.astype("int64") // 10**6 - readings.ts
        delays_by_hour = delays.groupby(readings.received_at.dt.floor("h"))
        result = sketches.arrival_delay_quantiles(spark, data_dir).collect()
        assert len(result) == len(delays_by_hour)
        for row in result:
            assert row.max_delay == delays_by_hour.get_group(row.hour_start).max()
            assert_approx_quantiles(
                row, delays_by_hour.get_group(row.hour_start), (50, 95, 99), 0.002
            )


def test_active_sensor_count_is_within_five_percent(spark, tmp_path, either_way):
    busy_hour_rows = [
        (n, timestamp_at(n / 20), f"sensor_{n % 30_000}", 0, 1.0) for n in range(60_000)
    ]
    quiet_hour_rows = [
        (-1, timestamp_at(3600), "", 0, float("nan")),
        (-2, timestamp_at(3600), None, 0, 1.0),
    ]
    data_dir = write_table(tmp_path, READINGS, busy_hour_rows + quiet_hour_rows)
    assert collect_sorted_rows(sketches.active_sensors_approx(spark, data_dir)) == [
        (timestamp_at(0), 60_000, pytest.approx(30_000, rel=0.05)),
        (timestamp_at(3600), 1, 1),
    ]


def test_sketch_finds_frequent_words_in_high_cardinality_input(
    spark, tmp_path, either_way
):
    lines = [f"rare{n} odd{n}  often{n % 100} seldom{n % 300} " for n in range(60_000)]
    data_dir = write_table(
        tmp_path,
        TEXT_LINES,
        [(n, timestamp_at(n), line) for n, line in enumerate(lines)],
    )
    counts = Counter(" ".join(lines).split())
    assert collect_sorted_rows(frequent_words_approx(spark, data_dir)) == [
        (
            word,
            pytest.approx(counts[word], abs=0.00022 * counts.total()),
            counts.total(),
        )
        for word in sorted(counts)
        if word.startswith("often")
    ]


def test_baselines_match_numpy_sigma_clipping(spark, odd_dir, tmp_path, either_way):
    heavy_tailed = [20.0] * 30 + [10.0**power for power in range(2, 16)]
    values = [("few", value) for value in heavy_tailed] + [
        ("many", v) for v in heavy_tailed + [20.0] * 200
    ]
    rows = [
        (n, timestamp_at(n), sensor, 0, value)
        for n, (sensor, value) in enumerate(values)
    ]
    for data_dir in (odd_dir, write_table(tmp_path, READINGS, rows)):
        expected = []
        for sensor, group in query_readings("isfinite(temperature)", data_dir).groupby(
            "sensor_id"
        ):
            inliers, passes = group.temperature.to_numpy(), 0
            while (
                passes < 10
                and (
                    is_outlier := abs(inliers - inliers.mean())
                    > 3 * inliers.std() + 1e-6
                ).any()
            ):
                inliers, passes = inliers[~is_outlier], passes + 1
            mean = pytest.approx(inliers.mean())
            expected.append(
                (
                    sensor,
                    len(group),
                    len(inliers),
                    passes,
                    inliers.min(),
                    inliers.max(),
                    mean,
                )
            )
        assert (
            collect_sorted_rows(profiles.robust_sensor_baseline(spark, data_dir))
            == expected
        )


def test_clusters_converge_and_are_no_worse_than_equal_size_groups(
    spark, medium_dir, either_way
):
    result = profiles.sensor_profile_clusters(spark, medium_dir).toPandas()
    assert_cluster_quality(result)
    by_sensor = query_readings("temperature BETWEEN -100 AND 300", medium_dir).groupby(
        "sensor_id"
    )
    assert len(result) == len(by_sensor)
    for row in result.itertuples():
        sorted_temps = np.sort(by_sensor.get_group(row.sensor_id).temperature)
        low, high = (
            sorted_temps[(decile * len(sorted_temps) + 9) // 10 - 1]
            for decile in (1, 9)
        )
        assert (row.low, row.high) == (low, high)


@pytest.mark.parametrize(
    "levels",
    [
        [0.1],
        [0.1] * 7 + [9.0],
        [0.1] * 40 + [1.0, 2.0, 3.0],
        [5.0] * 9 + [0.0, 4.0, 6.0, 10.0],
    ],
)
def test_duplicate_profiles_produce_no_empty_or_missing_clusters(
    spark, tmp_path, levels
):
    rows = [(n, timestamp_at(0), f"s{n}", 0, level) for n, level in enumerate(levels)]
    data_dir = write_table(tmp_path, READINGS, rows)
    assert_cluster_quality(profiles.sensor_profile_clusters(spark, data_dir).toPandas())


def test_centroids_with_equal_low_are_ordered_by_high(spark, tmp_path):
    highs = [0.7] * 3 + [0.8] + [0.9] * 7 + [np.nextafter(0.9, 1)] * 30
    values = [(f"s{n}", value) for n, high in enumerate(highs) for value in (0.1, high)]
    rows = [
        (n, timestamp_at(0), sensor, 0, value)
        for n, (sensor, value) in enumerate(values)
    ]
    result = profiles.sensor_profile_clusters(
        spark, write_table(tmp_path, READINGS, rows)
    )
    clusters = collect_sorted_rows(
        result.select("cluster_no", "centre_high").distinct()
    )
    assert clusters == list(enumerate(sorted(set(highs)), start=1))


def test_forecast_outperforms_naive_baseline_on_holdout(spark, medium_dir):
    result = forecast.next_temperature_forecast(spark, medium_dir).toPandas()
    errors = result[["predicted", "last_temperature"]].sub(result.temperature, axis=0)
    model_rmse, naive_rmse = np.sqrt((errors**2).mean())
    assert model_rmse < 0.85 * naive_rmse


def test_freeze_risk_meets_auc_and_brier_score_baselines(spark, medium_dir):
    result = freeze_risk.freeze_risk_model(spark, medium_dir).toPandas()
    assert result.risk.between(0, 1).all()
    baseline_auc = compute_roc_auc(-result.temperature, result.froze)
    assert compute_roc_auc(result.risk, result.froze) > baseline_auc - 0.01
    assert ((result.risk - result.froze) ** 2).mean() < 0.9 * result.froze.var(ddof=0)


def test_models_score_exactly_the_eligible_readings(spark, odd_dir, either_way):
    sort_columns = ["received_at", "reading_id"]
    in_range = query_readings("temperature BETWEEN -100 AND 300", odd_dir).sort_values(
        sort_columns
    )
    by_sensor = in_range.groupby("sensor_id").temperature
    is_scored = (by_sensor.cumcount() >= 3) & (in_range.received_at >= TRAINING_END)
    expected = zip(
        in_range.reading_id[is_scored], by_sensor.shift()[is_scored], strict=True
    )
    forecast_df = forecast.next_temperature_forecast(spark, odd_dir)
    assert collect_sorted_rows(forecast_df, "reading_id", "last_temperature") == sorted(
        expected
    )

    finite = query_readings("isfinite(temperature)", odd_dir).sort_values(sort_columns)
    next_temps = finite.groupby("sensor_id").temperature.shift(list(range(-10, 0)))
    is_scored = next_temps.notna().all(axis=1) & (finite.temperature >= 32)
    is_scored &= finite.received_at >= TRAINING_END
    expected = zip(
        finite.reading_id[is_scored],
        (next_temps < 32).any(axis=1)[is_scored],
        strict=True,
    )
    risk_df = freeze_risk.freeze_risk_model(spark, odd_dir)
    assert is_scored.any()
    assert collect_sorted_rows(risk_df, "reading_id", "froze") == sorted(expected)


@pytest.mark.parametrize(
    ("train", "model_class", "name"),
    [
        (forecast.train_forecast, LinearRegressionModel, "forecast_model"),
        (
            freeze_risk.train_freeze_risk,
            GeneralizedLinearRegressionModel,
            "freeze_risk_model",
        ),
    ],
)
def test_holdout_data_does_not_leak_into_saved_models(
    spark, small_dir, tmp_path, train, model_class, name
):
    is_holdout = ~received_before(TRAINING_END)
    masked_temperature = when(is_holdout, 0.0).otherwise(col("temperature"))
    readings = READINGS.load(spark, small_dir)
    readings.withColumn("temperature", masked_temperature).write.parquet(
        f"{tmp_path}/in"
    )
    coefficients = []
    for input_path in (READINGS.path(small_dir), f"{tmp_path}/in"):
        train(spark, input_path, f"{tmp_path}/out")
        coefficients.append(model_class.load(f"{tmp_path}/out/{name}").coefficients)
    np.testing.assert_allclose(*coefficients)


@pytest.mark.parametrize(
    "query",
    [
        sketches.active_sensors_approx,
        sketches.temperature_quantiles_approx,
        sketches.arrival_delay_quantiles,
        profiles.robust_sensor_baseline,
        profiles.sensor_profile_clusters,
        forecast.next_temperature_forecast,
        freeze_risk.freeze_risk_model,
        frequent_words_approx,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "first_at", [0, 10**6], ids=["nothing varies", "no training period"]
)
def test_predictions_are_finite_with_constant_or_empty_training_data(
    spark, tmp_path, first_at
):
    rows = [(n, timestamp_at(first_at + n * 600), "s", 0, 50.0) for n in range(60)]
    data_dir = write_table(tmp_path, READINGS, rows)
    predicted = forecast.next_temperature_forecast(spark, data_dir).toPandas().predicted
    risk = freeze_risk.freeze_risk_model(spark, data_dir).toPandas().risk
    assert len(predicted) and np.allclose(predicted, 50.0)
    assert len(risk) and risk.between(0, 0.5).all()
