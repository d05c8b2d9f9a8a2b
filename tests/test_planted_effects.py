"""Tests that reports recover known synthetic effects and match hand-computed or NumPy results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, when

from roadair.models import validation
from roadair.models.features import FEATURES, draw, prepare_examples
from roadair.models.forecast import next_hour_forecast
from roadair.models.linear import LinearModel
from roadair.operators import pollution, quality, reports, responses, sensors
from roadair.operators.cleansing import clean_air, valid_air
from roadair.operators.requests import build_sample_grid
from roadair.queries import conditions, health
from roadair.schemas import GOLD, TRAFFIC_SILVER
from tests.compare import assert_same_rows
from tests.rows import DAY, at, frame, keys, reading, sample, values, write_inputs

HOURS = 24 * 6


def air(spark, readings, clean_fn=clean_air):
    return clean_fn(frame(spark, "air_records", readings))


@pytest.fixture(scope="module")
def gold(spark):
    """Return gold data for two cells where AQI rises by 40 per unit of congestion.

    The more congested cell also has a higher baseline AQI, which confounds the pooled slope.
    """
    rng = np.random.default_rng(11)
    rows = [
        {
            "station_id": cell,
            **keys(hour),
            "avg_speed_kmph": rng.uniform(5, 60),
            "avg_congestion_index": (
                congestion := base_congestion + rng.uniform(0, 0.4)
            ),
            "is_rush_hour": hour % 24 in (7, 8),
            "avg_aqi": base_aqi + 40 * congestion,
        }
        for cell, base_congestion, base_aqi in (("calm", 0.0, 20), ("jammed", 0.5, 90))
        for hour in range(HOURS)
    ]
    return frame(spark, GOLD, rows)


def ridge_errors(train, test, penalty: float = 0.0) -> np.ndarray:
    """Fit a ridge regression on standardised `train` features and return its errors on `test`."""
    x = train[list(FEATURES)].to_numpy(float)
    y = train.avg_aqi.to_numpy()
    z_train, z_test = (
        (features - x.mean(0)) / x.std(0)
        for features in (x, test[list(FEATURES)].to_numpy(float))
    )
    weights = np.linalg.solve(
        z_train.T @ z_train + penalty * np.eye(len(FEATURES)), z_train.T @ y
    )
    return y.mean() + z_test @ weights - test.avg_aqi.to_numpy()


def rmse(errors: np.ndarray) -> float:
    return np.sqrt(np.mean(errors**2))


def test_recovers_injected_sensor_bias(spark):
    factors = {"biased": 2.0, "a": 1.0, "b": 1.0, "c": 1.0}
    silver_df = air(
        spark,
        [reading(s, h, (10 + h) * factors[s]) for s in factors for h in range(25)],
    )
    calibration = {
        row[0]: row[1:] for row in values(sensors.calibration_factors(silver_df))
    }
    assert calibration["biased"] == pytest.approx((25, 0.5, 1))
    assert calibration["a"] == pytest.approx((25, 2 ** (1 / 3), 1))
    agreement = {
        row[0]: row[1:] for row in values(sensors.agreement_with_cell(silver_df))
    }
    assert agreement["biased"] == pytest.approx((25, 3, 22, 22, 1))
    assert agreement["a"] == pytest.approx((25, 3, -22 / 3, 22 / 3, 1))


def test_recovers_injected_slope_when_controlling_for_cell(gold):
    slopes = dict(
        values(reports.controlled_congestion_effect(gold), "control", "slope")
    )
    assert [slopes["cell"], slopes["cell_and_hour"]] == pytest.approx([40, 40])
    assert min(slopes["none"], slopes["hour"]) > 140

    means = gold.toPandas().groupby(["station_id", "is_rush_hour"]).avg_aqi.mean()
    for row in reports.cell_traffic_effect(gold).collect():
        uplift = means[row.station_id, True] - means[row.station_id, False]
        actual = (row.hours, row.slope, row.correlation, row.rush_uplift)
        assert actual == pytest.approx((HOURS, 40, 1, uplift))


def test_recovers_injected_lag(spark):
    congestion = np.random.default_rng(2).uniform(size=60)
    traffic_rows = [
        {"station_id": "a", **keys(h), "congestion_index": x}
        for h, x in enumerate(congestion)
    ]
    lagged_air_rows = [
        {"station_id": "a", **keys(h + 3), "avg_aqi": 50 * x}
        for h, x in enumerate(congestion)
    ]
    lags_df = reports.lagged_correlation(
        frame(spark, GOLD, lagged_air_rows), frame(spark, TRAFFIC_SILVER, traffic_rows)
    )
    stats_by_lag = {row[0]: row[1:] for row in values(lags_df)}
    assert stats_by_lag[3] == pytest.approx((60, 1))
    assert stats_by_lag[-2] == pytest.approx(
        (55, np.corrcoef(congestion[5:], congestion[:-5])[0, 1])
    )


def test_cross_validation_matches_numpy(gold):
    examples_df = prepare_examples(gold)
    pdf = examples_df.withColumn("fold", floor(draw() * 3)).toPandas()
    for row in validation.cross_validate(examples_df, 3, (0.0, 0.5)).collect():
        train = pdf[pdf.fold != row.fold]
        test = pdf[pdf.fold == row.fold]
        errors = ridge_errors(train, test, row.penalty * len(train))
        expected = (len(train), len(test), np.abs(errors).mean(), rmse(errors))
        assert (row.train_rows, row.test_rows, row.mae, row.rmse) == pytest.approx(
            expected
        )


def test_per_cell_models_match_numpy(gold):
    examples_df = prepare_examples(gold)
    pdf = examples_df.toPandas()
    models = validation.fit_per_cell_models(
        examples_df, LinearModel.fit(examples_df)
    ).collect()
    assert len(models) == 2
    for row in models:
        cell_pdf = pdf[pdf.station_id == row.station_id]
        errors = ridge_errors(
            cell_pdf[cell_pdf.split == "train"], cell_pdf[cell_pdf.split == "test"], 1.0
        )
        assert row.rmse == pytest.approx(rmse(errors))
        assert row.rmse < row.global_rmse / 10


def test_backtest_matches_numpy_without_data_leakage(gold):
    pdf = prepare_examples(gold).toPandas()
    backtest_df = validation.daily_backtest(prepare_examples(gold))
    assert values(backtest_df, "train_rows") == [144, 192, 240]
    for row in backtest_df.collect():
        errors = ridge_errors(
            pdf[pdf.date_key < row.date_key], pdf[pdf.date_key == row.date_key]
        )
        assert (row.rmse, row.bias) == pytest.approx((rmse(errors), errors.mean()))

    is_last_day = col("date_key") == at(HOURS - 1).date()
    perturbed_df = gold.withColumn(
        "avg_aqi", when(is_last_day, 0.0).otherwise(col("avg_aqi"))
    )
    rerun_df = validation.daily_backtest(prepare_examples(perturbed_df))
    assert_same_rows(rerun_df.where(~is_last_day), backtest_df.where(~is_last_day))


def test_next_hour_forecast_trains_only_on_data_before_cutoff(spark, gold):
    def run_forecast(post_cutoff_scale: float):
        outcomes = [
            {
                "station_id": row.station_id,
                **keys(hour := 24 * (row.date_key - DAY).days + row.hour + 1),
                "avg_aqi": (row.avg_aqi / 2 + row.avg_speed_kmph)
                * (post_cutoff_scale if hour >= 96 else 1),
            }
            for row in gold.collect()
        ]
        return next_hour_forecast(gold, frame(spark, GOLD, outcomes), at(96))

    actual, predicted = zip(*values(run_forecast(1), "actual_aqi", "forecast_aqi"))
    assert len(actual) == 2 * 49 and predicted == pytest.approx(actual)
    assert_same_rows(
        run_forecast(9).drop("actual_aqi"), run_forecast(1).drop("actual_aqi")
    )


def test_guideline_exceedances_ignore_other_pollutants(spark, tmp_path):
    days = {0: (18, 15.0), 1: (20, 16.0), 2: (17, 99.0)}
    pm25 = [
        reading("1", 24 * day + h, value)
        for day, (n, value) in days.items()
        for h in range(n)
    ]
    no2 = [reading("1", hour + 0.5, 900.0, parameter="no2") for hour in (3, 70)]
    inputs = write_inputs(spark, tmp_path, air_records=pm25 + no2)
    exceedances_df = conditions.guideline_exceedances(spark, inputs)
    assert values(exceedances_df) == [("1", 2, 1, at(24).date(), 16)]


def test_point_is_roadless_after_three_404s_and_no_success(spark):
    grid_df = build_sample_grid(
        frame(spark, "areas", [{"area_id": 1, "bbox": "0,0,1,1"}]), 1
    )
    statuses_by_point = {
        (0, 0): [404] * 3,
        (0, 1): [404, 404, 404, 200],
        (1, 0): [404, 404, None],
        (5, 5): [404],
    }
    response_rows = [
        {"area_id": 1, "lat": lat, "lon": lon, "status": status}
        for (lat, lon), statuses in statuses_by_point.items()
        for status in statuses
    ]
    points_df = responses.probe_yield(
        grid_df, frame(spark, "flow_responses", response_rows)
    )
    assert values(
        points_df, "lat", "lon", "requests", "answered", "no_road", "roadless"
    ) == [
        (0, 0, 3, 0, 3, True),
        (0, 1, 4, 1, 3, False),
        (1, 0, 3, 0, 2, False),
        (1, 1, 0, 0, 0, False),
    ]


def test_rollup_counts_distinct_sensors_and_separates_null_city_from_total(spark):
    rows = [reading("1", 0, 12.0), reading("1", 1, 30.0), reading("1", 24, 6.0)]
    rollup_df = pollution.city_daily_rollup(
        air(spark, [*rows, reading("2", 0, 52.0, city=None)])
    )
    assert values(
        rollup_df, "level", "city", "date_key", "sensors", "avg_pm25", "hours_to_50"
    ) == [
        ("city", None, None, 1, 52, 0),
        ("city", "Ashby", None, 1, 16, 2),
        ("day", None, DAY, 1, 52, 0),
        ("day", "Ashby", DAY, 1, 21, 1),
        ("day", "Ashby", at(24).date(), 1, 6, 1),
        ("total", None, None, 2, 25, 2),
    ]


def test_local_time_profile_averages_sensor_hours_by_local_hour(spark):
    rows = [
        reading("1", 0, 10.0, local="2023-12-31T19:00:00-05:00"),
        reading("1", 0.5, 20.0, local="2023-12-31T19:30:00-05:00"),
        reading("2", 0, 45.0, local="2023-12-31T19:00:00-05:00"),
        reading("2", 6, 7.0, local="2024-01-01T01:00:00-05:00"),
        reading("3", 0, 99.0, local="soon"),
    ]
    assert values(pollution.local_time_profile(air(spark, rows, valid_air))) == [
        ("Ashby", False, 1, 1, 7),
        ("Ashby", True, 19, 2, 30),
    ]


def test_arrival_delays_and_revisions_use_run_timestamps(spark):
    fetches = [
        ("revised", "20240101T085959", 10.0),
        ("revised", "20240102T000000", 12.0),
        ("revised", "20240103T000000", 10.0),
        ("steady", "20240101T100000", 5.0),
        ("steady", "20240102T000000", 5.0),
        ("early", "20240101T050000", 5.0),
        ("late", "20240301T000000", 5.0),
    ]
    valid_df = air(
        spark,
        [reading(s, 8, value, run_ts=run_ts) for s, run_ts, value in fetches],
        valid_air,
    )
    assert values(quality.arrival_delay_profile(valid_df)) == [
        (-1, 1, 1, 0.25),
        (0, 1, 3, 0.5),
        (2, 1, 2, 0.75),
        (168, 1, 1, 1.0),
    ]
    assert values(quality.reading_revisions(valid_df)) == [
        ("revised", at(8), 3, "20240101T085959", "20240103T000000", 10.0, 10.0)
    ]


def test_coverage_and_audit_account_for_every_row(spark, tmp_path):
    readings = [
        reading("1", 8),
        reading("1", 8.5),
        reading("2", 8),
        reading("1", 9),
        reading(value=-1),
    ]
    samples = [sample(8), sample(8), sample(10), sample(11), sample(12, speed=0.0)]
    inputs = write_inputs(
        spark, tmp_path, air_records=readings, traffic_records=samples
    )
    assert values(health.join_coverage(spark, inputs))[0][:5] == (
        "51.51_-0.13",
        DAY,
        1,
        1,
        2,
    )
    audit = health.row_audit(spark, inputs).collect()
    assert sorted(row[1:] for row in audit) == [
        (1, 0, 1),
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 2),
        (3, 2, 1),
        *[(4, 3, 1)] * 2,
        *[(5, 4, 1)] * 2,
    ]
