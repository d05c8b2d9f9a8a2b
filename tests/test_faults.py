"""Tests for fault detection on synthetic sensor data with injected faults."""

import numpy as np
import pytest

from roadair.operators.faults import flag_faults
from roadair.schemas import AIR_SILVER
from tests.rows import at, frame, keys, values

HOURS = np.arange(24 * 21)
SPIKES = [30, 167, 240, 400]
DIPS = [450]


@pytest.fixture(scope="module")
def faults(spark):
    """Return the flagged hours, keyed by (sensor, fault type)."""
    rng = np.random.default_rng(7)
    city_baseline = 20 * np.exp(
        0.4 * np.sin(HOURS / 3.8) + np.cumsum(rng.normal(0, 0.03, len(HOURS)))
    )
    city_baseline[200] *= 6
    city_baseline[300:330] *= 4
    sensor_ids = [
        "stuck",
        "spiky",
        "drifting",
        "biased",
        *(f"sound {n}" for n in range(6)),
    ]
    series = {
        sensor_id: city_baseline * rng.lognormal(0, 0.1, len(HOURS))
        for sensor_id in sensor_ids
    }
    series["alone"] = 20 * rng.lognormal(0, 0.1, len(HOURS))

    series["stuck"][60:100] = series["alone"][60:100] = 17.0
    for sensor_id in ("spiky", "alone"):
        series[sensor_id][SPIKES] *= 8
        series[sensor_id][DIPS] = 0
    series["drifting"][240:] *= np.linspace(1, 3, len(HOURS) - 240)
    series["biased"] *= 2

    rows = [
        {
            "location_id": sensor_id,
            "city": None if sensor_id == "alone" else "Ashby",
            "measured_at_utc": at(hour),
            "value": value,
            **keys(hour),
        }
        for sensor_id, readings in series.items()
        for hour, value in enumerate(readings.tolist())
        if hour % 17 != 5
    ]
    silver_df = frame(spark, AIR_SILVER, rows)
    flagged_rows = values(
        flag_faults(silver_df), "location_id", "fault", "measured_at_utc"
    )
    assert len(flagged_rows) == len(rows)
    fault_hours = {}
    for sensor_id, fault, measured_at in flagged_rows:
        if fault:
            fault_hours.setdefault((sensor_id, fault), []).append(
                (measured_at - at(0)).total_seconds() / 3600
            )
    return fault_hours


def test_citywide_events_and_constant_bias_are_not_flagged(faults):
    assert set(faults) == {
        ("stuck", "stuck"),
        ("spiky", "spike"),
        ("drifting", "drift"),
        ("alone", "stuck"),
        ("alone", "spike"),
    }


def test_entire_stuck_interval_is_flagged(faults):
    expected_hours = [hour for hour in range(60, 100) if hour % 17 != 5]
    assert faults["stuck", "stuck"] == faults["alone", "stuck"] == expected_hours


def test_spikes_are_detected_with_and_without_neighbours(faults):
    assert faults["spiky", "spike"] == faults["alone", "spike"] == SPIKES + DIPS


def test_drift_is_detected_once_it_exceeds_threshold(faults):
    hours = faults["drifting", "drift"]
    assert 240 < hours[0] <= 340
    assert hours[-1] == HOURS[-1]


def test_drift_requires_consecutive_elevated_days(spark):
    elevated_days_by_sensor = {
        "adjacent": (10, 11),
        "apart": (10, 14),
        **{f"sound {n}": () for n in range(6)},
    }
    rows = [
        {
            "location_id": sensor_id,
            "city": "Ashby",
            "measured_at_utc": at(hour),
            "value": (20.0 + hour % 5) * (4 if hour // 24 in elevated_days else 1),
            **keys(hour),
        }
        for sensor_id, elevated_days in elevated_days_by_sensor.items()
        for hour in range(24 * 15)
        if not elevated_days or hour // 24 < 10 or hour // 24 in elevated_days
    ]
    drift_df = flag_faults(frame(spark, AIR_SILVER, rows)).filter("fault = 'drift'")
    assert set(values(drift_df, "location_id")) == {"adjacent"}
