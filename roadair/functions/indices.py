"""Column expressions for the air quality index (AQI), congestion index and rush-hour flag."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, nanvl, try_divide, when


class AqiBand(NamedTuple):
    """A linear segment of the AQI curve: `base + (pm25 - start) * slope` for `pm25 <= upper`."""

    upper: float
    start: float
    base: float
    slope: float


# Simplified PM2.5 breakpoints in ug/m^3. The AQI is capped at 300 and is not a regulatory index.
AQI_BANDS = (
    AqiBand(upper=12.0, start=0.0, base=0.0, slope=50 / 12),
    AqiBand(upper=35.4, start=12.0, base=50.0, slope=50 / 23.4),
    AqiBand(upper=55.4, start=35.4, base=100.0, slope=50 / 20),
    AqiBand(upper=150.4, start=55.4, base=150.0, slope=50 / 95),
    AqiBand(upper=250.4, start=150.4, base=200.0, slope=1.0),
    AqiBand(upper=float("inf"), start=250.4, base=300.0, slope=0.0),
)

# Morning and evening peak hours.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

# Thresholds for classifying air as polluted (exclusive) and a road as jammed (inclusive).
POLLUTED_AQI_THRESHOLD = 100.0
JAM_CONGESTION_THRESHOLD = 0.5


def pm25_to_aqi(pm25: Column, bands: Sequence[AqiBand] = AQI_BANDS) -> Column:
    """Convert PM2.5 to AQI, to one decimal place. `bands` must be sorted by ascending `upper`."""
    aqi = lit(None).cast("double")
    for band in reversed(bands):
        band_aqi = band.base + (pm25 - band.start) * band.slope
        aqi = when(pm25 <= band.upper, band_aqi).otherwise(aqi)
    return F.round(aqi, 1)


def congestion_index(speed: Column, free_flow_speed: Column) -> Column:
    """Compute the relative drop from free-flow speed, to four decimal places and floored at 0.

    A road with unknown or zero free-flow speed is treated as uncongested.
    """
    speed_reduction = nanvl(1.0 - try_divide(speed, free_flow_speed), lit(0.0))
    return greatest(F.round(speed_reduction, 4), lit(0.0))


def is_rush_hour(hour: Column, rush_hours: Sequence[int] = RUSH_HOURS) -> Column:
    """Check whether the hour is in `rush_hours`. Never returns null."""
    return coalesce(hour.isin(list(rush_hours)), lit(False))
