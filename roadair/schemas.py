"""Schemas for every layer. All fields are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a schema from `name=type` pairs, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map a schema's field names to their types, for unpacking into another schema."""
    return {field.name: field.dataType for field in schema}


RUN_KEY = ["area_id", "run_at"]
SENSOR_HOUR_KEY = ["location_id", "date_key", "hour"]
CELL_HOUR_KEY = ["station_id", "date_key", "hour"]

# Column that stores a record's undeclared fields as a serialized JSON object.
EXTRAS = "extras"

ARCHIVE = struct(path=STRING, modified_at=TIMESTAMP, content=STRING)

# Provider API responses. PM2.5 is in µg/m³, speeds in km/h and travel times in seconds.
LOCATION = struct(id=LONG, name=STRING)
MEASUREMENT = struct(
    parameter=STRING,
    value=DOUBLE,
    unit=STRING,
    date=struct(utc=STRING, local=STRING),
    coordinates=struct(latitude=DOUBLE, longitude=DOUBLE),
)
FLOW = struct(
    currentSpeed=DOUBLE,
    freeFlowSpeed=DOUBLE,
    currentTravelTime=DOUBLE,
    freeFlowTravelTime=DOUBLE,
    confidence=DOUBLE,
    roadClosure=STRING,
)

# Landed records: a response plus request metadata (location and time).
AIR_RECORD = struct(
    location_id=STRING,
    location_name=STRING,
    city=STRING,
    **get_field_types(MEASUREMENT),
)
TRAFFIC_RECORD = struct(
    station_id=STRING,
    sample_lat=DOUBLE,
    sample_lon=DOUBLE,
    hour=INT,
    captured_at=STRING,
    **get_field_types(FLOW),
)

# Silver keeps `run_ts` so that later upserts can distinguish updates from stale records.
AIR_SILVER = struct(
    location_id=STRING,
    date_key=DATE,
    hour=INT,
    location_name=STRING,
    city=STRING,
    parameter=STRING,
    value=DOUBLE,
    unit=STRING,
    measured_at_utc=TIMESTAMP,
    lat=DOUBLE,
    lon=DOUBLE,
    aqi=DOUBLE,
    station_id=STRING,
    run_ts=STRING,
)
TRAFFIC_SILVER = struct(
    station_id=STRING,
    date_key=DATE,
    hour=INT,
    sample_lat=DOUBLE,
    sample_lon=DOUBLE,
    captured_at=TIMESTAMP,
    **get_field_types(FLOW),
    congestion_index=DOUBLE,
    is_rush_hour=BOOLEAN,
    run_ts=STRING,
)

GOLD = struct(
    station_id=STRING,
    date_key=DATE,
    hour=INT,
    avg_aqi=DOUBLE,
    avg_pm25=DOUBLE,
    max_aqi=DOUBLE,
    sensor_readings=LONG,
    avg_speed_kmph=DOUBLE,
    avg_congestion_index=DOUBLE,
    is_rush_hour=BOOLEAN,
    traffic_samples=LONG,
)

# Input features for a model prediction.
TRAFFIC_SCENARIO = struct(
    avg_speed_kmph=DOUBLE, avg_congestion_index=DOUBLE, is_rush_hour=BOOLEAN, hour=INT
)
