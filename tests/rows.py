"""Builders for small test inputs. All locations, sensors and readings are synthetic."""

import json
import shutil
from datetime import UTC, date, datetime, timedelta

from roadair import schemas
from roadair.schemas import (
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    get_field_types,
    struct,
)
from roadair.session import create_small_dataframe
from roadair.sources.landing import select_archive_files

NAN, INF = float("nan"), float("inf")
DAY = date(2024, 1, 1)
RUN = "20240102T000000"

INPUT_SCHEMAS = {
    "areas": struct(area_id=LONG, city=STRING, bbox=STRING, lookback_days=INT),
    "sites": struct(id=LONG, name=STRING, city=STRING),
    "air_pages": struct(
        response_id=LONG,
        area_id=LONG,
        run_at=TIMESTAMP,
        location_id=LONG,
        page=INT,
        page_limit=INT,
        status=INT,
        body=STRING,
    ),
    "flow_responses": struct(
        response_id=LONG,
        area_id=LONG,
        run_at=TIMESTAMP,
        lat=DOUBLE,
        lon=DOUBLE,
        status=INT,
        body=STRING,
    ),
    "landing_files": struct(path=STRING, modified_at=TIMESTAMP, content=STRING),
    "air_records": struct(**get_field_types(schemas.AIR_RECORD), run_ts=STRING),
    "traffic_records": struct(**get_field_types(schemas.TRAFFIC_RECORD), run_ts=STRING),
    "road_segments": struct(
        segment_id=LONG,
        **dict.fromkeys(("lat1", "lon1", "lat2", "lon2"), DOUBLE),
        **get_field_types(schemas.FLOW),
    ),
    "scenarios": struct(scenario_id=LONG, **get_field_types(schemas.TRAFFIC_SCENARIO)),
}


def at(hours: float = 0, **more: float) -> datetime:
    """Return the UTC timestamp at the given offset from the start of `DAY`."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours, **more)


def keys(hours: int) -> dict:
    """Return `date_key` and `hour` for the given hour offset from the start of `DAY`."""
    return {"date_key": at(hours).date(), "hour": at(hours).hour}


def frame(spark, schema, rows):
    """Build a DataFrame from dicts, given a schema or input table name. Missing fields are null."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return create_small_dataframe(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def values(df, *columns) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Timestamps are in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if table.num_columns > 1 else [row[0] for row in rows]


def reading(sensor="1", when=8, value=10.0, lat=51.511, lon=-0.128, **more) -> dict:
    """Build a raw air reading. `when` is hours from the start of `DAY`, or a string used as is."""
    utc = (
        at(when).strftime("%Y-%m-%dT%H:%M:%SZ")
        if isinstance(when, (int, float))
        else when
    )
    return {
        "location_id": sensor,
        "city": "Ashby",
        "parameter": "pm25",
        "value": value,
        "date": {"utc": utc, "local": more.pop("local", None)},
        "coordinates": {"latitude": lat, "longitude": lon},
        "run_ts": RUN,
        **more,
    }


def sample(when=8, speed=30.0, cell="51.51_-0.13", **more) -> dict:
    """Build a raw traffic sample captured `when` hours from the start of `DAY`."""
    return {
        "station_id": cell,
        "sample_lat": 51.5074,
        "sample_lon": -0.1276,
        "hour": at(when).hour,
        "captured_at": at(when).isoformat(),
        "currentSpeed": speed,
        "freeFlowSpeed": 60.0,
        "run_ts": RUN,
        **more,
    }


def envelope(kind: str, records, run_ts=RUN, **json_options) -> str:
    """Serialize records as the JSON envelope of a landing file."""
    payload = [
        (
            {name: value for name, value in record.items() if name != "run_ts"}
            if isinstance(record, dict)
            else record
        )
        for record in records
    ]
    return json.dumps({"run_ts": run_ts, kind: payload}, **json_options)


def landed(spark, contents: dict):
    """Build a landing files DataFrame from contents keyed by path relative to the landing zone."""
    rows = [
        {"path": f"landing/{path}", "content": text} for path, text in contents.items()
    ]
    return select_archive_files(frame(spark, "landing_files", rows))


def write_files(folder, contents: dict) -> str:
    """Write text files under `folder` from contents keyed by relative path."""
    for path, text in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text, encoding="utf-8")
    return str(folder)


def write_inputs(spark, folder, **tables) -> str:
    """Append one Parquet file of rows to each named input table under `folder`."""
    for name, rows in tables.items():
        df = frame(spark, name, rows).coalesce(1)
        df.write.parquet(f"{folder}/{name}.parquet", mode="append")
    return str(folder)


def simulate_uncommitted_write(source_dir, folder) -> None:
    """Stage `source_dir` under `folder` as if the writing job was killed just before commit."""
    shutil.copytree(
        source_dir, folder / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )


def list_data_files(folder) -> set:
    """Return the data files under `folder`, excluding marker and checksum files."""
    return {
        path
        for path in folder.rglob("*")
        if path.is_file()
        and not any(part[0] in "._" for part in path.relative_to(folder).parts)
    }
