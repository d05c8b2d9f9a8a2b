"""Tests for silver and gold tables: rebuilds, upserts, failure recovery and catalog registration."""

import re
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from roadair.operators import gold
from roadair.operators.cleansing import clean_air, clean_traffic
from roadair.plans import incremental, rebuild
from roadair.queries import tables as table_queries
from roadair.schemas import DATE, GOLD, SENSOR_HOUR_KEY, struct
from roadair.session import materialize, new_work_dir
from roadair.sources import catalog
from roadair.sources.store import DatePartitionedTable, Warehouse, read_gold
from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    at,
    list_data_files,
    envelope,
    frame,
    landed,
    simulate_uncommitted_write,
    reading,
    sample,
    values,
)

LATER_RUN = "20240109T000000"

FIRST_FILES = {
    "air/measurements/a.json": envelope(
        "measurements",
        [reading("1", 8), reading("1", 32), reading("1", 56), reading("1", "n/a")],
    ),
    "traffic/a.json": envelope(
        "segments",
        [sample(8), sample(9), sample(32), sample(56), sample(captured_at=None)],
    ),
}
# Day 1 has a revised reading and a late-arriving one. On day 2, the sensor's location changes.
SECOND_FILES = {
    "air/measurements/b.json": envelope(
        "measurements",
        [reading("1", 8, 5.0), reading("1", 9), reading("1", 32, lat=0.0)],
        LATER_RUN,
    ),
    "traffic/b.json": envelope(
        "segments", [sample(speed=9.0, captured_at=None)], LATER_RUN
    ),
}


def make_warehouse(spark, base_dir) -> Warehouse:
    return Warehouse.at(spark, str(base_dir / "silver"), str(base_dir / "gold"))


def collect_warehouse_rows(warehouse: Warehouse) -> list:
    return [
        values(table.read())
        for table in (warehouse.air, warehouse.traffic, warehouse.gold)
    ]


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory):
    warehouse = make_warehouse(spark, tmp_path_factory.mktemp("rebuilt"))
    rebuild.rebuild_from_landing(landed(spark, FIRST_FILES | SECOND_FILES), warehouse)
    assert values(warehouse.gold.read(), "date_key", "hour", "avg_pm25") == [
        (DAY, 8, 5.0),
        (DAY, 9, 10.0),
        (at(56).date(), 8, 10.0),
    ]
    return collect_warehouse_rows(warehouse)


def test_rebuild_reports_row_counts_and_overwrites_tables(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    report = rebuild.rebuild_from_landing(landed(spark, FIRST_FILES), warehouse)
    assert (report.air.read, report.air.kept, report.air.removed) == (4, 3, 1)
    assert (report.traffic.kept, report.joined) == (5, 3)

    invalid_files = {
        "air/measurements/a.json": envelope("measurements", [reading(value=-1)] * 2)
    }
    report = rebuild.rebuild_from_landing(landed(spark, invalid_files), warehouse)
    assert (report.air.removed, report.traffic.read, report.joined) == (2, 0, 0)
    assert collect_warehouse_rows(warehouse) == [[], [], []]
    assert spark.read.parquet(warehouse.gold.path).drop("day").schema == GOLD


def test_incremental_updates_match_rebuild_when_reordered_or_replayed(
    spark, tmp_path, rebuilt
):
    for name, (first, second) in zip("ab", permutations([FIRST_FILES, SECOND_FILES])):
        warehouse = make_warehouse(spark, tmp_path / name)
        for files in (first, second, first):
            incremental.apply_landed_files(landed(spark, files), warehouse)
        assert collect_warehouse_rows(warehouse) == rebuilt


def test_incremental_update_rewrites_only_affected_partitions(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    rebuild.rebuild_from_landing(landed(spark, FIRST_FILES), warehouse)
    files_before = list_data_files(tmp_path)
    assert not incremental.apply_landed_files(
        landed(spark, {"traffic/a.json": "{"}), warehouse
    )
    assert list_data_files(tmp_path) == files_before

    affected_dates = incremental.apply_landed_files(
        landed(spark, SECOND_FILES), warehouse
    )
    assert affected_dates == {DAY, at(32).date()}
    third_day_files = {path for path in files_before if "2024-01-03" in str(path)}
    assert len(third_day_files) == 3 and third_day_files <= list_data_files(tmp_path)


def test_upsert_recovers_from_interrupted_partition_overwrite(
    spark, tmp_path, monkeypatch
):
    table = make_warehouse(spark, tmp_path).air
    old, pending, new = (
        [reading(sensor, hour)] for sensor, hour in (("1", 8), ("2", 8), ("3", 99))
    )
    incremental.upsert_air(frame(spark, "air_records", old), table)

    def fail_mid_overwrite(self, df):
        df.limit(0).write.parquet(f"{self.path}/day={DAY}", mode="overwrite")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DatePartitionedTable, "_overwrite_dates", fail_mid_overwrite)
        incremental.upsert_air(frame(spark, "air_records", pending), table)
    assert table.read().isEmpty()

    incremental.upsert_air(frame(spark, "air_records", new), table)
    expected_df = clean_air(frame(spark, "air_records", old + pending + new))
    assert_same_rows(table.read().drop("extras"), expected_df)
    assert spark.read.parquet(f"{table.path}/_pending/rows").isEmpty()


def test_retry_recovers_from_failure_between_silver_and_gold(
    spark, tmp_path, monkeypatch, rebuilt
):
    warehouse = make_warehouse(spark, tmp_path)
    incremental.apply_landed_files(landed(spark, FIRST_FILES), warehouse)

    def fail_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DatePartitionedTable, "replace_dates", fail_write)
        incremental.apply_landed_files(landed(spark, SECOND_FILES), warehouse)
    incremental.apply_landed_files(landed(spark, SECOND_FILES), warehouse)
    assert collect_warehouse_rows(warehouse) == rebuilt


def test_append_retry_does_not_commit_files_from_failed_attempt(spark, tmp_path):
    df = frame(
        spark, struct(date_key=DATE), [{"date_key": DAY}, {"date_key": date.min}]
    )
    committed, failed = (
        DatePartitionedTable(spark, str(tmp_path / name), df.schema) for name in "ab"
    )
    assert committed.append_distinct(df) == {DAY, date.min}
    simulate_uncommitted_write(tmp_path / "a", tmp_path / "b")
    for _ in range(2):
        failed.append_distinct(df)
    assert values(failed.read()) == [date.min, DAY]


def test_classifies_inserted_updated_and_unchanged_rows(spark, tmp_path):
    table = make_warehouse(spark, tmp_path).air
    incremental.upsert_air(frame(spark, "air_records", map(reading, "123")), table)
    before_df = materialize(table.read().drop("run_ts"))
    incoming_records = [
        reading("1", run_ts=LATER_RUN),
        reading("2", run_ts=LATER_RUN, city=None),
        reading("3", value=99.0, run_ts="20230101T000000"),
        reading("4"),
    ]
    incremental.upsert_air(frame(spark, "air_records", incoming_records), table)
    changes = incremental.with_change_type(
        before_df, table.read().drop("run_ts"), SENSOR_HOUR_KEY
    )
    assert dict(values(changes, "location_id", "change")) == {
        "1": "unchanged",
        "2": "updated",
        "3": "unchanged",
        "4": "inserted",
    }


def test_catalog_table_reflects_changes_to_underlying_files(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path / "team's data")
    rebuild.rebuild_from_landing(landed(spark, {}), warehouse)
    table_name = catalog.register_table(warehouse.gold, "follows")
    assert spark.table(table_name).schema == GOLD
    assert spark.table(table_name).isEmpty()

    rebuild.rebuild_from_landing(landed(spark, FIRST_FILES), warehouse)
    assert spark.table(table_name).count() == 3
    incremental.apply_landed_files(landed(spark, SECOND_FILES), warehouse)
    assert catalog.register_table(warehouse.gold, "follows") == table_name
    assert_same_rows(spark.table(table_name), warehouse.gold.read())

    with pytest.raises(ValueError, match="already shows"):
        catalog.register_table(warehouse.air, "follows")
    spark.sql(f"DROP TABLE {table_name}")
    assert warehouse.gold.read().count() == 3


def test_register_table_rejects_location_change(spark, tmp_path):
    work_dir = new_work_dir(spark, "first")
    first = Warehouse.at(spark, work_dir, work_dir)
    second = make_warehouse(spark, tmp_path)
    rebuild.rebuild_from_landing(landed(spark, FIRST_FILES), first)
    second.gold.replace(first.gold.read().limit(1))
    table_name = catalog.register_table(first.gold, "stays")
    with pytest.raises(ValueError, match="already shows"):
        catalog.register_table(second.gold, "stays")
    assert spark.table(table_name).count() == 3


def test_sql_day_filter_prunes_partitions(spark, tmp_path, capsys, caplog):
    warehouse = make_warehouse(spark, tmp_path)
    rebuild.rebuild_from_landing(landed(spark, SECOND_FILES), warehouse)
    catalog.register_table(warehouse.gold, "pruned")
    assert "only this process" in caplog.text
    incremental.apply_landed_files(landed(spark, FIRST_FILES), warehouse)

    day_df = spark.sql(
        f"SELECT * FROM pruned.aqi_traffic_hourly_by_day WHERE day = '{DAY}'"
    )
    assert values(day_df, "date_key", "hour") == [(DAY, 8), (DAY, 9)]
    day_df.explain("formatted")
    assert re.search(rf"PartitionFilters: .*= {DAY}", capsys.readouterr().out)


def test_publishing_queries_share_one_catalog_table(spark, tables):
    def get_location() -> str:
        details = spark.sql(
            f"DESCRIBE EXTENDED {catalog.DATABASE}.{catalog.GOLD_TABLE}"
        )
        return details.filter("col_name = 'Location'").first().data_type

    registered = values(table_queries.register_gold_table(spark, tables))
    location = get_location()
    table_queries.collect_to_catalog(spark, tables)
    assert get_location() == location
    assert values(table_queries.register_gold_table(spark, tables)) == registered


def test_extra_provider_fields_match_between_merge_and_rebuild(spark, tmp_path):
    def make_air_file(name: str, records: list, run_ts: str) -> dict:
        return {
            f"air/measurements/{name}.json": envelope("measurements", records, run_ts)
        }

    first = make_air_file(
        "a", [reading("1", quality=1), reading("2", quality=2, lost=True)], "1"
    )
    second = make_air_file(
        "b", [reading("2", quality=2.5), reading("3", operator="Ashby Air")], "2"
    )
    merged, full_rebuild = (
        make_warehouse(spark, tmp_path / name) for name in ("merged", "whole")
    )
    rebuild.rebuild_from_landing(landed(spark, first), merged, infer_fields=True)
    incremental.apply_landed_files(landed(spark, second), merged)
    rebuild.rebuild_from_landing(landed(spark, first | second), full_rebuild)

    assert collect_warehouse_rows(merged) == collect_warehouse_rows(full_rebuild)
    wide_df = rebuild.write_wide_silver(merged).air.read()
    assert wide_df.columns[-2:] == ["operator", "quality"]
    assert values(wide_df, "location_id", "quality", "operator") == [
        ("1", 1.0, None),
        ("2", 2.5, None),
        ("3", None, "Ashby Air"),
    ]


def test_upsert_preserves_stored_columns_missing_from_schema(spark, tmp_path):
    table = make_warehouse(spark, tmp_path).air
    stored_df = clean_air(frame(spark, "air_records", [reading("1")])).withColumn(
        "mark", lit(7)
    )
    DatePartitionedTable(spark, table.path, stored_df.schema).replace(stored_df)
    incremental.upsert_air(frame(spark, "air_records", [reading("2")]), table)
    assert values(spark.read.parquet(table.path), "location_id", "mark") == [
        ("1", 7),
        ("2", None),
    ]


def test_missing_gold_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_gold(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        catalog.register_table(make_warehouse(spark, tmp_path).gold)


def test_upsert_writes_one_file_per_date_without_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    table = make_warehouse(spark, tmp_path).air
    rows = [reading(str(sensor), hour) for sensor in range(20) for hour in (8, 32)]
    incremental.upsert_air(frame(spark, "air_records", rows[:30]), table)
    monkeypatch.setattr(
        DatePartitionedTable, "_by_date", lambda *_: pytest.fail("shuffled again")
    )
    incremental.upsert_air(frame(spark, "air_records", rows[10:]), table)
    assert_same_rows(
        table.read().drop("extras"), clean_air(frame(spark, "air_records", rows))
    )
    assert len(list_data_files(tmp_path)) == 2


@pytest.mark.parametrize("most_cells", [0, 1])
def test_semi_join_prefilter_applies_only_within_shared_cell_limit(
    spark, capsys, most_cells
):
    air_df = clean_air(
        frame(spark, "air_records", [reading("1"), reading("2", lat=0.0)])
    )
    traffic_df = clean_traffic(
        frame(spark, "traffic_records", [sample(), sample(cell="1.0_1.0")])
    )
    joined_df = gold.join_stored_feeds(air_df, traffic_df, most_cells)
    joined_df.explain()
    assert ("LeftSemi" in capsys.readouterr().out) == bool(most_cells)
    (expected,) = values(gold.join_feeds(air_df, traffic_df))
    assert values(joined_df) == [expected]


@pytest.mark.parametrize(
    ("feed", "clean", "record", "derived"),
    [
        ("air", clean_air, reading(), {"hour", "aqi", "station_id"}),
        ("traffic", clean_traffic, sample(), {"congestion_index", "is_rush_hour"}),
    ],
)
def test_write_silver_does_not_shuffle_derived_columns(
    spark, tmp_path, monkeypatch, capsys, feed, clean, record, derived
):
    original_write = DatePartitionedTable._write

    def explain_and_write(table, df, mode):
        df.explain("formatted")
        original_write(table, df, mode)

    monkeypatch.setattr(DatePartitionedTable, "_write", explain_and_write)
    records_df = frame(spark, f"{feed}_records", [record])
    table = getattr(make_warehouse(spark, tmp_path), feed)
    rebuild.write_silver(records_df, clean, table)
    _, date_exchange = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert not derived & set(re.findall(r"(\w+)#", date_exchange))
    assert_same_rows(table.read().drop("extras"), clean(records_df))
