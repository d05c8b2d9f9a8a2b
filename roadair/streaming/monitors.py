"""Streaming monitors for the feeds. Each stores its tables and checkpoint in one directory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    desc,
    lag,
    lit,
    make_dt_interval,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from roadair.functions import indices, times
from roadair.models.linear import LinearModel, score
from roadair.operators import cleansing, sensors
from roadair.schemas import (
    BOOLEAN,
    CELL_HOUR_KEY,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    struct,
)
from roadair.session import materialize
from roadair.sources import filesystem
from roadair.sources.store import DatePartitionedTable, Dates, collect_dates
from roadair.streaming import triggers


@dataclass(frozen=True)
class Monitor:
    """Base class for streaming jobs that persist their results.

    `start` begins consuming raw records, `apply` processes one micro-batch idempotently, and
    `result` reads the output written so far.

    Attributes:
        folder: directory for the tables and checkpoint. Restarting with it resumes the job.
        every: trigger interval, e.g. '5 minutes'. None processes the available data and stops.
        rules: cleaning rules. For scoring, use the rules the model was trained with.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    rules: cleansing.CleaningRules = cleansing.DEFAULT_RULES

    def _path(self, name: str) -> str:
        return filesystem.join(self.folder, name)

    def _table(self, name: str, **fields: DataType) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, self._path(name), struct(**fields, date_key=DATE)
        )

    def _start(
        self, process_batch: Callable[[DataFrame, int], None], stream: DataFrame
    ) -> StreamingQuery:
        return triggers.for_each_batch(
            stream, process_batch, self._path("checkpoint"), self.every
        )


class DistinctReadings(Monitor):
    """An append-only, deduplicated feed of valid readings and their revisions."""

    KEY = ("location_id", "measured_at_utc", "value", "date_key")

    @property
    def _readings(self) -> DatePartitionedTable:
        return self._table(
            "readings", location_id=STRING, measured_at_utc=TIMESTAMP, value=DOUBLE
        )

    def start(self, air_records: DataFrame) -> StreamingQuery:
        valid_df = cleansing.valid_air(air_records, self.rules)
        return self._start(self.apply, valid_df.select(*self.KEY))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._readings.append_distinct(batch_df)

    def result(self) -> DataFrame:
        return self._readings.read().drop("date_key")


class TrafficWindows(Monitor):
    """Speed and congestion per grid cell over three-hour windows that slide hourly."""

    KEY = ("station_id", "window_start", "date_key")
    TOTALS = {"samples": F.sum, "speed": F.sum, "congestion": F.sum, "worst": F.max}

    @property
    def _windows(self) -> DatePartitionedTable:
        agg_fields = {
            "samples": LONG,
            "speed": DOUBLE,
            "congestion": DOUBLE,
            "worst": DOUBLE,
        }
        return self._table(
            "windows",
            station_id=STRING,
            window_start=TIMESTAMP,
            **agg_fields,
            batch_id=LONG,
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.TOTALS.items()
        )
        return df.groupBy(*self.KEY).agg(
            *agg_exprs, F.max("batch_id").alias("batch_id")
        )

    def start(self, traffic_records: DataFrame) -> StreamingQuery:
        samples_df = cleansing.parse_traffic(
            cleansing.valid_traffic(traffic_records, self.rules)
        )
        required_columns = (
            "station_id",
            "captured_at",
            "currentSpeed",
            "congestion_index",
        )
        return self._start(self.apply, samples_df.select(*required_columns))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.select(
            "station_id",
            window("captured_at", "3 hours", "1 hour")["start"].alias("window_start"),
            lit(1).alias("samples"),
            col("currentSpeed").alias("speed"),
            col("congestion_index").alias("congestion"),
            col("congestion_index").alias("worst"),
            lit(batch_id).cast("long").alias("batch_id"),
        ).withColumn("date_key", times.utc_date(col("window_start")))
        self._windows.merge(self._summed(windowed_df), self._add_once)

    def _add_once(self, df: DataFrame) -> DataFrame:
        """Merge a batch's aggregates into the stored ones unless they have the same `batch_id`.

        When a batch is replayed, the stored row either has more samples or equals the new row.
        """
        key_window = Window.partitionBy(*self.KEY).orderBy("batch_id", desc("samples"))
        is_replay = col("batch_id").eqNullSafe(lag("batch_id").over(key_window))
        return self._summed(df.withColumn("new", ~is_replay).filter("new"))

    def result(self) -> DataFrame:
        return self._windows.read().select(
            "station_id",
            "window_start",
            "samples",
            (col("speed") / col("samples")).alias("avg_speed_kmph"),
            (col("congestion") / col("samples")).alias("avg_congestion_index"),
            col("worst").alias("max_congestion_index"),
        )


class PollutionAlerts(Monitor):
    """One alert per grid cell and hour with both pollution and a jam, in any arrival order."""

    @property
    def _signals(self) -> DatePartitionedTable:
        return self._table("signals", station_id=STRING, hour=INT, signal=STRING)

    @property
    def _alerts(self) -> DatePartitionedTable:
        return self._table("alerts", station_id=STRING, hour=INT, is_rush_hour=BOOLEAN)

    def start(
        self, air_records: DataFrame, traffic_records: DataFrame
    ) -> StreamingQuery:
        polluted_df = (
            cleansing.with_air_indices(
                cleansing.valid_air(air_records, self.rules), self.rules
            )
            .filter(col("aqi") > indices.POLLUTED_AQI_THRESHOLD)
            .select(*CELL_HOUR_KEY, lit("polluted").alias("signal"))
        )
        jammed_df = (
            cleansing.parse_traffic(
                cleansing.valid_traffic(traffic_records, self.rules)
            )
            .filter(col("congestion_index") >= indices.JAM_CONGESTION_THRESHOLD)
            .filter(col("date_key").isNotNull())
            .select(*CELL_HOUR_KEY, lit("jammed").alias("signal"))
        )
        return self._start(self.apply, polluted_df.unionByName(jammed_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = self._signals.append_distinct(batch_df)
        alerts_df = (
            self._signals.read(dates)
            .groupBy(*CELL_HOUR_KEY)
            .count()
            .filter("count = 2")
        )
        is_rush_hour = indices.is_rush_hour(col("hour"), self.rules.rush_hours)
        self._alerts.append_distinct(alerts_df.withColumn("is_rush_hour", is_rush_hour))

    def result(self) -> DataFrame:
        return self._alerts.read().select(*CELL_HOUR_KEY, "is_rush_hour")


class SensorUptime(Monitor):
    """Uptime sessions per sensor. Gaps between sessions are outages.

    A late reading can merge two sessions, so distinct timestamps are stored and daily sessions are
    recomputed for each affected date. Only sessions that reach a sensor's affected dates are then
    merged again across days. Sessions are partitioned by end date, so a batch of current readings
    rewrites only recent partitions.
    """

    SPELL = {
        "location_id": STRING,
        "first_seen": TIMESTAMP,
        "last_seen": TIMESTAMP,
        "readings": LONG,
    }

    @property
    def _times(self) -> DatePartitionedTable:
        return self._table("times", location_id=STRING, measured_at_utc=TIMESTAMP)

    @property
    def _daily_spells(self) -> DatePartitionedTable:
        return self._table("daily_spells", **self.SPELL)

    @property
    def _spells(self) -> DatePartitionedTable:
        return self._table("spells", **self.SPELL)

    def start(self, air_records: DataFrame) -> StreamingQuery:
        valid_df = cleansing.valid_air(air_records, self.rules)
        return self._start(self.apply, valid_df.select(*self._times.schema.names))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = self._times.append_distinct(batch_df)
        if not dates:
            return
        hourly_df = sensors.aggregate_reporting_hours(self._times.read(dates))
        self._daily_spells.replace_dates(
            sensors.uptime_intervals(hourly_df, ("location_id", "date_key")), dates
        )
        self._spells.recover()
        if self._spells.exists():
            self._restitch(batch_df, dates)
        else:
            self._spells.rewrite_dates(self._stitched(self._daily_spells.read()), dates)

    def _stitched(self, daily_df: DataFrame) -> DataFrame:
        sessions_df = sensors.uptime_intervals(daily_df)
        return sessions_df.withColumn("date_key", times.utc_date(col("last_seen")))

    def _restitch(self, batch_df: DataFrame, dates: Dates) -> None:
        """Recompute and replace the sessions that the batch's readings could extend or merge."""
        outage_gap = make_dt_interval(hours=lit(sensors.OUTAGE_HOURS))
        event_time = col("measured_at_utc")
        padded_df = batch_df.withColumns(
            {
                "first_seen": event_time - outage_gap,
                "last_seen": event_time + outage_gap,
            }
        )
        batch_ranges_df = materialize(_get_sensor_time_ranges(padded_df))
        lookback_date = date_sub(lit(min(dates).isoformat()), 1)
        stale_df = materialize(
            _filter_overlapping_sessions(
                self._spells.read(), batch_ranges_df, lookback_date
            )
        )

        affected_ranges_df = _get_sensor_time_ranges(
            stale_df.unionByName(batch_ranges_df, allowMissingColumns=True)
        )
        start_date = affected_ranges_df.agg(
            times.utc_date(F.min("first_seen")).cast("string")
        ).first()[0]
        daily_df = _filter_overlapping_sessions(
            self._daily_spells.read(), affected_ranges_df, lit(start_date).cast("date")
        )
        updated_df = materialize(self._stitched(daily_df))

        changed_dates = collect_dates(
            updated_df.exceptAll(stale_df).unionByName(stale_df.exceptAll(updated_df))
        )
        unaffected_df = self._spells.read(changed_dates).exceptAll(stale_df)
        on_changed_date = (
            col("date_key").cast("string").isin([str(day) for day in changed_dates])
        )
        self._spells.rewrite_dates(
            unaffected_df.unionByName(updated_df.filter(on_changed_date)), changed_dates
        )

    def result(self) -> DataFrame:
        return self._spells.read().drop("date_key")


def _get_sensor_time_ranges(intervals_df: DataFrame) -> DataFrame:
    """Return the time range spanning all of each sensor's intervals."""
    agg_exprs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    return intervals_df.groupBy("location_id").agg(*agg_exprs)


def _filter_overlapping_sessions(
    sessions_df: DataFrame, ranges_df: DataFrame, start_date: Column
) -> DataFrame:
    """Keep sessions overlapping their sensor's range, pruning partitions before `start_date`."""
    bounds_df = ranges_df.toDF("location_id", "since", "until")
    recent_df = sessions_df.filter(col("date_key") >= start_date).join(
        bounds_df, "location_id"
    )
    return recent_df.filter("first_seen <= until AND last_seen >= since").select(
        sessions_df.columns
    )


class AqiScoring(Monitor):
    """AQI predictions from a saved model for every valid traffic sample."""

    SCHEMA = struct(
        station_id=STRING,
        run_ts=STRING,
        hour=INT,
        currentSpeed=DOUBLE,
        congestion_index=DOUBLE,
        predicted_aqi=DOUBLE,
    )

    def start(self, traffic_records: DataFrame, model_path: str) -> StreamingQuery:
        model = LinearModel.load(self.spark, model_path)
        samples_df = cleansing.valid_traffic(traffic_records, self.rules)
        scored_df = score(samples_df, model, "currentSpeed", "congestion_index").select(
            self.SCHEMA.names
        )
        # Spark's file sink logs the files of each committed batch, so readers see no duplicates.
        writer = triggers.build_stream_writer(
            scored_df, self._path("checkpoint"), self.every
        ).format("parquet")
        return writer.start(self._path("predictions"))

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self._path("predictions"))


# Monitor name -> (class, input tables passed to `start` as streams).
MONITORS = {
    "readings": (DistinctReadings, ("air_records",)),
    "windows": (TrafficWindows, ("traffic_records",)),
    "alerts": (PollutionAlerts, ("air_records", "traffic_records")),
    "uptime": (SensorUptime, ("air_records",)),
    "scoring": (AqiScoring, ("traffic_records",)),
}
