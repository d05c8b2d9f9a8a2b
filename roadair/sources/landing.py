"""Readers and writers for the landing zone.

Envelopes are stored in two formats::

    traffic/20240305T234017_4_traffic.json      one envelope per file, uploaded by collectors
    traffic/run_date=20240306/part-*.json.gz    one envelope per line, written by this library

The second format, a *bundle*, keeps millions of small runs from becoming millions of small files.
Old files may also be compacted into an *archive*, a table of their `path` and `content`. The
readers here normalize all three to rows of `path`, `content` and `kind`; `kind` is null for a
file whose path does not match the landing layout.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from roadair import schemas
from roadair.operators.decoding import UNLIMITED_STRING_OPTIONS
from roadair.operators.envelopes import KINDS, LOCATIONS, SEGMENTS, EnvelopeKind
from roadair.operators.frames import first_matching_reason
from roadair.session import apply_defaults, create_small_dataframe
from roadair.sources import filesystem

ARCHIVE_ROOT = "landing/"

# Gzip files are not splittable, so a large date partition is written as several files.
ENVELOPES_PER_BUNDLE = 1_000

# JSON serialization is slow, so allow this many write tasks per day even at low data volumes.
WRITERS_PER_DAY = 32

_BUNDLE_NAME = r"run_date=[^/]+/part-[^/]*\.json(\.gz)?\z"
_FILE_NAME = r"[^/]*\.json\z"


@dataclass(frozen=True)
class LandingLayout:
    """The landing zone subdirectory for each envelope kind."""

    locations: str = "air/locations"
    measurements: str = "air/measurements"
    segments: str = "traffic"

    def folder(self, kind: EnvelopeKind) -> str:
        """Return the subdirectory for `kind`."""
        return getattr(self, kind.name).strip("/")

    def file_path(self, kind: EnvelopeKind) -> Column:
        """Build an envelope's relative landing path from `run_ts` and, if not null, `area_id`."""
        suffix = kind.feed if kind is SEGMENTS else kind.name
        file_name = concat_ws(
            "_", url_encode("run_ts"), "area_id", lit(f"{suffix}.json")
        )
        return concat(lit(f"{self.folder(kind)}/"), file_name)

    def kind_of(self, path: Column, name_pattern: str, root: str = "") -> Column:
        """Infer the envelope kind from a path's subdirectory if its name matches `name_pattern`."""
        dir_patterns = {
            kind.name: re.escape(root + self.folder(kind)) for kind in KINDS
        }
        return first_matching_reason(
            {
                name: path.rlike(f"^{dir_pattern}/{name_pattern}")
                for name, dir_pattern in dir_patterns.items()
            }
        )


def _extract_run_date() -> Column:
    date_prefix = regexp_extract("run_ts", r"^\d{8}", 0)
    return when(date_prefix != "", date_prefix).otherwise("unknown")


def select_archive_files(
    archive_df: DataFrame, layout: LandingLayout = LandingLayout()
) -> DataFrame:
    """Select the files of a batch or streaming archive. Paths start with `ARCHIVE_ROOT`."""
    kind = layout.kind_of(col("path"), _FILE_NAME, ARCHIVE_ROOT)
    return archive_df.select("path", "content", kind.alias("kind"))


def read_archive(
    spark: SparkSession, path: str, layout: LandingLayout = LandingLayout()
) -> DataFrame:
    """Read the files in the archive at `path`."""
    apply_defaults(spark)
    return repartition_for_parsing(
        select_archive_files(spark.read.parquet(path), layout)
    )


def repartition_for_parsing(files_df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since parsing costs far more than reading.

    An input with more partitions than the cluster has cores is not shuffled.
    """
    num_cores = files_df.sparkSession.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() > num_cores:
        return files_df
    return files_df.repartition(num_cores, "path", octet_length("content"))


@dataclass(frozen=True)
class LandingZone:
    """An append-only landing directory."""

    spark: SparkSession
    path: str
    layout: LandingLayout = LandingLayout()

    def read(self) -> DataFrame:
        """Read all files in the landing zone.

        As usual, Spark skips empty files and names starting with `_` or `.`.
        """
        return self._files({}, streaming=False)

    def read_since(self, modified_after: datetime) -> DataFrame:
        """Read the files modified after the given time."""
        utc_time = modified_after.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S")
        return self._files(
            {"modifiedAfter": utc_time, "timeZone": "UTC"}, streaming=False
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the landing zone as a file stream."""
        return self._files(filesystem.stream_options(files_per_batch), streaming=True)

    def uploads(self) -> DataFrame:
        """Return the `path`, `modified_at` and `content` of every non-bundle file."""
        return self._scan({}, streaming=False, bundles=False).drop("kind")

    def run_files(self, kind: EnvelopeKind) -> DataFrame:
        """Convert bundles to the `uploads` format, with one envelope per area and `run_ts`.

        Replayed records have no area. They are grouped by header, and a hash of the header replaces
        the area ID in the file name. Records are copied as raw JSON, without decoding.
        """
        header_columns = kind.header.names
        raw_records = col(kind.name).alias("json")
        records = flatten(
            sort_array(collect_list(struct("envelope_id", raw_records)))["json"]
        )
        if kind is LOCATIONS:
            records = array_distinct(records)
        json_prefix = to_json(struct(*header_columns), {"ignoreNullFields": "false"})
        json_prefix = concat(
            left(json_prefix, length(json_prefix) - 1), lit(f',"{kind.name}":[')
        )
        return (
            self._bundles(kind, schemas.STRING, ("*",))
            .groupBy(
                coalesce("area_id", xxhash64(*header_columns)).alias("area_id"),
                *header_columns,
            )
            .agg(
                F.max("modified_at").alias("modified_at"),
                concat(json_prefix, array_join(records, ","), lit("]}")).alias(
                    "content"
                ),
            )
            .select(self.layout.file_path(kind).alias("path"), "modified_at", "content")
        )

    def bundles(
        self, kind: EnvelopeKind, run_dates: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read bundled envelopes with the declared schema, optionally limited to `run_dates`."""
        return self._bundles(kind, kind.record, run_dates).drop("modified_at")

    def _bundles(
        self, kind: EnvelopeKind, record_type: DataType, run_dates: Sequence[str]
    ) -> DataFrame:
        schema = schemas.struct(
            envelope_id=schemas.STRING,
            area_id=schemas.LONG,
            **schemas.get_field_types(kind.header),
            **{kind.name: ArrayType(record_type)},
            run_date=schemas.STRING,
        )
        partition_dirs = self._day_folders(kind, run_dates)
        if not partition_dirs:
            return create_small_dataframe(
                self.spark, [], schema.add("modified_at", schemas.TIMESTAMP)
            )
        reader = self.spark.read.options(
            basePath=self._folder(kind), **UNLIMITED_STRING_OPTIONS
        )
        envelopes_df = reader.json(partition_dirs, schema)
        return envelopes_df.withColumn(
            "modified_at", col("_metadata.file_modification_time")
        )

    def append(self, envelopes_df: DataFrame, kind: EnvelopeKind) -> None:
        """Append envelopes as bundles: one file per run date, or several for a large partition."""
        salt = pmod(xxhash64(*kind.header.names), lit(WRITERS_PER_DAY))
        salted_df = envelopes_df.withColumns(
            {"run_date": _extract_run_date(), "_writer": salt}
        )
        self.append_gathered(
            salted_df.hint("rebalance", "run_date", "_writer").drop("_writer"), kind
        )

    def append_gathered(self, envelopes_df: DataFrame, kind: EnvelopeKind) -> None:
        """Append envelopes without a shuffle. Each input partition should span only a few dates."""
        dated_df = envelopes_df.withColumn("run_date", _extract_run_date())
        writer = filesystem.with_isolated_staging(dated_df.write).partitionBy(
            "run_date"
        )
        writer.option("maxRecordsPerFile", ENVELOPES_PER_BUNDLE).json(
            self._folder(kind),
            mode="append",
            compression="gzip",
            ignoreNullFields=False,
        )

    def append_once(self, envelopes_df: DataFrame, kind: EnvelopeKind) -> None:
        """Append envelopes idempotently, skipping any `envelope_id` that has already landed.

        The bundles themselves track progress, so a job interrupted at any point is safe to rerun.
        Only the partitions for the incoming run dates are read.
        """
        new_df = envelopes_df.select(
            "envelope_id", "area_id", *kind.header.names, kind.name
        )
        if self._day_folders(kind):
            run_dates = [
                run_date
                for (run_date,) in new_df.select(_extract_run_date())
                .distinct()
                .collect()
            ]
            existing_ids_df = self.bundles(kind, run_dates).select("envelope_id")
            new_df = new_df.join(existing_ids_df, "envelope_id", "left_anti")
        self.append(new_df, kind)

    def _folder(self, kind: EnvelopeKind) -> str:
        return filesystem.join(self.path, self.layout.folder(kind))

    def _day_folders(
        self, kind: EnvelopeKind, run_dates: Sequence[str] = ("*",)
    ) -> list[str]:
        patterns = (
            filesystem.join(self._folder(kind), f"run_date={run_date}")
            for run_date in run_dates
        )
        return [
            path
            for pattern in patterns
            for path in filesystem.glob(self.spark, pattern)
        ]

    def _files(self, options: dict, streaming: bool) -> DataFrame:
        uploads_df, bundles_df = (
            self._scan(options, streaming, bundles) for bundles in (False, True)
        )
        return uploads_df.unionByName(bundles_df).drop("modified_at")

    def _scan(self, options: dict, streaming: bool, bundles: bool) -> DataFrame:
        apply_defaults(self.spark)
        uri = col("_metadata.file_path")
        path = filesystem.relative_path(self.spark, uri, self.path)
        reader = (self.spark.readStream if streaming else self.spark.read).options(
            **options
        )
        return (
            reader.text(self.path, wholetext=not bundles, recursiveFileLookup=True)
            .filter(uri.rlike(f"/{_BUNDLE_NAME}") == bundles)
            .select(
                path.alias("path"),
                col("_metadata.file_modification_time").alias("modified_at"),
                col("value").alias("content"),
                self.layout.kind_of(
                    path, _BUNDLE_NAME if bundles else _FILE_NAME
                ).alias("kind"),
            )
        )
