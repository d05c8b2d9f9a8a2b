"""Parse and build envelopes: landed JSON objects that hold a run's records and metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from roadair import schemas
from roadair.operators import decoding
from roadair.operators.frames import with_column_no_pushdown

MAX_RECORDS_PER_ENVELOPE = 1_000


@dataclass(frozen=True)
class EnvelopeKind:
    """The source feed and schemas of one kind of envelope.

    Attributes:
        name: the JSON field that holds the records.
        feed: the source feed.
        header: the schema of the envelope metadata.
        record: the schema of a record.
    """

    name: str
    feed: str
    header: StructType
    record: StructType


_AIR_HEADER = schemas.struct(run_ts=schemas.STRING, city=schemas.STRING)
_TRAFFIC_HEADER = schemas.struct(run_ts=schemas.STRING, hour=schemas.INT)

LOCATIONS = EnvelopeKind("locations", "air", _AIR_HEADER, schemas.LOCATION)
MEASUREMENTS = EnvelopeKind("measurements", "air", _AIR_HEADER, schemas.AIR_RECORD)
SEGMENTS = EnvelopeKind("segments", "traffic", _TRAFFIC_HEADER, schemas.TRAFFIC_RECORD)
KINDS = (LOCATIONS, MEASUREMENTS, SEGMENTS)
RECORD_KINDS = (MEASUREMENTS, SEGMENTS)


def with_envelope(files_df: DataFrame, *kinds: EnvelopeKind) -> DataFrame:
    """Add an `envelope` struct with the header fields and records of the given kinds.

    It is null if the file cannot be parsed or its `kind` is null.
    """
    header_fields = dict.fromkeys(name for kind in kinds for name in kind.header.names)
    content = when(col("kind").isNotNull(), col("content"))
    arrays = [kind.name for kind in kinds]
    return decoding.with_json_object(
        files_df, "envelope", content, list(header_fields), arrays
    )


def parse_envelopes(files_df: DataFrame, *kinds: EnvelopeKind) -> DataFrame:
    """Filter files to the given kinds and add `envelope` and `run_ts`, both null if malformed."""
    filtered_df = files_df.filter(col("kind").isin([kind.name for kind in kinds]))
    run_ts = col("envelope.run_ts").cast("string")
    return with_envelope(filtered_df, *kinds).withColumn("run_ts", run_ts)


def raw_elements(*kinds: EnvelopeKind) -> Column:
    """Return the untyped record array from the `envelope` field that matches the file's kind."""
    envelope = col("envelope")
    return coalesce(
        *(when(col("kind") == kind.name, envelope[kind.name]) for kind in kinds)
    )


def envelope_headers(files_df: DataFrame) -> DataFrame:
    """Return one row per valid envelope with its metadata and record count (`records`)."""
    header_schema = schemas.struct(
        **schemas.get_field_types(_AIR_HEADER)
        | schemas.get_field_types(_TRAFFIC_HEADER)
    )
    valid_df = parse_envelopes(files_df, *KINDS).filter(col("envelope").isNotNull())
    return valid_df.select(
        "path",
        "kind",
        *decoding.cast_fields(col("envelope"), header_schema),
        coalesce(array_size(raw_elements(*KINDS)), lit(0))
        .cast("long")
        .alias("records"),
    )


def _explode_elements(files_df: DataFrame, kind: EnvelopeKind) -> DataFrame:
    exploded_df = parse_envelopes(files_df, kind).select(
        "path",
        "run_ts",
        posexplode(col("envelope")[kind.name]).alias("position", "element"),
    )
    element = col("element")
    return with_column_no_pushdown(
        exploded_df, "record", decoding.to_raw_record(element, kind.record)
    ).select(
        "path",
        "position",
        "run_ts",
        *decoding.cast_fields(col("record"), kind.record),
        decoding.extract_extra_fields(element, kind.record.names).alias(schemas.EXTRAS),
    )


def explode_envelopes(files_df: DataFrame, kind: EnvelopeKind) -> DataFrame:
    """Explode valid envelopes into rows of declared fields with `path`, `position` and `run_ts`."""
    return _explode_elements(files_df, kind).drop(schemas.EXTRAS)


def extract_landed_records(files_df: DataFrame, kind: EnvelopeKind) -> DataFrame:
    """Extract a feed's raw records for cleaning, with `extras` and their envelope's `run_ts`."""
    return _explode_elements(files_df, kind).drop("path", "position")


def pack_envelopes(
    records: DataFrame, kind: EnvelopeKind, max_records: int = MAX_RECORDS_PER_ENVELOPE
) -> DataFrame:
    """Group records by their header values into envelopes of at most `max_records`.

    Records are numbered within their input partition, which bounds the window size even if the
    data is skewed towards one run or one duplicated row. Range partitioning by run allows the
    envelopes to be written by day without another shuffle.
    """
    partition_keys = [*kind.header.names, "partition"]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("partition")
    )
    return (
        records.select(
            *kind.header.names,
            spark_partition_id().alias("partition"),
            struct(*kind.record.names).alias("record"),
        )
        .repartitionByRange(*partition_keys)
        .withColumn("envelope", floor((row_number - 1) / max_records))
        .groupBy(*partition_keys, "envelope")
        .agg(collect_list("record").alias(kind.name))
        .select(*kind.header.names, kind.name)
    )
