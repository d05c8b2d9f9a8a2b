"""Landing zone checks for unreadable files, duplicate files and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sha2,
    when,
)

from roadair.operators import decoding, envelopes
from roadair.operators.envelopes import (
    KINDS,
    RECORD_KINDS,
    EnvelopeKind,
    parse_envelopes,
    raw_elements,
)
from roadair.operators.frames import with_group_aggregates
from roadair.session import materialize


def with_file_state(files: DataFrame) -> DataFrame:
    """Add each file's `state` ('stray', 'unreadable', 'empty' or 'ok') and `records` count."""
    record_count = coalesce(array_size(raw_elements(*KINDS)), lit(0)).cast("long")
    state = (
        when(col("kind").isNull(), "stray")
        .when(col("envelope").isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    parsed = envelopes.with_envelope(files, *KINDS)
    return parsed.withColumns({"state": state, "records": record_count}).drop(
        "envelope"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's state and size, with `copy_of` set to the original's path for duplicates.

    Duplicates are detected by SHA-256, so digests are shuffled instead of file contents.
    """
    content = col("content")
    file_stats = with_file_state(files).select(
        "path",
        "kind",
        "state",
        "records",
        octet_length(content).cast("long").alias("size_bytes"),
        sha2(content, 256).alias("digest"),
    )
    with_original = with_group_aggregates(
        materialize(file_stats),
        ["kind", "digest"],
        {"original": F.min("path")},
        spread_by=["path"],
    )
    is_duplicate = (col("state") == "ok") & (col("original") != col("path"))
    flagged = with_original.withColumn("copy_of", when(is_duplicate, col("original")))
    return flagged.drop("digest", "original")


def _members(files: DataFrame, *kinds: EnvelopeKind) -> DataFrame:
    """Explode records into one row per field: `kind`, `path`, `member` and its variant `value`."""
    records = parse_envelopes(files, *kinds).select(
        "kind", "path", explode(raw_elements(*kinds)).alias("record")
    )
    fields = explode(decoding.variant_to_map(col("record")))
    return records.select("kind", "path", fields.alias("member", "value"))


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count each field's occurrences by JSON type, and flag whether the schema declares it."""
    counts_per_file = (
        _members(files, *RECORD_KINDS)
        .groupBy(
            "kind",
            "path",
            "member",
            decoding.json_type(col("value")).alias("json_type"),
        )
        .count()
    )
    field_counts = counts_per_file.groupBy("kind", "member", "json_type").agg(
        F.sum("count").alias("records"), count("*").alias("files")
    )
    kind_cases = [(col("kind") == kind.name, kind) for kind in RECORD_KINDS]
    feed = coalesce(*(when(is_kind, kind.feed) for is_kind, kind in kind_cases))
    is_declared = coalesce(
        *(
            when(is_kind, col("member").isin(kind.record.names))
            for is_kind, kind in kind_cases
        )
    )
    return field_counts.select(
        feed.alias("feed"),
        "member",
        "json_type",
        "records",
        "files",
        is_declared.alias("declared"),
    )
