"""Read, validate and write JSON envelopes in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadair.operators import cleansing, envelopes, landing_checks
from roadair.operators.envelopes import MEASUREMENTS, SEGMENTS
from roadair.plans.archive import land_and_archive
from roadair.plans.land import replay_records
from roadair.queries.dataset import Dataset
from roadair.session import run_concurrently, new_work_dir
from roadair.sources.inputs import input_path
from roadair.sources.landing import LandingZone, read_archive


def landing_json_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metadata and record count of each readable envelope."""
    return envelopes.envelope_headers(Dataset(spark, folder).landed_files())


def envelope_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode landed manifests into one row per listed location."""
    return envelopes.explode_envelopes(
        Dataset(spark, folder).landed_files(), envelopes.LOCATIONS
    )


def air_landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all landed air readings, unvalidated, with their source file and position."""
    files_df = Dataset(spark, folder).landed_files()
    return cleansing.flatten_air(envelopes.explode_envelopes(files_df, MEASUREMENTS))


def traffic_landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return all landed traffic samples, unvalidated, with their source file and position."""
    return envelopes.explode_envelopes(Dataset(spark, folder).landed_files(), SEGMENTS)


def union_landing_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Union stored and landed air readings, keeping duplicates from overlapping runs."""
    dataset = Dataset(spark, folder)
    landed_df = envelopes.explode_envelopes(dataset.landed_files(), MEASUREMENTS).drop(
        "path", "position"
    )
    return cleansing.flatten_air(dataset["air_records"]).unionByName(
        cleansing.flatten_air(landed_df)
    )


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the landing zone for unexpected, unreadable, empty and duplicate files."""
    return landing_checks.audit_files(Dataset(spark, folder).landed_files())


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the fields and JSON types observed in landed records against the declared schema."""
    return landing_checks.detect_schema_drift(Dataset(spark, folder).landed_files())


def landing_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Land the captured runs, archive them with existing landing files and audit the archive."""
    landing_dir = new_work_dir(spark, "landing")
    archive_dir = new_work_dir(spark, "archive")
    land_and_archive(
        spark, folder, landing_dir, archive_dir, input_path(folder, "landing_files")
    )
    existing_df = Dataset(spark, folder)["landing_files"].select(
        "path", lit(False).alias("is_new")
    )
    files_df = landing_checks.with_file_state(read_archive(spark, archive_dir)).join(
        existing_df, "path", "left"
    )
    return files_df.fillna(True, ["is_new"]).select(
        "path", "is_new", "kind", "state", "records"
    )


def landing_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write both record tables as size-limited envelopes, then read them back and return counts."""
    dataset = Dataset(spark, folder)
    landing_zone = LandingZone(spark, new_work_dir(spark, "landing"))
    air_counts_df, traffic_counts_df = run_concurrently(
        spark,
        lambda: replay_records(dataset["air_records"], MEASUREMENTS, landing_zone),
        lambda: replay_records(dataset["traffic_records"], SEGMENTS, landing_zone),
    )
    return air_counts_df.unionByName(traffic_counts_df)
