"""Compact the landing zone into an archive table for auditing and replay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from roadair.monitoring import observe_row_count, log, step
from roadair.operators.envelopes import KINDS
from roadair.operators.requests import GRID_STEPS
from roadair.plans.land import land_captured_runs
from roadair.schemas import ARCHIVE
from roadair.session import create_small_dataframe
from roadair.sources import filesystem
from roadair.sources.landing import ARCHIVE_ROOT, LandingZone, LandingLayout


def archive_landing(
    landing: LandingZone, archive: str, previous_archive: str | None = None
) -> int:
    """Append files not yet in the table at `archive`, and return the number added.

    Uploaded files are archived as is, including malformed and unrecognised ones. The bundled
    envelopes of an area's run become one file under its landing name. `previous_archive` is an
    older archive to import. On a path conflict, archived files take precedence, then uploaded
    files. Archived files are never rewritten, so an interrupted job is safe to rerun. Archive a run
    only after it has fully landed.
    """
    spark = landing.spark
    sources = (
        [spark.read.schema(ARCHIVE).parquet(previous_archive)]
        if previous_archive
        else []
    )
    if filesystem.exists(spark, landing.path):
        run_files = reduce(DataFrame.unionByName, map(landing.run_files, KINDS))
        prefixed_path = concat(lit(ARCHIVE_ROOT), "path")
        sources += [
            files.withColumn("path", prefixed_path)
            for files in (landing.uploads(), run_files)
        ]

    new_files = seen_files = create_small_dataframe(spark, [], ARCHIVE)
    if filesystem.exists(spark, archive):
        seen_files = spark.read.schema(ARCHIVE).parquet(archive)
    for files in sources:
        new_files = new_files.unionByName(
            files.join(seen_files.select("path"), "path", "left_anti")
        )
        seen_files = seen_files.unionByName(files)
    observed = observe_row_count(new_files)
    filesystem.with_isolated_staging(observed.frame.write).parquet(
        archive, mode="append", compression="zstd"
    )
    log.info("%s: archived %d files", archive, observed.value())
    return observed.value()


def land_and_archive(
    spark: SparkSession,
    inputs: str | None,
    landing: str,
    archive: str,
    previous_archive: str | None = None,
    layout: LandingLayout = LandingLayout(),
    grid_steps: int = GRID_STEPS,
) -> int:
    """Ingest the runs captured in `inputs`, if given, then archive the landing zone."""
    landing_zone = LandingZone(spark, landing, layout)
    if inputs:
        land_captured_runs(inputs, landing_zone, grid_steps)
    with step("archive landing"):
        return archive_landing(landing_zone, archive, previous_archive)
