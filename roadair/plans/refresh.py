"""End-to-end refresh, from captured responses to a table that analysts can query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from roadair.monitoring import step
from roadair.operators.cleansing import DEFAULT_RULES, CleaningRules
from roadair.operators.requests import GRID_STEPS
from roadair.plans.land import land_captured_runs
from roadair.plans.rebuild import rebuild_tables
from roadair.sources import catalog
from roadair.sources.landing import LandingZone, LandingLayout
from roadair.sources.store import gold_table


@dataclass(frozen=True)
class Settings:
    """Data locations and processing options. Locations can be any path accessible to Spark.

    Attributes:
        inputs: the directory of the `areas`, `sites`, `air_pages` and `flow_responses` tables.
        landing: the landing zone directory.
        silver: the directory for both silver tables.
        gold: the directory for the gold table.
        archive: a Parquet table of older landed files, read along with the landing zone.
        database, table: the catalog name of the gold table.
        database_folder: the location of a new database. Defaults to Spark's warehouse directory.
        grid_steps: the number of sampling grid steps along each side of an area's bounding box.
        strict: fail if any run cannot be ingested, instead of logging and skipping it.
        infer_fields: also write wide silver tables with provider-added fields as columns.
        rules: the cleaning rules.
        layout: the subdirectory layout of the landing zone.
    """

    inputs: str
    landing: str
    silver: str
    gold: str
    archive: str | None = None
    database: str = catalog.DATABASE
    table: str = catalog.GOLD_TABLE
    database_folder: str | None = None
    grid_steps: int = GRID_STEPS
    strict: bool = False
    infer_fields: bool = False
    rules: CleaningRules = DEFAULT_RULES
    layout: LandingLayout = LandingLayout()


def refresh(spark: SparkSession, settings: Settings) -> str:
    """Ingest both feeds, rebuild silver and gold, and register gold. Returns the table name.

    The first step that fails raises `StepFailed`. Every step is idempotent, so a failed refresh
    can be resumed by rerunning it without losing or duplicating rows.
    """
    landing = LandingZone(spark, settings.landing, settings.layout)
    land_captured_runs(settings.inputs, landing, settings.grid_steps, settings.strict)
    with step("rebuild silver and gold"):
        rebuild_tables(
            spark,
            settings.landing,
            settings.silver,
            settings.gold,
            settings.archive,
            settings.rules,
            settings.layout,
            settings.infer_fields,
        )
    with step("register gold"):
        gold = gold_table(spark, settings.gold)
        return catalog.register_table(
            gold, settings.database, settings.table, settings.database_folder
        )
