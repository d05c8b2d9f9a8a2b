"""Ingest captured responses into the landing zone as runs of JSON envelopes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, lit

from roadair.monitoring import log, log_findings, step
from roadair.operators import runs
from roadair.operators.envelopes import (
    LOCATIONS,
    MEASUREMENTS,
    SEGMENTS,
    EnvelopeKind,
    pack_envelopes,
)
from roadair.operators.requests import GRID_STEPS
from roadair.session import materialize, run_concurrently
from roadair.sources.inputs import read_input
from roadair.sources.landing import LandingZone


@dataclass(frozen=True)
class LandingReport:
    """Counts of a feed's `landed` and `skipped` runs, and of the `records` in the landed runs.

    `counts` breaks the records down by run and location, as in `runs.record_counts`.
    """

    landed: int
    skipped: int
    records: int
    counts: DataFrame


def land_air_runs(
    areas: DataFrame, sites: DataFrame, air_pages: DataFrame, landing: LandingZone
) -> LandingReport:
    """Append each air run's manifest and measurements to `landing`, unless already present.

    Logs the totals and any skipped runs with their failure reasons.
    """
    air = runs.assemble_air_runs(areas, sites, air_pages)
    report, *_ = run_concurrently(
        landing.spark,
        lambda: _build_report(air, MEASUREMENTS),
        lambda: landing.append_once(air.manifests, LOCATIONS),
        lambda: landing.append_once(air.measurements, MEASUREMENTS),
    )
    return _log_report(report, MEASUREMENTS)


def land_traffic_runs(
    areas: DataFrame,
    flow_responses: DataFrame,
    landing: LandingZone,
    grid_steps: int = GRID_STEPS,
) -> LandingReport:
    """Append each traffic run's samples to `landing`, unless already present.

    Logs the totals and any skipped runs with their failure reasons.
    """
    traffic = runs.assemble_traffic_runs(areas, flow_responses, grid_steps)
    report, _ = run_concurrently(
        landing.spark,
        lambda: _build_report(traffic, SEGMENTS),
        lambda: landing.append_once(traffic.segments, SEGMENTS),
    )
    return _log_report(report, SEGMENTS)


def land_captured_runs(
    inputs: str,
    landing: LandingZone,
    grid_steps: int = GRID_STEPS,
    strict: bool = False,
) -> tuple[LandingReport, LandingReport]:
    """Ingest the air runs, then the traffic runs, from the tables under `inputs` in two steps.

    With `strict`, a step fails if any of its runs cannot be ingested.
    """

    def read_table(name: str) -> DataFrame:
        return read_input(landing.spark, inputs, name)

    def check_report(report: LandingReport) -> LandingReport:
        if report.skipped and strict:
            raise RuntimeError(f"{report.skipped} runs could not land")
        return report

    with step("land air runs"):
        air_report = check_report(
            land_air_runs(
                read_table("areas"),
                read_table("sites"),
                read_table("air_pages"),
                landing,
            )
        )
    with step("land traffic runs"):
        responses = read_table("flow_responses")
        return air_report, check_report(
            land_traffic_runs(read_table("areas"), responses, landing, grid_steps)
        )


def _build_report(
    feed: runs.AirRuns | runs.TrafficRuns, kind: EnvelopeKind
) -> LandingReport:
    status = materialize(runs.run_status(feed))
    is_ok = col("outcome") == runs.OK
    skipped_count = log_findings(
        status.filter(~is_ok).drop("feed", "records"), f"{kind.feed} runs skipped"
    )
    landed_count, record_count = status.agg(count_if(is_ok), F.sum("records")).first()
    return LandingReport(
        landed_count, skipped_count, record_count or 0, runs.record_counts(feed)
    )


def _log_report(report: LandingReport, kind: EnvelopeKind) -> LandingReport:
    log.info(
        "%s: %d runs with %d records are landed",
        kind.feed,
        report.landed,
        report.records,
    )
    return report


def replay_records(
    records: DataFrame, kind: EnvelopeKind, landing: LandingZone
) -> DataFrame:
    """Replay stored raw records into `landing`, and summarise the feed's bundles by `run_ts`."""
    landing.append_gathered(pack_envelopes(records, kind), kind)
    record_count = array_size(col(kind.name)[kind.record.names[0]])
    return (
        landing.bundles(kind)
        .groupBy(lit(kind.feed).alias("feed"), "run_ts")
        .agg(
            F.sum(record_count).alias("records"),
            count("*").alias("envelopes"),
            F.max(record_count).alias("largest_envelope"),
        )
    )
