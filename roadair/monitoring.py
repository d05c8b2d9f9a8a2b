"""Job monitoring: row counts, data quality findings and step timings."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

log = logging.getLogger("roadair")


class ObservedMetric:
    """An aggregate collected with `DataFrame.observe` during a write, avoiding an extra scan.

    Run an action on the `frame` attribute, then call `value()`. A stage retried after executor
    loss can be counted twice, so use these metrics only for logging, never for results.
    """

    def __init__(self, df: DataFrame, aggregate: Column):
        self._source = df
        self._aggregate = aggregate.alias("value")
        self._observation = Observation()
        self.frame = df.observe(self._observation, self._aggregate)

    def value(self) -> Any:
        try:
            return self._observation.get["value"]
        except (KeyError, Py4JJavaError):
            # Spark drops the observation when it prunes an empty plan branch, so recompute it.
            return self._source.agg(self._aggregate).first()["value"]


def observe_row_count(df: DataFrame) -> ObservedMetric:
    """Attach a row count observation to `df`."""
    return ObservedMetric(df, count("*"))


def log_findings(findings: DataFrame, label: str, max_rows: int = 10) -> int:
    """Return the number of `findings` and, if nonzero, log a warning with the first `max_rows`."""
    sample_rows = findings.orderBy(*findings.columns).take(max_rows + 1)
    total = findings.count() if len(sample_rows) > max_rows else len(sample_rows)
    if total:
        preview = "; ".join(
            ", ".join(f"{name}={value}" for name, value in row.asDict().items())
            for row in sample_rows[:max_rows]
        )
        log.warning(
            "%s: %d (%s%s)", label, total, preview, "; ..." if total > max_rows else ""
        )
    return total


class StepFailed(RuntimeError):
    """Raised when a job step fails. `step` is its name and `__cause__` is the original error."""

    def __init__(self, step: str):
        super().__init__(f"step '{step}' failed")
        self.step = step


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the duration and outcome of a block, wrapping any error in `StepFailed`."""
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error("step '%s' failed after %.1f s", name, time.monotonic() - start_time)
        raise StepFailed(name) from error
    log.info("step '%s' succeeded in %.1f s", name, time.monotonic() - start_time)
