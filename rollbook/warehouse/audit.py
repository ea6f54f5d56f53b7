"""Load audit: one `etl_runs` row per load, written on failure too."""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rollbook.warehouse.tables import ETL_RUNS

log = logging.getLogger(__name__)


def utc_now() -> _dt.datetime:
    """The current time, timezone-aware, in UTC."""
    return _dt.datetime.now(_dt.timezone.utc)


@dataclass
class LoadResult:
    """One load's outcome, as written to `etl_runs`."""
    id: str
    source: str
    row_count: int
    status: str
    error_message: str | None
    started_at: _dt.datetime
    finished_at: _dt.datetime

    @property
    def ok(self) -> bool:
        """Whether the load succeeded."""
        return self.status == "success"


class LoadFailed(RuntimeError):
    """A load failed; its audit row has been written."""

    def __init__(self, result: LoadResult):
        super().__init__(f"{result.source}: {result.error_message}")
        self.result = result


def write_audit_row(store, result: LoadResult) -> None:
    """Append the audit row. A failure to audit only warns: it must not
    turn a finished load into a failed one."""
    spark: SparkSession = store.spark
    try:
        row = [(
            result.id, result.source, int(result.row_count), result.status,
            result.error_message, result.started_at, result.finished_at,
        )]
        store.append(ETL_RUNS, spark.createDataFrame(row, ETL_RUNS.schema))
    except Exception as exc:  # the load's own outcome stands
        log.warning("could not write audit row for %s: %s", result.source, exc)


def run_audited(store, source: str, load: Callable[[], int], raise_on_failure: bool = True) -> LoadResult:
    """Run `load` (which returns the rows it wrote) and audit the outcome.

    A failing load gets status `failure`, row count 0 and the error text.
    With `raise_on_failure` the error is re-raised as `LoadFailed` after the
    audit row is written.
    """
    started = utc_now()
    try:
        rows = int(load())
        status, error = "success", None
    except Exception as exc:
        rows, status, error = 0, "failure", f"{type(exc).__name__}: {exc}"
    result = LoadResult(uuid.uuid4().hex, source, rows, status, error, started, utc_now())
    write_audit_row(store, result)
    if not result.ok and raise_on_failure:
        raise LoadFailed(result)
    return result


def record_failure(store, source: str, error: Exception) -> LoadResult:
    """Audit a load that could not start."""

    def fail() -> int:
        raise error

    return run_audited(store, source, fail, raise_on_failure=False)
