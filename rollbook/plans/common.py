"""Shared pieces of the feed loads."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import ensure_checkpoint_dir, fresh_folder
from rollbook.warehouse.audit import LoadResult, run_audited, utc_now
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import TableSpec, snapshot_spec


def run_tag(started: _dt.datetime) -> str:
    """Commit tag naming one nightly run by its start time."""
    return "run" + started.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def write_snapshot(
    store: TableStore, name: str, raw: DataFrame, started: _dt.datetime, keep_all: bool
) -> None:
    """Store the raw extract unchanged plus `snapshot_at`: appended on every
    run when `keep_all`, else replacing the previous snapshot.

    A run resumed after a stop keeps its start time, so its snapshot is
    written once, not once per attempt.
    """
    spec = snapshot_spec(name, raw.schema, keep_all)
    tag = run_tag(started)
    if store.has_tag(spec, tag):
        return
    stamped = raw.withColumn("snapshot_at", F.lit(started).cast("timestamp"))
    if keep_all:
        store.append(spec, stamped, tag=tag)
    else:
        store.overwrite(spec, stamped, tag=tag)


def read_snapshot(store: TableStore, name: str, raw: DataFrame, keep_all: bool) -> DataFrame:
    """The raw snapshot table of `raw`'s columns as it stands."""
    return store.read(snapshot_spec(name, raw.schema, keep_all))


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage with a reliable checkpoint in the
    session's shared checkpoint folder, so validating a batch and then
    merging it does not run the whole pipeline twice, and a lost executor
    re-reads the checkpoint instead of recomputing."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    """An empty warehouse in a new folder under the session's checkpoint root."""
    return TableStore(spark, fresh_folder(spark, purpose) + "/warehouse")


def upsert_counted(store: TableStore, spec: TableSpec, batch: DataFrame, rows: int | None = None) -> int:
    """Upsert a (materialized) batch and return its row count.

    The count is an action on the batch itself (or the count the key check
    already took), so it stays exact when tasks are retried after a lost
    executor; accumulator-based counters may not.
    """
    if rows is None:
        rows = batch.count()
    store.upsert(spec, batch)
    return rows


def replace_counted(store: TableStore, spec: TableSpec, batch: DataFrame) -> int:
    """Replace the batch's partitions and return the rows written, read from
    the committed files' footers."""
    return store.commit_rows(spec, store.replace_partitions(spec, batch))


def audited(
    store: TableStore, source: str, steps: Callable[[], int], raise_on_failure: bool
) -> LoadResult:
    """Run a load's steps under the audit (see `run_audited`)."""
    return run_audited(store, source, steps, raise_on_failure=raise_on_failure)


__all__ = [
    "run_tag",
    "write_snapshot",
    "read_snapshot",
    "fresh_store",
    "materialize",
    "upsert_counted",
    "replace_counted",
    "audited",
    "utc_now",
]
