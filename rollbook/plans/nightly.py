"""The nightly run: every feed load in series, failures isolated.

Each feed is loaded and audited on its own; a failing feed leaves its
tables as they were and the next feed still runs. The run's exit status is
non-zero when any feed failed.

    python -m rollbook.plans.nightly DATA_DIR WAREHOUSE_DIR [--year 2026] [--vendor-files]

With `--vendor-files`, DATA_DIR holds the vendors' own CSV files, and only the
feeds that come as files are loaded.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans import (
    acadience,
    acadience_pm,
    act,
    aspire_plus,
    attendance,
    enrollment,
    homeroom,
    rise,
    sis,
    toscrf,
    views,
    wida,
)
from rollbook.plans.common import fresh_store, read_snapshot, utc_now, write_snapshot
from rollbook.sources import read_feed
from rollbook.sources.vendor import FILE_PATTERNS, read_vendor_feed
from rollbook.warehouse.audit import LoadResult, record_failure
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import ALL_TABLES, ETL_RUNS, snapshot_spec

CURRENT_SCHOOL_YEAR = 2026

#: Reads one landed feed table by its name.
Reader = Callable[[str], DataFrame]


class Feed(NamedTuple):
    """A feed of the nightly run: what it reads, what it fills, and its load."""

    inputs: tuple[str, ...]
    tables: tuple[str, ...]
    load: Callable[..., LoadResult]
    """Takes the store, the inputs, the school year and the run's start time."""


FEEDS = {
    "sis": Feed(("student_export",), ("dim_students", "dim_schools"),
                lambda s, d, y, t: sis.load_sis(s, *d, started=t, raise_on_failure=False)),
    "homeroom": Feed(("homeroom_roster",), ("dim_homeroom",),
                     lambda s, d, y, t: homeroom.load_homeroom(s, *d, y, raise_on_failure=False)),
    "attendance": Feed(("attendance_periods",), ("fact_attendance_daily",),
                       lambda s, d, y, t: attendance.load_attendance(s, *d, y, raise_on_failure=False)),
    "enrollment": Feed(("enrollment_stints",), ("fact_enrollment",),
                       lambda s, d, y, t: enrollment.load_enrollment(s, *d, raise_on_failure=False)),
    "wida": Feed(("wida_scores",), ("fact_wida",), lambda s, d, y, t: wida.load_wida(s, *d, raise_on_failure=False)),
    "acadience": Feed(("acadience_benchmark",), ("fact_acadience_reading", "fact_acadience_math"),
                      lambda s, d, y, t: acadience.load_acadience(s, *d, started=t, raise_on_failure=False)),
    "acadience_pm": Feed(("acadience_progress",), ("fact_acadience_pm",),
                         lambda s, d, y, t: acadience_pm.load_acadience_pm(s, *d, raise_on_failure=False)),
    "act": Feed(("act_sittings", "act_crosswalk"), ("fact_act",), lambda s, d, y, t: act.load_act(s, *d, raise_on_failure=False)),
    "aspire_plus": Feed(("aspire_plus_scores",), ("fact_aspire_plus",),
                        lambda s, d, y, t: aspire_plus.load_aspire_plus(s, *d, raise_on_failure=False)),
    "rise": Feed(("rise_scores",), ("fact_rise_ela", "fact_rise_math", "fact_rise_science", "fact_rise_writing"),
                 lambda s, d, y, t: rise.load_rise(s, *d, raise_on_failure=False)),
    "toscrf": Feed(("toscrf_scores",), ("fact_toscrf",), lambda s, d, y, t: toscrf.load_toscrf(s, *d, raise_on_failure=False)),
}
FEED_ORDER = tuple(FEEDS)
#: Feeds whose inputs arrive as files; the others are read from databases.
FILE_FEEDS = tuple(name for name, feed in FEEDS.items() if set(feed.inputs) <= set(FILE_PATTERNS))


def run_feeds(
    store: TableStore,
    read: Reader,
    school_year: int = CURRENT_SCHOOL_YEAR,
    feeds: Sequence[str] = FEED_ORDER,
    started: _dt.datetime | None = None,
) -> list[LoadResult]:
    """Run the given feeds in order into `store`; one audit row per feed.

    A feed whose input can't be read is recorded as failed, like one whose
    load fails. `started` identifies the run; pass the original start time
    when resuming a stopped run so raw snapshots are not taken twice.
    """
    started = started or utc_now()
    results = []
    for name in feeds:
        try:
            inputs = [read(table) for table in FEEDS[name].inputs]
        except Exception as unreadable:
            results.append(record_failure(store, name, unreadable))
        else:
            results.append(FEEDS[name].load(store, inputs, school_year, started))
    return results


def run_nightly(
    store: TableStore,
    data_dir: str,
    school_year: int = CURRENT_SCHOOL_YEAR,
    feeds: Sequence[str] = FEED_ORDER,
    started: _dt.datetime | None = None,
) -> list[LoadResult]:
    """`run_feeds` over the landed tables of `data_dir`."""
    return run_feeds(store, lambda name: read_feed(store.spark, data_dir, name), school_year, feeds, started)


def filled_cells(store: TableStore, results: Sequence[LoadResult]) -> DataFrame:
    """What a run left in each table of its feeds: table_name, status of the
    feed's load, row_count, and filled, the cells with a value.

    A column that a vendor renamed or dropped shows as a fall in `filled`.
    """
    counts = None
    for result in results:
        for name in FEEDS[result.source].tables:
            spec = ALL_TABLES[name]
            filled = sum((F.count(c) for c in spec.column_names), F.lit(0))
            rows = store.read(spec) if result.ok else store.read(spec).limit(0)
            one = rows.agg(F.count("*").alias("row_count"), filled.cast("bigint").alias("filled"))
            one = one.select(F.lit(name).alias("table_name"), F.lit(result.status).alias("status"), "row_count", "filled")
            counts = one if counts is None else counts.union(one)
    return counts


def stored_rows(store: TableStore, results: Sequence[LoadResult]) -> DataFrame:
    """A run's outcome beside what is stored: source, status, row_count,
    stored_rows in all tables of the feed, error_message."""
    stored = [sum(store.read(ALL_TABLES[t]).count() for t in FEEDS[r.source].tables) for r in results]
    return store.spark.createDataFrame(
        [(r.source, r.status, r.row_count, n, r.error_message) for r, n in zip(results, stored)],
        "source string, status string, row_count bigint, stored_rows bigint, error_message string",
    )


def exit_code(results: Sequence[LoadResult]) -> int:
    """0 when every feed loaded, else 1."""
    return 0 if all(r.ok for r in results) else 1


def nightly_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit rows of a full nightly run into an empty warehouse."""
    store = fresh_store(spark, "nightly")
    results = run_nightly(store, data_dir)
    ids = [r.id for r in results]
    return store.read(ETL_RUNS).where(F.col("id").isin(ids))


def raw_snapshot_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw student snapshot after two runs: every export row once per
    run, stamped with that run's start time; nothing is ever rewritten."""
    store = fresh_store(spark, "raw_snapshot_append")
    raw = read_feed(spark, data_dir, "student_export")
    t1 = utc_now()
    for started in (t1, t1 + _dt.timedelta(seconds=1)):
        write_snapshot(store, sis.RAW_SNAPSHOT, raw, started, keep_all=True)
    return read_snapshot(store, sis.RAW_SNAPSHOT, raw, keep_all=True)


def compare_bags(a: DataFrame, b: DataFrame) -> tuple[int, int, bool]:
    """Rows of `a`, rows of `b`, and whether both hold the same rows equally often, in one pass."""
    columns = [F.col(f"`{c}`") for c in a.columns]
    both = a.select(*columns, F.lit(1).alias("_a"), F.lit(0).alias("_b")).union(b.select(*columns, F.lit(0), F.lit(1)))
    each = both.groupBy(*columns).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    found = each.agg(F.sum("_a"), F.sum("_b"), F.count_if(F.col("_a") != F.col("_b"))).first()
    return found[0] or 0, found[1] or 0, found[2] == 0


RESTART_FEEDS = ("sis", "attendance", "acadience", "rise")


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a nightly run partway, with one write left half-finished, rerun
    it, and compare the warehouse with one clean run, table by table.

    Output: one row per warehouse table the feeds write, with row counts of
    both warehouses and whether their rows are identical as bags.
    """
    started = utc_now()
    clean = fresh_store(spark, "restart_clean")
    run_nightly(clean, data_dir, feeds=RESTART_FEEDS, started=started)

    stopped = fresh_store(spark, "restart_stopped")
    run_nightly(stopped, data_dir, feeds=RESTART_FEEDS[:2], started=started)
    partial = attendance.attendance_batch(read_feed(spark, data_dir, "attendance_periods"), CURRENT_SCHOOL_YEAR)
    half_written = f"{stopped.table_dir(ALL_TABLES['fact_attendance_daily'])}/commit=99999999T999999999999-stopped"
    partial.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(half_written)
    run_nightly(stopped, data_dir, feeds=RESTART_FEEDS, started=started)

    raw_export = read_feed(spark, data_dir, "student_export")
    raw_bench = read_feed(spark, data_dir, "acadience_benchmark")
    snapshots = {
        sis.RAW_SNAPSHOT: snapshot_spec(sis.RAW_SNAPSHOT, raw_export.schema, keep_all=True),
        acadience.RAW_SNAPSHOT: snapshot_spec(acadience.RAW_SNAPSHOT, raw_bench.schema, keep_all=False),
    }
    tables = [
        "dim_students", "dim_schools", "fact_attendance_daily", "fact_acadience_reading",
        "fact_acadience_math", "fact_rise_ela", "fact_rise_math", "fact_rise_science", "fact_rise_writing",
    ]
    specs = {**{name: ALL_TABLES[name] for name in tables}, **snapshots}
    rows = []
    for name, spec in specs.items():
        rows.append((name, *compare_bags(clean.read(spec), stopped.read(spec))))
    return spark.createDataFrame(rows, "table_name string, clean_rows bigint, rerun_rows bigint, identical boolean")


def main(argv: Sequence[str] | None = None) -> int:
    """Command-line nightly run; returns the exit status."""
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("data_dir")
    p.add_argument("warehouse_dir")
    p.add_argument("--year", type=int, default=CURRENT_SCHOOL_YEAR)
    p.add_argument("--vendor-files", action="store_true")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("rollbook-nightly").getOrCreate()
    store = TableStore(spark, args.warehouse_dir)
    if args.vendor_files:
        results = run_feeds(store, lambda name: read_vendor_feed(spark, args.data_dir, name), args.year, FILE_FEEDS)
    else:
        results = run_nightly(store, args.data_dir, args.year)
    views.publish_views(store)
    for r in results:
        print(f"{r.source}: {r.status} rows={r.row_count} {r.error_message or ''}")
    return exit_code(results)


if __name__ == "__main__":
    sys.exit(main())
