"""Streaming jobs: split input, stop and restart, replayed batches.

Each job's final table must equal the same computation over the whole feed.
The split input is the real feed rows written out as several files.
"""

from __future__ import annotations

import os
import tempfile
from rollbook.plans.common import fresh_store
from rollbook.sources import read_feed
from rollbook.streaming import act as sact
from rollbook.streaming import attendance as satt
from rollbook.streaming import enrollment as senr
from rollbook.streaming import watermark as swm
from rollbook.streaming.common import stream_feed
from tests.compare import assert_same


def _split(spark, data_dir, name, parts):
    """Write the feed as `parts` files in two folders: first half, then all."""
    root = tempfile.mkdtemp(prefix=f"stream-{name}-")
    df = read_feed(spark, data_dir, name)
    df.repartition(parts).write.parquet(os.path.join(root, "all"))
    files = sorted(f for f in os.listdir(os.path.join(root, "all")) if f.endswith(".parquet"))
    return root, files


def _run_in_two_legs(spark, root, files, start, store):
    """Stream the first files, stop, add the rest and restart from the checkpoint."""
    src = os.path.join(root, "landing")
    os.makedirs(src)
    ckpt = store.root + "/_checkpoints/test"
    half = len(files) // 2
    for f in files[:half]:
        os.link(os.path.join(root, "all", f), os.path.join(src, f))
    start(stream_feed(store.spark, src, max_files_per_trigger=1), ckpt).awaitTermination()
    for f in files[half:]:
        os.link(os.path.join(root, "all", f), os.path.join(src, f))
    start(stream_feed(store.spark, src, max_files_per_trigger=1), ckpt).awaitTermination()


def test_attendance_stream_restart_counts_each_row_once(spark, sf_dir, duck):
    root, files = _split(spark, sf_dir, "attendance_periods", 4)
    store = fresh_store(spark, "test_att_stream")
    _run_in_two_legs(spark, root, files, lambda s, c: satt.start_attendance_stream(store, s, c), store)
    # a batch replayed after a crash is recognised and skipped
    replay = read_feed(spark, sf_dir, "attendance_periods").limit(100)
    satt.apply_attendance_batch(store, replay, 0)
    out = store.read(satt.STREAM_FACT).select(*satt.OUTPUT_COLUMNS)
    assert_same(out, duck, satt.ATTENDANCE_STREAM_SQL)


def test_later_landings_of_a_feed_are_streamed_once(spark, sf_dir, duck, tmp_path):
    periods = read_feed(spark, sf_dir, "attendance_periods")
    store = fresh_store(spark, "test_landings")
    periods.write.parquet(f"{tmp_path}/attendance_periods_archive.parquet")  # another feed, left alone
    for label, part in (("", 0), (".second", 1)):
        periods.where(f"suniq % 2 = {part}").write.parquet(f"{tmp_path}/attendance_periods{label}.parquet")
        stream = stream_feed(spark, str(tmp_path), "attendance_periods")
        satt.start_attendance_stream(store, stream, store.root + "/_checkpoints/test").awaitTermination()
    assert_same(store.read(satt.STREAM_FACT).select(*satt.OUTPUT_COLUMNS), duck, satt.ATTENDANCE_STREAM_SQL)


def test_enrolment_stream_matches_batch(spark, sf_dir, duck):
    root, files = _split(spark, sf_dir, "enrollment_stints", 3)
    store = fresh_store(spark, "test_enr_stream")
    _run_in_two_legs(spark, root, files, lambda s, c: senr.start_enrolment_stream(store, s, c), store)
    out = store.read(senr.CURRENT_ENROLMENT).select(*senr.OUTPUT_COLUMNS)
    assert_same(out, duck, senr.CURRENT_ENROLMENT_SQL)


def test_act_stream_matches_batch(spark, sf_dir, duck):
    root, files = _split(spark, sf_dir, "act_sittings", 3)
    store = fresh_store(spark, "test_act_stream")
    cw = read_feed(spark, sf_dir, "act_crosswalk")
    _run_in_two_legs(spark, root, files, lambda s, c: sact.start_sitting_stream(store, s, cw, c), store)
    out = store.read(sact.SITTINGS).select(*sact.OUTPUT_COLUMNS)
    assert_same(out, duck, sact.ACT_STREAM_SQL)


def test_watermark_drops_only_late_rows(spark, tmp_path):
    from pyspark.sql import functions as F

    # made-up attendance rows for the test: one track, days far apart
    schema = "suniq bigint, ddate date, school_year int, termnum int, trkuniq bigint, inclass tinyint, " \
             "excused_absence_flag tinyint, unexcused_absence_flag tinyint, istardy tinyint"
    first = spark.createDataFrame(
        [(1, "2026-01-05", 2026, 2, 10, 1, 0, 0, 0), (2, "2026-01-20", 2026, 2, 10, 0, 1, 0, 0)],
        "suniq bigint, ddate string, school_year int, termnum int, trkuniq bigint, inclass int, "
        "excused_absence_flag int, unexcused_absence_flag int, istardy int",
    )
    late = first.withColumn("ddate", F.lit("2026-01-06")).limit(1)
    on_time = first.withColumn("ddate", F.lit("2026-01-19")).limit(1)
    land = tmp_path / "land"
    cast = [F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")]
    first.select(*cast).write.parquet(str(land / "a"))
    store = fresh_store(spark, "test_watermark")
    ckpt = store.root + "/_checkpoints/w"
    src = str(land)

    def run():
        swm.start_window_counts(
            store, spark.readStream.schema(first.select(*cast).schema)
            .option("recursiveFileLookup", "true").parquet(src), ckpt, "7 days"
        ).awaitTermination()

    run()
    late.select(*cast).unionByName(on_time.select(*cast)).write.parquet(str(land / "b"))
    run()
    got = {(r["date"].isoformat(), r["periods"]) for r in store.read(swm.WINDOW_COUNTS).collect()}
    assert got == {("2026-01-05", 1), ("2026-01-20", 1), ("2026-01-19", 1)}
