"""Changes and history of the student dimension from stored exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollbook.plans.common import fresh_store, write_snapshot
from rollbook.plans.sis import RAW_SNAPSHOT, student_batch
from rollbook.plans.student_history import HISTORY, changed_fields, store_history
from rollbook.sources import read_feed


def test_changed_fields(spark):
    schema = "id bigint, a string, b int, c date, d boolean"
    day = dt.date(2026, 1, 5)
    old = [(1, "x", 1, day, True), (2, " x", None, None, None), (3, "x", 1, day, True)]
    new = [(1, "x", 1, day, True), (2, "x", 5, day, False), (4, None, None, None, None)]
    found = changed_fields(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), "id", ["a", "b", "c", "d"])
    assert sorted(map(tuple, found.collect())) == [
        (2, "a", " x", "x"), (2, "b", None, "5"), (2, "c", None, "2026-01-05"), (2, "d", None, "false"),
        (3, "id", "3", None), (4, "id", None, "4"),
    ]


def test_history_gives_back_every_night(spark, tiny_dir):
    store = fresh_store(spark, "history")
    export = read_feed(spark, tiny_dir, "student_export")
    # Made-up nights: some students are missing on each, and some grades change and change back.
    moved = export.withColumn("grade_level", F.when(F.col("src_line") % 3 == 0, "8").otherwise(F.col("grade_level")))
    exports = [(5, export.where("src_line % 4 != 0")), (6, export.limit(3)), (6, moved), (9, export.where("src_line % 4 != 1"))]
    for n, (day, rows) in enumerate(exports):
        write_snapshot(store, RAW_SNAPSHOT, rows, dt.datetime(2026, 1, day, 12, n, tzinfo=dt.timezone.utc), keep_all=True)
    store_history(store, export)
    history = store.read(HISTORY)
    for day, rows in (exports[0], *exports[2:]):
        night = F.lit(dt.date(2026, 1, day))
        then = history.where((F.col("valid_from") <= night) & (F.col("valid_to").isNull() | (F.col("valid_to") > night)))
        then, wanted = then.drop("valid_from", "valid_to"), student_batch(rows)
        assert then.exceptAll(wanted).isEmpty() and wanted.exceptAll(then).isEmpty()
    following = history.alias("a").join(history.alias("b"), "local_id").where("a.valid_to = b.valid_from")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in history.columns if c not in ("local_id", "valid_from", "valid_to")]
    every = same[0]
    for one in same[1:]:
        every = every & one
    assert following.count() > 0 and following.where(every).isEmpty()
