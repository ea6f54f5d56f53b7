"""The nightly run, snapshot append and restart drill."""

from __future__ import annotations

from rollbook.plans import nightly


def test_nightly_audits_every_feed(spark, sf_dir):
    rows = nightly.nightly_run_audit(spark, sf_dir).collect()
    assert sorted(r["source"] for r in rows) == sorted(nightly.FEED_ORDER)
    for r in rows:
        assert r["started_at"] <= r["finished_at"]
        if r["status"] == "success":
            assert r["error_message"] is None
        else:
            assert r["status"] == "failure" and r["row_count"] == 0 and r["error_message"]
    assert len({r["id"] for r in rows}) == len(rows)


def test_snapshot_append_keeps_every_row_per_run(spark, tiny_dir):
    snap = nightly.raw_snapshot_append(spark, tiny_dir)
    raw = spark.read.parquet(tiny_dir + "/student_export.parquet")
    assert snap.count() == 2 * raw.count()
    stamps = [r[0] for r in snap.select("snapshot_at").distinct().collect()]
    assert len(stamps) == 2
    for t in stamps:
        one = snap.where(snap.snapshot_at == t).drop("snapshot_at")
        assert one.exceptAll(raw).isEmpty() and raw.exceptAll(one).isEmpty()


def test_restart_ends_as_one_clean_run(spark, tiny_dir):
    rows = nightly.restart_after_stop(spark, tiny_dir).collect()
    assert rows and all(r["identical"] for r in rows), rows


def test_failing_feeds_are_isolated_and_the_run_exits_non_zero(spark, odd_dir):
    from rollbook.plans.common import fresh_store
    from rollbook.warehouse.tables import DIM_SCHOOLS, DIM_STUDENTS, FACT_ACADIENCE_PM, FACT_ATTENDANCE_DAILY

    store = fresh_store(spark, "nightly_isolation")
    results = nightly.run_nightly(store, odd_dir)
    failed = sorted(r.source for r in results if not r.ok)
    assert failed == ["acadience_pm", "sis"]
    assert nightly.exit_code(results) == 1
    for spec in (DIM_SCHOOLS, DIM_STUDENTS, FACT_ACADIENCE_PM):
        assert store.read(spec).count() == 0
    assert store.read(FACT_ATTENDANCE_DAILY).count() > 0


def test_warehouses_are_compared_as_bags(spark):
    # made-up rows for the test
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "k int, v string")
    assert nightly.compare_bags(rows, rows) == (3, 3, True)
    assert nightly.compare_bags(rows, rows.distinct().union(rows.where("k is null"))) == (3, 3, False)
    assert nightly.compare_bags(rows, rows.limit(0)) == (3, 0, False)
