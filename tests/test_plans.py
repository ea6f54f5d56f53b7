"""Physical-plan checks: no Python in the hot path, no window over a whole
table, filters pushed into scans, upserts rewrite only the batch's years."""

from __future__ import annotations

import re

import pytest

from rollbook.plans import (
    attendance_reports,
    rise,
)
from rollbook.sources import read_feed

PYTHON_NODES = re.compile(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas")
UNPARTITIONED_WINDOW = re.compile(r"Window \[[^\n]*\], \[\]")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_absent_limits_before_the_shuffle(spark, tiny_dir):
    plan = plan_text(attendance_reports.most_absent_students(spark, tiny_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_year_filter_reaches_the_scan(spark, tiny_dir):
    from rollbook.plans.attendance import attendance_batch

    plan = plan_text(attendance_batch(read_feed(spark, tiny_dir, "attendance_periods"), 2026))
    assert "EqualTo(school_year,2026)" in re.search(r"PushedFilters: \[[^]]*\]", plan).group(0)


def test_state_test_batch_has_no_python(spark, tiny_dir):
    assert not PYTHON_NODES.search(plan_text(rise.subject_batch(read_feed(spark, tiny_dir, "rise_scores"), "ela")))


def test_upsert_rewrites_only_the_batch_years(spark):
    from rollbook.plans.common import fresh_store
    from rollbook.warehouse.tables import TableSpec, schema_of

    spec = TableSpec("by_year", schema_of("k bigint, y string, v bigint"), key=("k", "y"), partition_by="y")
    store = fresh_store(spark, "plan_upsert")
    schema = "k bigint, y string, v bigint"
    store.upsert(spec, spark.createDataFrame([(1, "24-25", 1), (1, "25-26", 2)], schema))
    store.upsert(spec, spark.createDataFrame([(1, "25-26", 3)], schema))
    latest = store.commits(spec)[-1]
    assert store.fs.list_dirs(f"{store.table_dir(spec)}/{latest}") == ["y=25-26"]
    assert sorted(tuple(r) for r in store.read(spec).collect()) == [(1, "24-25", 1), (1, "25-26", 3)]


def test_headers_are_named_once_a_file(spark):
    """Not once a cell: a state-test file has many rows and few headers."""
    # made-up results for the test; the rows of a file may lack cells, in any order
    raw = spark.createDataFrame(
        [
            ("rise/25-26/ela3.csv", 2, "1", "3", "S", [("Summative: ELA Grade 3 Scale Score", "7"), ("Reading: Literature Performance", "2")]),
            ("rise/25-26/ela3.csv", 3, "2", "3", "S", [("Reading: Literature Performance", "3"), ("Summative: ELA Grade 3 Scale Score", "9")]),
            ("rise/25-26/ela4.csv", 2, "3", "4", "S", [("Summative: ELA Grade 4 Scale Score", "5")]),
            ("rise/25-26/ela5.csv", 2, "4", "5", "S", []),
        ],
        "src_file string, src_line bigint, student_id string, grade string, enrolled_school string, "
        "answers array<struct<header:string,value:string>>",
    )
    from rollbook.plans import rise

    batch = rise.subject_batch(raw, "ela")
    assert "regexp_replace(lambda" not in batch._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["ssid"], r["scale_score"], r["reading_literature_performance"]) for r in batch.collect()) == [
        (1, 7.0, 2), (2, 9.0, 3), (3, 5.0, None), (4, None, None)
    ]
