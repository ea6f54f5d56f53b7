"""Quality reports against plain SQL, plus the reject accounting identity."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollbook.plans import quality_reports as qr
from tests.compare import assert_same

REPORTS = [
    ("unmapped", qr.unmapped_school_names, qr.UNMAPPED_SCHOOL_NAMES_SQL),
    ("rejects", qr.reject_counts_report, qr.REJECT_COUNTS_SQL),
    ("key_check", qr.key_constraint_check, qr.KEY_CONSTRAINT_CHECK_SQL),
    ("profile", qr.batch_profile, qr.BATCH_PROFILE_SQL),
]


@pytest.mark.parametrize("name,query,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf_dir, duck, name, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,query,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, query, sql):
    assert_same(query(spark, odd_dir), duck_odd, sql)


def test_removed_plus_kept_is_input(spark, odd_dir):
    report = qr.reject_counts_report(spark, odd_dir)
    totals = {r["feed"]: r["n"] for r in report.groupBy("feed").agg(F.sum("removed").alias("n")).collect()}
    assert totals["acadience"] == spark.read.parquet(odd_dir + "/acadience_benchmark.parquet").count()
    assert totals["wida"] == spark.read.parquet(odd_dir + "/wida_scores.parquet").count()
    assert report.count() == 11


def test_every_rule_finds_its_violation(spark):
    from rollbook.operators.quality import rule_violations

    rows = [(1, "a", 10, 7), (1, "a", None, 7), (2, None, 10, 7), (2, None, 10, 8), (3, "c", None, None), (4, "d", 10, 9)]
    table = spark.createDataFrame(rows, "k int, l string, v int, student int")
    students = spark.createDataFrame([(7,), (7,), (None,)], "id int")
    known = {"unknown_student": ("student", students)}
    found = {r.rule: r.violations for r in rule_violations(table, ["k", "l"], ["v"], known).collect()}
    assert found == {"null_key": 2, "duplicate_key": 2, "missing_value": 2, "unknown_student": 2}
    assert [tuple(r) for r in rule_violations(table, known=known).collect()] == [("unknown_student", 2)]
    assert {r.violations for r in rule_violations(table.limit(0), ["k"], ["v"], known).collect()} == {0}
