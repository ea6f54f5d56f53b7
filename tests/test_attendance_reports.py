"""Attendance reports against plain SQL, and the approximate ones against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollbook.plans import attendance_reports as ar
from tests.compare import assert_same

EXACT = [
    ("most_absent", ar.most_absent_students, ar.MOST_ABSENT_SQL),
    ("chronic", ar.chronic_absence_by_student, ar.CHRONIC_ABSENCE_SQL),
    ("monthly", ar.school_monthly_attendance, ar.SCHOOL_MONTHLY_SQL),
    ("streaks", ar.absence_streaks, ar.ABSENCE_STREAKS_SQL),
    ("weekday", ar.tardy_by_weekday, ar.TARDY_BY_WEEKDAY_SQL),
    ("mismatch", ar.attendance_enrollment_mismatch, ar.ATTENDANCE_ENROLLMENT_MISMATCH_SQL),
]


@pytest.mark.parametrize("name,query,sql", EXACT, ids=[e[0] for e in EXACT])
def test_report_matches_sql(spark, sf_dir, duck, name, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,query,sql", EXACT, ids=[e[0] for e in EXACT])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, query, sql):
    assert_same(query(spark, odd_dir), duck_odd, sql)


def test_distinct_students_estimate_is_close(spark, sf_dir, duck):
    got = {
        (r["school_id"], r["date"].isoformat()): r["students_estimate"]
        for r in ar.distinct_students_per_day_approx(spark, sf_dir).collect()
    }
    exact = duck.execute(
        "SELECT trkuniq, CAST(ddate AS VARCHAR), count(DISTINCT suniq) FROM attendance_periods "
        "WHERE suniq IS NOT NULL AND ddate IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for track, day, n in exact:
        est = got[(track, day)]
        assert abs(est - n) <= (1 if n < 20 else 0.05 * n), (track, day, n, est)


def test_sampled_rate_is_close_at_scale(spark, odd_dir):
    from tests.conftest import data_root

    sf = data_root() + "/sf0.1"
    est = ar.attendance_rate_sampled(spark, sf)
    periods = spark.read.parquet(sf + "/attendance_periods.parquet")
    true = periods.groupBy("school_year").agg(
        (1 - F.count_if(F.col("inclass") == 0) / F.count(F.lit(1))).alias("rate")
    )
    rows = est.join(true, "school_year", "full").collect()
    assert rows and all(r["rate_estimate"] is not None for r in rows)
    for r in rows:
        assert abs(r["rate_estimate"] - r["rate"]) <= 0.01, r
