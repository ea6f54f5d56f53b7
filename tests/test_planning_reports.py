"""Planning reports against plain SQL, and against cases the tables may lack."""

from __future__ import annotations

import datetime

import pytest

from rollbook.plans import assessment_history, projection
from rollbook.plans import planning_reports as pr
from tests.compare import assert_same

REPORTS = [
    ("class_sheet", pr.homeroom_class_sheet, pr.HOMEROOM_CLASS_SHEET_SQL),
    ("agreement", pr.screening_state_test_agreement, pr.AGREEMENT_SQL),
    ("persistence", pr.ninth_grade_cohort_persistence, pr.COHORT_PERSISTENCE_SQL),
    ("headcount", pr.daily_headcount_by_school, pr.HEADCOUNT_SQL),
    ("projection", projection.enrollment_projection, projection.ENROLLMENT_PROJECTION_SQL),
    ("results", assessment_history.student_assessment_history, assessment_history.ASSESSMENT_HISTORY_SQL),
]


@pytest.mark.parametrize("which", ["sf", "odd"])
@pytest.mark.parametrize("name,query,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf_dir, odd_dir, duck, duck_odd, which, name, query, sql):
    data, con = (sf_dir, duck) if which == "sf" else (odd_dir, duck_odd)
    assert_same(query(spark, data), con, sql)


def test_agreement_of_equal_scores_is_null(spark):
    screened = [(n, "2024-2025", "BOY", 300.0 + n * (n < 3), "At Benchmark") for n in range(6)]
    tested = [(n, "24-25", 3 + (n > 2), 200.0 + n, 3) for n in range(6)]
    found = pr.agreement(
        spark.createDataFrame(screened, "ssid int, school_year string, benchmark_period string, math_composite_score double, math_composite_status string"),
        spark.createDataFrame(tested, "ssid int, school_year string, grade int, scale_score double, performance int"), "math",
    ).orderBy("grade").collect()
    assert [(r.grade, r.pairs, r.correlation and round(r.correlation, 6)) for r in found] == [(3, 3, 1.0), (4, 3, None)]


def test_projection_follows_the_latest_moves(spark):
    """School 1 halves from grade 1 to 2, one student is new, and one leaves."""
    day = datetime.date(2024, 8, 20)
    stints = [(s, 2024, "01", 1, day, False) for s in (1, 2)] + [(s, 2025, " 1 ", g, day, False) for s, g in ((1, 2), (3, 1), (4, 1), (5, 1))]
    stints += [(3, 2025, "x", 1, day.replace(year=2023), False), (3, 2026, "x", 2, day, True)]
    found = projection.project_enrollment(
        spark.createDataFrame(stints, "student_id int, schyear int, schoolc string, graden int, edate date, is_projected boolean")
    ).orderBy("school_code", "grade").collect()
    # Three are in grade 1 now, of whom one of two moves on; three newcomers are expected again.
    assert [tuple(r) for r in found] == [(2026, None, 2, 0, 0.0, 1), (2026, 1, 1, 3, 3.0, 0), (2026, 1, 2, 1, 1.5, 0)]


def test_results_find_the_other_id(spark):
    """Two students share an ssid: the smaller local_id counts, and no row is doubled."""
    students = spark.createDataFrame([(1, 10), (2, 10), (3, None)], "local_id long, ssid long")
    by_ssid = spark.createDataFrame([(10, "24-25", 5.0), (77, "?", 6.0), (None, "2024-2025", 7.0), (10, "24-25", None)], "ssid long, school_year string, writing_score double")
    by_local = spark.createDataFrame([(2, "24-25", 1.5), (3, None, 2.5)], "local_id long, school_year string, overall double")
    found = assessment_history.all_results({"rise_writing": by_ssid, "wida": by_local}, students).orderBy("source", "score").collect()
    assert [(r.local_id, r.ssid, r.school_year, r.score) for r in found] == [
        (1, 10, 2025, 5.0), (None, 77, None, 6.0), (None, None, 2025, 7.0), (2, 10, 2025, 1.5), (3, None, None, 2.5),
    ]
