"""Enrolment reports against plain SQL."""

from __future__ import annotations

import pytest

from rollbook.plans import enrollment_reports as er
from tests.compare import assert_same

REPORTS = [
    ("grade_progression", er.grade_progression_check, er.GRADE_PROGRESSION_SQL),
    ("mobility", er.enrollment_mobility, er.ENROLLMENT_MOBILITY_SQL),
    ("spells", er.enrollment_spells, er.ENROLLMENT_SPELLS_SQL),
    ("participation", er.test_participation, er.TEST_PARTICIPATION_SQL),
    ("year_profile", er.student_year_profile, er.STUDENT_YEAR_PROFILE_SQL),
    ("full_year_by_school", er.membership_full_year_by_school, er.FULL_YEAR_BY_SCHOOL_SQL),
]


@pytest.mark.parametrize("name,query,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf_dir, duck, name, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name,query,sql", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, query, sql):
    assert_same(query(spark, odd_dir), duck_odd, sql)
