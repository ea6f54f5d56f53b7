"""Class-period attendance to the daily attendance fact.

The archive has one row per student, day and class period. Loads roll it up
to student-days and replace whole school years, so a reload of a year is
idempotent and never touches other years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import daily_attendance
from rollbook.plans.common import audited, fresh_store, replace_counted
from rollbook.sources import read_feed
from rollbook.warehouse.audit import LoadResult
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import FACT_ATTENDANCE_DAILY

CURRENT_SCHOOL_YEAR = 2026
BACKFILL_YEARS = tuple(range(2021, 2027))


def attendance_batch(periods: DataFrame, school_year: int) -> DataFrame:
    """Student-days of one school year. Rows filed under the year count in it,
    late corrections dated after the year's end included. The year filter is
    pushed into the scan."""
    return daily_attendance(periods.where(F.col("school_year") == school_year))


def load_attendance(
    store: TableStore, periods: DataFrame, school_year: int = CURRENT_SCHOOL_YEAR,
    raise_on_failure: bool = True,
) -> LoadResult:
    """Replace one school year of `fact_attendance_daily`."""
    def steps() -> int:
        return replace_counted(store, FACT_ATTENDANCE_DAILY, attendance_batch(periods, school_year))

    return audited(store, "attendance", steps, raise_on_failure)


def backfill_attendance(
    store: TableStore, periods: DataFrame, school_years: Sequence[int] = BACKFILL_YEARS,
    raise_on_failure: bool = True,
) -> list[LoadResult]:
    """Load several school years one at a time, each replacing its partition
    and writing its own audit row. An empty year list is an error."""
    years = list(school_years)
    if not years:
        raise ValueError("backfill needs at least one school year")
    return [load_attendance(store, periods, y, raise_on_failure) for y in years]


def attendance_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact after loading 2025-26 into an empty warehouse."""
    store = fresh_store(spark, "attendance_daily")
    load_attendance(store, read_feed(spark, data_dir, "attendance_periods"))
    return store.read(FACT_ATTENDANCE_DAILY)


def attendance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact after backfilling 2020-21 through 2025-26 into an empty warehouse."""
    store = fresh_store(spark, "attendance_backfill")
    backfill_attendance(store, read_feed(spark, data_dir, "attendance_periods"))
    return store.read(FACT_ATTENDANCE_DAILY)


def daily_rollup_sql(where: str) -> str:
    """Per-year student-day rollup of the period rows matching `where`, as plain SQL."""
    return f"""
SELECT CAST(suniq AS BIGINT) AS local_id, ddate AS date, CAST(max(school_year) AS INTEGER) AS school_year,
  CAST(max(trkuniq) AS BIGINT) AS school_id, CAST(max(termnum) AS INTEGER) AS term,
  CAST(count(*) AS INTEGER) AS periods, CAST(count(*) FILTER (WHERE inclass = 0) AS INTEGER) AS absences,
  CAST(sum(excused_absence_flag) AS INTEGER) AS excused_absences,
  CAST(sum(unexcused_absence_flag) AS INTEGER) AS unexcused_absences,
  CAST(sum(istardy) AS INTEGER) AS tardies
FROM attendance_periods
WHERE suniq IS NOT NULL AND ddate IS NOT NULL AND ({where})
GROUP BY school_year, suniq, ddate
"""


# The 2025-26 daily attendance fact as plain SQL.
ATTENDANCE_DAILY_SQL = daily_rollup_sql("school_year = 2026")
# The backfilled daily attendance fact (2020-21 through 2025-26) as plain SQL.
ATTENDANCE_BACKFILL_SQL = f"""
SELECT * FROM ({daily_rollup_sql("school_year BETWEEN 2021 AND 2026")})
"""
