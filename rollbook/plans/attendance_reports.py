"""Attendance reports over the class-period archive.

All of them aggregate before any wide shuffle: the archive is the largest
feed, and the placeholder student alone holds about a tenth of its rows,
so every per-student measure is pre-combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators import daily_attendance
from rollbook.sources import read_feed

TOP_ABSENT = 100
CHRONIC_RATE = 0.9
SAMPLE_FRACTION = 0.01
# Seed of the Bernoulli sample, recorded so an estimate can be reproduced.
SAMPLE_SEED = 20260110
DISTINCT_RSD = 0.01


def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "attendance_periods")


def most_absent(periods: DataFrame, top: int = TOP_ABSENT) -> DataFrame:
    """Per school year, the `top` students with the most absent periods,
    ties going to the smaller id. Spark applies the rank limit inside each
    map task before the shuffle, so no year is sorted whole in one task."""
    per_student = periods.where(F.col("suniq").isNotNull()).groupBy("school_year", "suniq").agg(
        F.count_if(F.col("inclass") == 0).alias("absent_periods")
    )
    w = Window.partitionBy("school_year").orderBy(F.col("absent_periods").desc(), F.col("suniq").asc())
    ranked = per_student.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(
        F.col("school_year").cast("int"), F.col("rank").cast("int"),
        F.col("suniq").cast("bigint").alias("local_id"), F.col("absent_periods").cast("bigint"),
    )


def distinct_students_per_day(periods: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct students per track and day (HyperLogLog++)."""
    return periods.where(F.col("suniq").isNotNull() & F.col("ddate").isNotNull()).groupBy(
        F.col("trkuniq").cast("bigint").alias("school_id"), F.col("ddate").alias("date")
    ).agg(F.approx_count_distinct("suniq", rsd).cast("double").alias("students_estimate"))


def chronic_absence(periods: DataFrame) -> DataFrame:
    """Per student and school year: days, fully and partly absent days, the
    attendance rate (a partly absent day counts half) and the chronic flag."""
    days = daily_attendance(periods, per_year=True)
    full = F.col("absences") == F.col("periods")
    partial = (F.col("absences") > 0) & (F.col("absences") < F.col("periods"))
    agg = days.groupBy("local_id", "school_year").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(full).alias("full_absent_days"),
        F.count_if(partial).alias("partial_absent_days"),
    )
    rate = (F.col("days") - F.col("full_absent_days") - 0.5 * F.col("partial_absent_days")) / F.col("days")
    return agg.select(
        "local_id", "school_year", "days", "full_absent_days", "partial_absent_days",
        rate.cast("double").alias("attendance_rate"),
        (rate < CHRONIC_RATE).alias("chronically_absent"),
    )


def monthly_attendance(periods: DataFrame) -> DataFrame:
    """Per track, school year and calendar month: period totals and rate."""
    rows = periods.where(F.col("suniq").isNotNull() & F.col("ddate").isNotNull())
    agg = rows.groupBy(
        F.col("trkuniq").cast("bigint").alias("school_id"),
        F.col("school_year").cast("int").alias("school_year"),
        F.trunc("ddate", "month").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("inclass") == 0).alias("absences"),
        F.sum("excused_absence_flag").cast("bigint").alias("excused"),
        F.sum("unexcused_absence_flag").cast("bigint").alias("unexcused"),
        F.sum("istardy").cast("bigint").alias("tardies"),
        F.count_distinct("suniq").alias("students"),
    )
    return agg.select(
        "school_id", "school_year", "month", "periods", "absences", "excused", "unexcused", "tardies",
        (1 - F.col("absences") / F.col("periods")).alias("attendance_rate"), "students",
    )


def longest_absence_streaks(periods: DataFrame) -> DataFrame:
    """Longest run of consecutive fully absent days (days with rows only) per
    student and school year, with the first date of the earliest such run.

    Gaps and islands: among a student-year's days in date order, fully absent
    days of one run share (day number - absent-day number).
    """
    days = daily_attendance(periods, per_year=True).withColumn(
        "_full", F.col("absences") == F.col("periods")
    )
    by_student = Window.partitionBy("local_id", "school_year").orderBy("date")
    numbered = days.withColumn("_n", F.row_number().over(by_student)).where("_full")
    islands = numbered.withColumn("_island", F.col("_n") - F.row_number().over(by_student))
    runs = islands.groupBy("local_id", "school_year", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("date").alias("_start")
    )
    return runs.groupBy("local_id", "school_year").agg(
        F.max("_len").cast("int").alias("longest_streak"),
        F.min_by("_start", F.struct(-F.col("_len"), F.col("_start"))).alias("streak_start"),
    )


def tardy_and_absence_by_weekday(periods: DataFrame) -> DataFrame:
    """Per school year and ISO weekday (1 = Monday): tardy and absence rates."""
    agg = periods.where(F.col("ddate").isNotNull()).groupBy(
        F.col("school_year").cast("int").alias("school_year"),
        (F.weekday("ddate") + 1).cast("int").alias("weekday"),
    ).agg(
        F.count(F.lit(1)).alias("periods"),
        F.sum("istardy").cast("bigint").alias("tardies"),
        F.count_if(F.col("inclass") == 0).alias("absences"),
    )
    return agg.select(
        "school_year", "weekday", "periods", "tardies", "absences",
        (F.col("tardies") / F.col("periods")).alias("tardy_rate"),
        (F.col("absences") / F.col("periods")).alias("absence_rate"),
    )


def sampled_attendance_rate(
    periods: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Per school year, the period attendance rate estimated from a Bernoulli
    sample of rows. Years with no sampled row still appear, with 0 rows."""
    sample = periods.sample(withReplacement=False, fraction=fraction, seed=seed)
    est = sample.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.count_if(F.col("inclass") == 0).alias("_absent"),
    )
    years = periods.select("school_year").distinct()
    joined = years.join(est, "school_year", "left")
    return joined.select(
        F.col("school_year").cast("int"),
        F.coalesce(F.col("sampled_rows"), F.lit(0)).cast("bigint").alias("sampled_rows"),
        (1 - F.col("_absent") / F.col("sampled_rows")).alias("rate_estimate"),
    )


def attendance_without_enrolment(periods: DataFrame, stints: DataFrame) -> DataFrame:
    """Student-days with attendance but no enrolment stint of that student
    and school year covering the day (an open stint never ends)."""
    days = periods.where(F.col("suniq").isNotNull() & F.col("ddate").isNotNull()).groupBy(
        "suniq", "ddate", "school_year"
    ).agg(F.count(F.lit(1)).alias("periods"))
    s = stints.select(
        F.col("student_id").alias("_sid"), F.col("schyear").alias("_year"), "edate", "xdate"
    )
    covered = (
        (days["suniq"] == s["_sid"])
        & (days["school_year"] == s["_year"])
        & (s["edate"] <= days["ddate"])
        & (s["xdate"].isNull() | (days["ddate"] <= s["xdate"]))
    )
    return days.join(s, covered, "left_anti").select(
        F.col("suniq").cast("bigint").alias("local_id"), F.col("ddate").alias("date"),
        F.col("school_year").cast("int"), F.col("periods").cast("bigint"),
    )


def most_absent_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school year, the hundred students with the most absent periods."""
    return most_absent(_periods(spark, data_dir))


def distinct_students_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct students with attendance rows per track and day."""
    return distinct_students_per_day(_periods(spark, data_dir))


def chronic_absence_by_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attended and absent days per student and year, flagging chronic absence."""
    return chronic_absence(_periods(spark, data_dir))


def school_monthly_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly period totals and attendance rate per track and year."""
    return monthly_attendance(_periods(spark, data_dir))


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of fully absent days per student and year."""
    return longest_absence_streaks(_periods(spark, data_dir))


def tardy_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tardy and absence rates by school year and weekday."""
    return tardy_and_absence_by_weekday(_periods(spark, data_dir))


def attendance_rate_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year period attendance rate estimated from a 1% row sample."""
    return sampled_attendance_rate(_periods(spark, data_dir))


def attendance_enrollment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student-days with attendance but no covering enrolment stint."""
    return attendance_without_enrolment(
        _periods(spark, data_dir), read_feed(spark, data_dir, "enrollment_stints")
    )


_DAILY = """
  SELECT suniq, ddate, school_year, count(*) AS periods, count(*) FILTER (WHERE inclass = 0) AS absences
  FROM attendance_periods WHERE suniq IS NOT NULL AND ddate IS NOT NULL
  GROUP BY suniq, ddate, school_year
"""

# Top absent students per year as plain SQL.
MOST_ABSENT_SQL = """
SELECT CAST(school_year AS INTEGER) AS school_year, CAST(rank AS INTEGER) AS rank,
  CAST(suniq AS BIGINT) AS local_id, CAST(absent_periods AS BIGINT) AS absent_periods
FROM (
  SELECT school_year, suniq, absent_periods,
    row_number() OVER (PARTITION BY school_year ORDER BY absent_periods DESC, suniq ASC) AS rank
  FROM (
    SELECT school_year, suniq, count(*) FILTER (WHERE inclass = 0) AS absent_periods
    FROM attendance_periods WHERE suniq IS NOT NULL GROUP BY ALL
  )
) WHERE rank <= 100
"""

# Chronic absence per student and year as plain SQL.
CHRONIC_ABSENCE_SQL = f"""
SELECT CAST(suniq AS BIGINT) AS local_id, CAST(school_year AS INTEGER) AS school_year,
  count(*) AS days,
  count(*) FILTER (WHERE absences = periods) AS full_absent_days,
  count(*) FILTER (WHERE absences > 0 AND absences < periods) AS partial_absent_days,
  (count(*) - count(*) FILTER (WHERE absences = periods)
     - 0.5 * count(*) FILTER (WHERE absences > 0 AND absences < periods)) / count(*) AS attendance_rate,
  (count(*) - count(*) FILTER (WHERE absences = periods)
     - 0.5 * count(*) FILTER (WHERE absences > 0 AND absences < periods)) / count(*) < 0.9 AS chronically_absent
FROM ({_DAILY}) GROUP BY suniq, school_year
"""

# Monthly attendance per track and year as plain SQL.
SCHOOL_MONTHLY_SQL = """
SELECT CAST(trkuniq AS BIGINT) AS school_id, CAST(school_year AS INTEGER) AS school_year,
  CAST(date_trunc('month', ddate) AS DATE) AS month, count(*) AS periods,
  count(*) FILTER (WHERE inclass = 0) AS absences, CAST(sum(excused_absence_flag) AS BIGINT) AS excused,
  CAST(sum(unexcused_absence_flag) AS BIGINT) AS unexcused, CAST(sum(istardy) AS BIGINT) AS tardies,
  1 - count(*) FILTER (WHERE inclass = 0) / count(*) AS attendance_rate, count(DISTINCT suniq) AS students
FROM attendance_periods WHERE suniq IS NOT NULL AND ddate IS NOT NULL
GROUP BY 1, 2, 3
"""

# Longest fully absent streak per student and year as plain SQL.
ABSENCE_STREAKS_SQL = f"""
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY suniq, school_year ORDER BY ddate) AS n FROM ({_DAILY})
),
f AS (
  SELECT *, n - row_number() OVER (PARTITION BY suniq, school_year ORDER BY ddate) AS island
  FROM d WHERE absences = periods
),
runs AS (SELECT suniq, school_year, island, count(*) AS len, min(ddate) AS start FROM f GROUP BY ALL)
SELECT CAST(suniq AS BIGINT) AS local_id, CAST(school_year AS INTEGER) AS school_year,
  CAST(max(len) AS INTEGER) AS longest_streak, arg_min(start, (-len, start)) AS streak_start
FROM runs GROUP BY suniq, school_year
"""

# Tardy and absence rates by weekday as plain SQL.
TARDY_BY_WEEKDAY_SQL = """
SELECT CAST(school_year AS INTEGER) AS school_year, CAST(isodow(ddate) AS INTEGER) AS weekday,
  count(*) AS periods, CAST(sum(istardy) AS BIGINT) AS tardies,
  count(*) FILTER (WHERE inclass = 0) AS absences,
  sum(istardy) / count(*) AS tardy_rate, count(*) FILTER (WHERE inclass = 0) / count(*) AS absence_rate
FROM attendance_periods WHERE ddate IS NOT NULL GROUP BY 1, 2
"""

# Student-days without a covering enrolment stint as plain SQL.
ATTENDANCE_ENROLLMENT_MISMATCH_SQL = """
WITH days AS (
  SELECT suniq, ddate, school_year, count(*) AS periods FROM attendance_periods
  WHERE suniq IS NOT NULL AND ddate IS NOT NULL GROUP BY ALL
)
SELECT CAST(suniq AS BIGINT) AS local_id, ddate AS date, CAST(school_year AS INTEGER) AS school_year,
  CAST(periods AS BIGINT) AS periods
FROM days d WHERE NOT EXISTS (
  SELECT 1 FROM enrollment_stints s
  WHERE s.student_id = d.suniq AND s.schyear = d.school_year AND s.edate <= d.ddate
    AND (s.xdate IS NULL OR d.ddate <= s.xdate)
)
"""
