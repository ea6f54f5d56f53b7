"""Enrolment reports: grade progression, mobility, spells, test
participation and the per-student yearly profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions import end_year_from_school_year, performance_level, to_int_id
from rollbook.operators import daily_attendance
from rollbook.plans import rise
from rollbook.plans import sqltext as q
from rollbook.plans.enrollment import FULL_YEAR_DAYS
from rollbook.sources import read_feed

FAR_FUTURE = "9999-12-31"


def _stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "enrollment_stints")


def actual_stints(stints: DataFrame) -> DataFrame:
    """Stints that happened (projected next-year rows left out)."""
    return stints.where(~F.col("is_projected"))


def grade_changes(stints: DataFrame) -> DataFrame:
    """Students whose grade goes down, or up by more than one, between two
    consecutive school years (a year's grade is its highest stint grade)."""
    per_year = actual_stints(stints).groupBy("student_id", "schyear").agg(F.max("graden").alias("grade"))
    w = Window.partitionBy("student_id").orderBy("schyear")
    paired = per_year.select(
        "student_id", "schyear", "grade",
        F.lead("schyear").over(w).alias("next_year"), F.lead("grade").over(w).alias("next_grade"),
    ).where(F.col("next_year") == F.col("schyear") + 1)
    flagged = paired.where(
        (F.col("next_grade") < F.col("grade")) | (F.col("next_grade") > F.col("grade") + 1)
    )
    return flagged.select(
        F.col("student_id").cast("bigint").alias("local_id"),
        F.col("schyear").cast("int").alias("year_from"),
        F.col("next_year").cast("int").alias("year_to"),
        F.col("grade").cast("int").alias("grade_from"),
        F.col("next_grade").cast("int").alias("grade_to"),
    )


def mobility(stints: DataFrame) -> DataFrame:
    """Per student and year: distinct stints and schools, the mover flag and
    summed membership, each repeated row counted once."""
    distinct_rows = actual_stints(stints).dropDuplicates()
    agg = distinct_rows.groupBy("student_id", "schyear").agg(
        F.count_distinct(F.struct("trkuniq", "edate")).alias("stints"),
        F.count_distinct(to_int_id("schoolc", "int")).alias("schools"),
        F.sum("membership").alias("membership"),
    )
    return agg.select(
        F.col("student_id").cast("bigint").alias("local_id"),
        F.col("schyear").cast("int").alias("school_year"),
        "stints", "schools", (F.col("schools") > 1).alias("mobile"),
        F.col("membership").cast("decimal(18,2)").alias("membership"),
    )


def spells(stints: DataFrame) -> DataFrame:
    """Continuous enrolment spells: a student's stints in entry order join one
    spell while each entry is at most one day after the latest exit so far;
    an open stint (no exit) absorbs every later one."""
    s = actual_stints(stints).where(F.col("edate").isNotNull())
    end = F.coalesce(F.col("xdate"), F.lit(FAR_FUTURE).cast("date"))
    w = Window.partitionBy("student_id").orderBy(
        "edate", F.col("xdate").asc_nulls_last(), "trkuniq", "schoolc"
    )
    prior_end = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = s.withColumn(
        "_new", F.when(prior_end.isNull() | (F.col("edate") > F.date_add(prior_end, 1)), 1).otherwise(0)
    )
    labelled = starts.withColumn("_spell", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    agg = labelled.groupBy("student_id", "_spell").agg(
        F.min("edate").alias("spell_start"),
        F.when(F.count_if(F.col("xdate").isNull()) == 0, F.max("xdate")).alias("spell_end"),
        F.count(F.lit(1)).alias("stints"),
        F.count_distinct(to_int_id("schoolc", "int")).alias("schools"),
    )
    return agg.select(
        F.col("student_id").cast("bigint").alias("local_id"), "spell_start", "spell_end", "stints", "schools"
    )


def ela_participation(stints: DataFrame, results: DataFrame) -> DataFrame:
    """Per year, school and grade 3-8: enrolled students with a state id, and
    how many of them have a state ELA result that year."""
    enrolled = actual_stints(stints).where(
        F.col("graden").between(3, 8) & F.col("ssid").isNotNull()
    ).select(
        F.col("schyear").cast("int").alias("school_year"),
        to_int_id("schoolc", "int").alias("school_code"),
        F.col("graden").cast("int").alias("grade"),
        F.col("ssid").cast("bigint").alias("ssid"),
    ).distinct()
    tested = rise.typed_rows(results, ["ela"]).select(
        F.col("ssid").alias("_ssid"), end_year_from_school_year("school_year").alias("_year")
    ).where(F.col("_ssid").isNotNull() & F.col("_year").isNotNull()).distinct()
    flagged = enrolled.join(
        tested, (enrolled["ssid"] == tested["_ssid"]) & (enrolled["school_year"] == tested["_year"]), "left"
    )
    agg = flagged.groupBy("school_year", "school_code", "grade").agg(
        F.count(F.lit(1)).alias("enrolled"), F.count("_ssid").alias("tested")
    )
    return agg.select(
        "school_year", "school_code", "grade", "enrolled", "tested",
        (F.col("tested") / F.col("enrolled")).alias("rate"),
    )


def year_profile(stints: DataFrame, periods: DataFrame, results: DataFrame) -> DataFrame:
    """One row per enrolled student and year: grade, state id, membership,
    full-year flag, attended days and rate, and the state ELA and math
    levels of the first result row that year."""
    base = actual_stints(stints).dropDuplicates().groupBy("student_id", "schyear").agg(
        F.max("graden").alias("grade"), F.max("ssid").alias("ssid"), F.sum("membership").alias("membership")
    ).select(
        F.col("student_id").cast("bigint").alias("local_id"),
        F.col("schyear").cast("int").alias("school_year"),
        F.col("grade").cast("int"), F.col("ssid").cast("bigint"),
        F.col("membership").cast("decimal(18,2)").alias("membership"),
    ).withColumn("full_year", F.col("membership") >= FULL_YEAR_DAYS)
    days = daily_attendance(periods, per_year=True).groupBy(
        F.col("local_id").alias("_lid"), F.col("school_year").alias("_year")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        (1 - F.sum("absences") / F.sum("periods")).alias("attendance_rate"),
    )
    typed = rise.typed_rows(results, ["ela", "math"]).where(F.col("ssid").isNotNull())
    first = typed.groupBy(
        F.col("ssid").alias("_ssid"), end_year_from_school_year("school_year").alias("_ryear")
    ).agg(
        *[
            F.min_by(
                performance_level(rise.cell("performance")),
                F.when(F.col("subject") == s, F.struct("src_file", "src_line")),
            ).alias(f"{s}_level")
            for s in ("ela", "math")
        ]
    )
    out = base.join(days, (base["local_id"] == days["_lid"]) & (base["school_year"] == days["_year"]), "left")
    out = out.join(first, (out["ssid"] == first["_ssid"]) & (out["school_year"] == first["_ryear"]), "left")
    return out.select(
        "local_id", "school_year", "grade", "ssid", "membership", "full_year", "days", "attendance_rate",
        F.col("ela_level").cast("int"), F.col("math_level").cast("int"),
    )


def grade_progression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose grade drops or skips between consecutive years."""
    return grade_changes(_stints(spark, data_dir))


def enrollment_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stints and schools per student and year, flagging mid-year movers."""
    return mobility(_stints(spark, data_dir))


def enrollment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous enrolment spells per student."""
    return spells(_stints(spark, data_dir))


def test_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """State ELA participation of enrolled grade 3-8 students."""
    return ela_participation(_stints(spark, data_dir), read_feed(spark, data_dir, "rise_scores"))


def student_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership, attendance and state-test levels per enrolled student and year."""
    return year_profile(
        _stints(spark, data_dir),
        read_feed(spark, data_dir, "attendance_periods"),
        read_feed(spark, data_dir, "rise_scores"),
    )





# Grade drops and skips between consecutive years as plain SQL.
GRADE_PROGRESSION_SQL = """
WITH g AS (
  SELECT student_id, schyear, max(graden) AS grade FROM enrollment_stints WHERE NOT is_projected GROUP BY ALL
)
SELECT CAST(a.student_id AS BIGINT) AS local_id, CAST(a.schyear AS INTEGER) AS year_from,
  CAST(b.schyear AS INTEGER) AS year_to, CAST(a.grade AS INTEGER) AS grade_from, CAST(b.grade AS INTEGER) AS grade_to
FROM g a JOIN g b ON a.student_id = b.student_id AND b.schyear = a.schyear + 1
WHERE b.grade < a.grade OR b.grade > a.grade + 1
"""

# Stints, schools and membership per student and year as plain SQL.
ENROLLMENT_MOBILITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM enrollment_stints WHERE NOT is_projected)
SELECT CAST(student_id AS BIGINT) AS local_id, CAST(schyear AS INTEGER) AS school_year,
  count(DISTINCT (trkuniq, edate)) AS stints, count(DISTINCT {q.int_id('schoolc', 'INTEGER')}) AS schools,
  count(DISTINCT {q.int_id('schoolc', 'INTEGER')}) > 1 AS mobile,
  CAST(sum(membership) AS DECIMAL(18,2)) AS membership
FROM d GROUP BY student_id, schyear
"""

# Continuous enrolment spells as plain SQL.
ENROLLMENT_SPELLS_SQL = f"""
WITH s AS (
  SELECT *, max(coalesce(xdate, DATE '{FAR_FUTURE}')) OVER (
      PARTITION BY student_id ORDER BY edate, xdate NULLS LAST, trkuniq, schoolc
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_end
  FROM enrollment_stints WHERE NOT is_projected AND edate IS NOT NULL
),
l AS (
  SELECT *, sum(CASE WHEN prior_end IS NULL OR edate > prior_end + INTERVAL 1 DAY THEN 1 ELSE 0 END) OVER (
      PARTITION BY student_id ORDER BY edate, xdate NULLS LAST, trkuniq, schoolc
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM s
)
SELECT CAST(student_id AS BIGINT) AS local_id, min(edate) AS spell_start,
  CASE WHEN count(*) FILTER (WHERE xdate IS NULL) = 0 THEN max(xdate) END AS spell_end,
  count(*) AS stints, count(DISTINCT {q.int_id('schoolc', 'INTEGER')}) AS schools
FROM l GROUP BY student_id, spell
"""

# ELA participation of enrolled grade 3-8 students as plain SQL.
TEST_PARTICIPATION_SQL = f"""
WITH e AS (
  SELECT DISTINCT CAST(schyear AS INTEGER) AS school_year, {q.int_id('schoolc', 'INTEGER')} AS school_code,
    CAST(graden AS INTEGER) AS grade, CAST(ssid AS BIGINT) AS ssid
  FROM enrollment_stints WHERE NOT is_projected AND graden BETWEEN 3 AND 8 AND ssid IS NOT NULL
),
t AS (
  SELECT DISTINCT {q.int_id('student_id')} AS ssid,
    2000 + CAST(right({q.year_of_path('src_file')}, 2) AS INTEGER) AS year
  FROM rise_scores WHERE {q.rise_subject('src_file')} = 'ela'
)
SELECT school_year, school_code, grade, count(*) AS enrolled, count(t.ssid) AS tested,
  count(t.ssid) / count(*) AS rate
FROM e LEFT JOIN t ON e.ssid = t.ssid AND e.school_year = t.year
GROUP BY ALL
"""

# Membership, attendance and state-test levels per student and year as plain SQL.
STUDENT_YEAR_PROFILE_SQL = f"""
WITH base AS (
  SELECT CAST(student_id AS BIGINT) AS local_id, CAST(schyear AS INTEGER) AS school_year,
    CAST(max(graden) AS INTEGER) AS grade, CAST(max(ssid) AS BIGINT) AS ssid,
    CAST(sum(membership) AS DECIMAL(18,2)) AS membership
  FROM (SELECT DISTINCT * FROM enrollment_stints WHERE NOT is_projected) GROUP BY student_id, schyear
),
days AS (
  SELECT suniq, school_year, count(*) AS days, 1 - sum(absences) / sum(periods) AS attendance_rate
  FROM (
    SELECT suniq, ddate, school_year, count(*) AS periods, count(*) FILTER (WHERE inclass = 0) AS absences
    FROM attendance_periods WHERE suniq IS NOT NULL AND ddate IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
),
r AS (
  SELECT {q.rise_subject('src_file')} AS subject, {q.int_id('student_id')} AS ssid,
    2000 + CAST(right({q.year_of_path('src_file')}, 2) AS INTEGER) AS year,
    {q.performance(q.rise_cell('performance'))} AS level, src_file, src_line
  FROM rise_scores
),
lv AS (
  SELECT ssid, year,
    arg_min_null(level, (src_file, src_line)) FILTER (WHERE subject = 'ela') AS ela_level,
    arg_min_null(level, (src_file, src_line)) FILTER (WHERE subject = 'math') AS math_level
  FROM r WHERE ssid IS NOT NULL AND subject IN ('ela', 'math') GROUP BY ALL
)
SELECT b.local_id, b.school_year, b.grade, b.ssid, b.membership, b.membership >= 160 AS full_year,
  d.days, d.attendance_rate, CAST(lv.ela_level AS INTEGER) AS ela_level, CAST(lv.math_level AS INTEGER) AS math_level
FROM base b LEFT JOIN days d ON b.local_id = d.suniq AND b.school_year = d.school_year
LEFT JOIN lv ON b.ssid = lv.ssid AND b.school_year = lv.year
"""


def full_year_by_school(stints: DataFrame) -> DataFrame:
    """Per school year and school: students enrolled there, and how many of
    them summed at least 160 membership days at that school (split stints
    add up; projected stints left out)."""
    rows = actual_stints(stints).select(
        F.col("schyear").cast("int").alias("school_year"),
        to_int_id("schoolc", "int").alias("school_code"),
        "student_id", "membership",
    )
    per_student = rows.groupBy("school_year", "school_code", "student_id").agg(
        F.coalesce(F.sum("membership") >= FULL_YEAR_DAYS, F.lit(False)).alias("_full")
    )
    agg = per_student.groupBy("school_year", "school_code").agg(
        F.count(F.lit(1)).alias("students"), F.count_if("_full").alias("full_year_students")
    )
    return agg.withColumn("full_year_share", F.col("full_year_students") / F.col("students"))


def membership_full_year_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-year (160-day) enrolment share per school and year."""
    return full_year_by_school(_stints(spark, data_dir))


# Full-year enrolment share per school and year as plain SQL.
FULL_YEAR_BY_SCHOOL_SQL = f"""
WITH s AS (
  SELECT CAST(schyear AS INTEGER) AS school_year, {q.int_id('schoolc', 'INTEGER')} AS school_code, student_id,
    coalesce(sum(membership) >= 160, false) AS is_full
  FROM enrollment_stints WHERE NOT is_projected GROUP BY 1, 2, 3
)
SELECT school_year, school_code, count(*) AS students, count(*) FILTER (WHERE is_full) AS full_year_students,
  count(*) FILTER (WHERE is_full) / count(*) AS full_year_share
FROM s GROUP BY ALL
"""
