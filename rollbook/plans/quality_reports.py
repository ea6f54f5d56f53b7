"""Data-quality reports over the load batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import canonical_school_name, is_number_text, non_blank
from rollbook.operators import key_violations, profile_batch, reject_counts
from rollbook.operators.daily import daily_attendance_for_year
from rollbook.plans import acadience_pm, act, aspire_plus, enrollment, sis, wida
from rollbook.plans import sqltext as q
from rollbook.plans.common import fresh_store, utc_now
from rollbook.sources import read_feed
from rollbook.warehouse.tables import BATCH_PROFILES, WIDA_DOMAINS

PROFILE_COLUMNS = ("feed", "rows", "distinct_students", "distinct_years", "grades", "flagged")


def key_checks(export: DataFrame, progress: DataFrame, periods: DataFrame, school_year: int = 2026) -> DataFrame:
    """Null keys, repeated keys and unknown students of three batches as
    their loads build them, one row per (batch, rule)."""
    students = sis.one_row_per_student(export, []).withColumnRenamed("ssid_id", "ssid")
    batches = {
        "students": (sis.typed_export(export), ["local_id"], "local_id", "local_id"),
        "probes": (acadience_pm.pm_batch(progress), ["ssid", "school_year", "assessment_date", "measure"], "ssid", "ssid"),
        "attendance": (
            daily_attendance_for_year(periods, school_year),
            ["local_id", "date"], "local_id", "local_id",
        ),
    }
    out = None
    for name, (df, key, col, dim_key) in batches.items():
        v = key_violations(df, key, col, students, dim_key).select(
            F.lit(name).alias("batch"), "rule", "violations"
        )
        out = v if out is None else out.unionByName(v)
    return out


def batch_profiles(scores: DataFrame, sittings: DataFrame, crosswalk: DataFrame, stints: DataFrame) -> DataFrame:
    """Rows, distinct students and years, grades and a flag count for the
    summative, college-entrance and enrolment batches."""
    asp = aspire_plus.aspire_batch(scores)
    matched = act.matched_sittings(act.roster_rows(sittings, latest_only=True), crosswalk)
    act_b = act.act_batch(matched.where(F.col("school_year").isNotNull()))
    enr = enrollment.enrollment_batch(stints)
    parts = [
        profile_batch(asp, "aspire_plus", F.col("local_id"), F.col("school_year"), F.col("grade"), F.lit(False)),
        profile_batch(act_b, "act", F.col("act_id"), F.col("school_year"), None, F.col("ssid").isNull()),
        profile_batch(enr, "enrollment", F.col("local_id"), F.col("school_year"), F.col("grade"),
                      F.col("enrolled_160_days")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def benchmark_rejects(raw: DataFrame) -> DataFrame:
    """Reject counts of the screening export's cleaning rules."""
    rules = [
        ("null_period", F.col("benchmark_period").isNull()),
        ("null_ssid", F.col("student_state_id").isNull()),
        ("blank_school", ~non_blank("school_name")),
    ]
    return reject_counts(raw, rules, ["student_state_id", "school_year", "benchmark_period"])


def wida_rejects(scores: DataFrame) -> DataFrame:
    """Reject counts of the English-proficiency feed's cleaning rules."""
    titles = list(wida.domain_titles(WIDA_DOMAINS))
    rules = [
        ("other_assessment", ~F.col("short_title").eqNullSafe(wida.ASSESSMENT)),
        ("other_title", ~F.coalesce(F.col("title").isin(titles), F.lit(False))),
        ("null_key", F.col("student_id").isNull() | F.col("year").isNull()),
        ("bad_score", ~is_number_text("score")),
    ]
    return reject_counts(scores, rules, ["student_id", "year", "title"])


def rejects(benchmark: DataFrame, scores: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule of the screening and
    English-proficiency feeds, plus the kept rows (step 0)."""
    a = benchmark_rejects(benchmark).select(F.lit("acadience").alias("feed"), "*")
    w = wida_rejects(scores).select(F.lit("wida").alias("feed"), "*")
    return a.unionByName(w)


def unmapped_names(benchmark: DataFrame, progress: DataFrame, export: DataFrame) -> DataFrame:
    """Screening school names, after aliasing, that the student export does
    not know, with how many rows carry each."""
    known = export.where(F.col("school_name").isNotNull()).select(F.col("school_name").alias("_known")).distinct()
    out = None
    for feed, df in (("benchmark", benchmark), ("pm", progress)):
        names = df.where(non_blank("school_name")).select(canonical_school_name("school_name").alias("school_name"))
        unknown = names.join(known, names["school_name"] == known["_known"], "left_anti")
        counted = unknown.groupBy("school_name").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), "school_name", "rows"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def key_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and orphan checks of the student, probe and attendance batches."""
    return key_checks(
        read_feed(spark, data_dir, "student_export"),
        read_feed(spark, data_dir, "acadience_progress"),
        read_feed(spark, data_dir, "attendance_periods"),
    )


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of three load batches, written to the profile table and read back."""
    store = fresh_store(spark, "batch_profile")
    profile = batch_profiles(
        read_feed(spark, data_dir, "aspire_plus_scores"),
        read_feed(spark, data_dir, "act_sittings"),
        read_feed(spark, data_dir, "act_crosswalk"),
        read_feed(spark, data_dir, "enrollment_stints"),
    )
    store.append(BATCH_PROFILES, profile.withColumn("profiled_at", F.lit(utc_now()).cast("timestamp")))
    return store.read(BATCH_PROFILES).select(*PROFILE_COLUMNS)


def reject_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule of two feeds."""
    return rejects(read_feed(spark, data_dir, "acadience_benchmark"), read_feed(spark, data_dir, "wida_scores"))


def unmapped_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening school names unknown after aliasing."""
    return unmapped_names(
        read_feed(spark, data_dir, "acadience_benchmark"),
        read_feed(spark, data_dir, "acadience_progress"),
        read_feed(spark, data_dir, "student_export"),
    )


# Unknown screening school names as plain SQL.
UNMAPPED_SCHOOL_NAMES_SQL = f"""
WITH known AS (SELECT DISTINCT school_name FROM student_export WHERE school_name IS NOT NULL),
n AS (
  SELECT 'benchmark' AS feed, {q.school_alias('school_name')} AS school_name FROM acadience_benchmark
  WHERE {q.non_blank('school_name')}
  UNION ALL
  SELECT 'pm', {q.school_alias('school_name')} FROM acadience_progress WHERE {q.non_blank('school_name')}
)
SELECT feed, school_name, count(*) AS rows FROM n
WHERE school_name NOT IN (SELECT school_name FROM known) GROUP BY ALL
"""

_WIDA_TITLES = ", ".join(f"'{t}'" for t in wida.domain_titles(WIDA_DOMAINS))

# Rows removed by each cleaning rule as plain SQL.
REJECT_COUNTS_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN benchmark_period IS NULL THEN 1 WHEN student_state_id IS NULL THEN 2
    WHEN NOT {q.non_blank('school_name')} THEN 3 ELSE 0 END AS step FROM acadience_benchmark
),
bk AS (SELECT count(*) AS n FROM (SELECT DISTINCT student_state_id, school_year, benchmark_period FROM b WHERE step = 0)),
w AS (
  SELECT *, CASE WHEN short_title IS DISTINCT FROM 'WIDA ACCESS' THEN 1
    WHEN NOT coalesce(title IN ({_WIDA_TITLES}), false) THEN 2
    WHEN student_id IS NULL OR year IS NULL THEN 3
    WHEN NOT coalesce(regexp_matches(trim(score), '{q.NUMBER_RE}'), false) THEN 4 ELSE 0 END AS step
  FROM wida_scores
),
wk AS (SELECT count(*) AS n FROM (SELECT DISTINCT student_id, year, title FROM w WHERE step = 0)),
names(feed, step, rule) AS (VALUES
  ('acadience', 0, 'kept'), ('acadience', 1, 'null_period'), ('acadience', 2, 'null_ssid'),
  ('acadience', 3, 'blank_school'), ('acadience', 4, 'duplicate'),
  ('wida', 0, 'kept'), ('wida', 1, 'other_assessment'), ('wida', 2, 'other_title'),
  ('wida', 3, 'null_key'), ('wida', 4, 'bad_score'), ('wida', 5, 'duplicate')),
counts AS (
  SELECT 'acadience' AS feed, step, count(*) AS removed FROM b WHERE step > 0 GROUP BY step
  UNION ALL SELECT 'acadience', 4, (SELECT count(*) FROM b WHERE step = 0) - (SELECT n FROM bk)
  UNION ALL SELECT 'acadience', 0, (SELECT n FROM bk)
  UNION ALL SELECT 'wida', step, count(*) FROM w WHERE step > 0 GROUP BY step
  UNION ALL SELECT 'wida', 5, (SELECT count(*) FROM w WHERE step = 0) - (SELECT n FROM wk)
  UNION ALL SELECT 'wida', 0, (SELECT n FROM wk)
)
SELECT n.feed, CAST(n.step AS INTEGER) AS step, n.rule, CAST(coalesce(c.removed, 0) AS BIGINT) AS removed
FROM names n LEFT JOIN counts c ON n.feed = c.feed AND n.step = c.step
"""


def _violations_sql(batch: str, rows_sql: str, key: list[str], student: str, dim_key: str) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in key)
    keys = ", ".join(key)
    return f"""
SELECT '{batch}' AS batch, 'null_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM ({rows_sql}) WHERE {any_null}
UNION ALL
SELECT '{batch}', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM ({rows_sql}) WHERE NOT ({any_null}) GROUP BY {keys} HAVING count(*) > 1)
UNION ALL
SELECT '{batch}', 'orphan_student', CAST(count(*) AS BIGINT) FROM ({rows_sql}) b
WHERE b.{student} IS NOT NULL AND b.{student} NOT IN (
  SELECT {dim_key} FROM ({sis.STUDENT_DIMENSION_SQL}) WHERE {dim_key} IS NOT NULL)
"""


_STUDENT_ROWS_SQL = f"""
SELECT {q.int_id('student_id')} AS local_id FROM student_export
WHERE {q.int_id('grade_level', 'INTEGER')} IS DISTINCT FROM -1
"""
_ATTENDANCE_2026_SQL = """
SELECT suniq AS local_id, ddate AS date FROM attendance_periods WHERE school_year = 2026 GROUP BY ALL
"""

# Key and orphan checks of three batches as plain SQL.
KEY_CONSTRAINT_CHECK_SQL = " UNION ALL ".join([
    _violations_sql("students", _STUDENT_ROWS_SQL, ["local_id"], "local_id", "local_id"),
    _violations_sql("probes", acadience_pm.ACADIENCE_PM_SQL,
                    ["ssid", "school_year", "assessment_date", "measure"], "ssid", "ssid"),
    _violations_sql("attendance", _ATTENDANCE_2026_SQL, ["local_id", "date"], "local_id", "local_id"),
])

# Profiles of three load batches as plain SQL.
BATCH_PROFILE_SQL = f"""
SELECT 'aspire_plus' AS feed, count(*) AS rows, count(DISTINCT local_id) AS distinct_students,
  count(DISTINCT school_year) AS distinct_years,
  coalesce(list_sort(list_distinct(list(grade) FILTER (WHERE grade IS NOT NULL))), []) AS grades,
  CAST(0 AS BIGINT) AS flagged
FROM ({aspire_plus.ASPIRE_PLUS_SQL})
UNION ALL
SELECT 'act', count(*), count(DISTINCT act_id), count(DISTINCT school_year), CAST([] AS INTEGER[]),
  count(*) FILTER (WHERE ssid IS NULL)
FROM ({act.ACT_SQL})
UNION ALL
SELECT 'enrollment', count(*), count(DISTINCT local_id), count(DISTINCT school_year),
  coalesce(list_sort(list_distinct(list(grade) FILTER (WHERE grade IS NOT NULL))), []),
  count(*) FILTER (WHERE enrolled_160_days)
FROM ({enrollment.ENROLLMENT_SQL})
"""
