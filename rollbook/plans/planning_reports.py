"""Reports for planning: class sheets, headcounts, cohorts, and how far tests agree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions import last_first, to_int_id
from rollbook.operators import keep_latest_per
from rollbook.plans import acadience, attendance, homeroom, rise, sis, toscrf, wida
from rollbook.plans import sqltext as q
from rollbook.plans.enrollment_reports import actual_stints
from rollbook.sources import read_feed

PERIODS = ("BOY", "MOY", "EOY")
PROFICIENT_LEVEL = 3
COHORT_GRADE = 9
COHORT_YEARS = 4


def _period_order(period: str) -> Column:
    return F.array_position(F.array(*map(F.lit, PERIODS)), F.col(period))


def class_sheet(
    homerooms: DataFrame,
    students: DataFrame,
    tests: Sequence[tuple[DataFrame, str, Sequence[Column], dict[str, str]]],
    days: DataFrame,
) -> DataFrame:
    """Every homeroom student with the latest row of each test and the year's absence rate.

    A test has its rows, the student id it goes by, the order of its rows and
    the columns to show. A value that is null in the latest row stays null.
    """
    names = students.select("local_id", last_first("display_last", "display_first").alias("student_name"), "grade")
    absences = days.groupBy("local_id").agg((F.sum("absences") / F.sum("periods")).alias("absence_rate"))
    sheet = homerooms.select("local_id", "ssid", "school_id", "homeroom_teacher").join(names, "local_id", "left")
    for rows, student, order, shown in tests:
        latest = keep_latest_per(rows.where(F.col(student).isNotNull()), student, order, list(shown))
        sheet = sheet.join(latest.withColumnsRenamed(shown), student, "left")
    shown = [name for *_, columns in tests for name in columns.values()]
    return sheet.join(absences, "local_id", "left").select(
        "local_id", "school_id", "homeroom_teacher", "student_name", "grade", *shown, "absence_rate"
    )


def homeroom_class_sheet(spark: SparkSession, data_dir: str, school_year: int = homeroom.CURRENT_SCHOOL_YEAR) -> DataFrame:
    """The class sheets of all homerooms of a school year."""
    feed = lambda name: read_feed(spark, data_dir, name)
    benchmark, results = acadience.clean_benchmark(feed("acadience_benchmark")), feed("rise_scores")
    tests = []
    for subject, spec in acadience.SUBJECT_FACTS.items():
        rows = acadience.subject_batch(benchmark, spec, subject).where(F.col("benchmark_period").isin(*PERIODS))
        shown = {f"{subject}_composite_{c}": f"{subject}_{c}" for c in ("score", "status")}
        tests.append((rows, "ssid", [F.col("school_year"), _period_order("benchmark_period")], shown))
    for subject in rise.RANKED_SUBJECTS:
        tests.append((rise.subject_batch(results, subject), "ssid", [F.col("school_year"), F.col("grade")], {"performance": f"{subject}_level"}))
    tests.append((wida.wida_batch(feed("wida_scores")), "local_id", [F.col("school_year")], {"overall": "english_level"}))
    sheets = toscrf.toscrf_batch(feed("toscrf_scores")).where(F.col("assessment_window").isin(*PERIODS))
    tests.append((sheets, "local_id", [F.col("school_year"), _period_order("assessment_window")], {"index_score": "fluency_index"}))
    return class_sheet(
        homeroom.homeroom_batch(feed("homeroom_roster"), school_year), sis.student_batch(feed("student_export")), tests,
        attendance.attendance_batch(feed("attendance_periods"), school_year),
    )


def agreement(screenings: DataFrame, results: DataFrame, subject: str) -> DataFrame:
    """How one subject's screening composite agrees with the same year's state
    test, per year, period and grade: pairs, correlation (null where either
    score has one value only), and how many at and below benchmark were proficient."""
    composite = screenings.select(
        "ssid", "benchmark_period", F.col(f"{subject}_composite_score").alias("x"), F.col(f"{subject}_composite_status").alias("status"),
        F.regexp_replace("school_year", r"^\d\d(\d\d)-\d\d(\d\d)$", "$1-$2").alias("school_year"),
    )
    state = results.select("ssid", "school_year", "grade", F.col("scale_score").alias("y"), "performance")
    pairs = composite.join(state, ["ssid", "school_year"]).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    # `corr` itself divides by zero where a score has one value only.
    correlation = F.when(varied, F.covar_pop("x", "y") / (F.stddev_pop("x") * F.stddev_pop("y")))
    groups = {"at_benchmark": ("At Benchmark", "Above Benchmark"), "below_benchmark": ("Below Benchmark", "Well Below Benchmark")}
    counts = []
    for name, statuses in groups.items():
        is_there = F.col("status").isin(*statuses)
        counts += [F.count_if(is_there).alias(name), F.count_if(is_there & (F.col("performance") >= PROFICIENT_LEVEL)).alias(f"{name}_proficient")]
    return pairs.groupBy("school_year", "benchmark_period", "grade").agg(
        F.count("*").alias("pairs"), correlation.alias("correlation"), *counts
    )


def screening_state_test_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of both screening composites with the state's ELA and math tests."""
    clean = acadience.clean_benchmark(read_feed(spark, data_dir, "acadience_benchmark"))
    results = read_feed(spark, data_dir, "rise_scores")
    found = None
    for subject, screened in (("ela", "reading"), ("math", "math")):
        one = agreement(acadience.subject_batch(clean, acadience.SUBJECT_FACTS[screened], screened), rise.subject_batch(results, subject), screened)
        one = one.select(F.lit(subject).alias("subject"), "*")
        found = one if found is None else found.union(one)
    return found


def cohort_persistence(stints: DataFrame) -> DataFrame:
    """How many of each ninth-grade cohort are enrolled, and on grade, in each
    of four years. Years in which nobody is left count as zero."""
    years = actual_stints(stints).groupBy("student_id", "schyear").agg(
        F.max("graden").alias("grade"), F.max(F.col("graden") == COHORT_GRADE).alias("in_ninth")
    )
    cohorts = years.where("in_ninth").groupBy("student_id").agg(F.min("schyear").alias("cohort_year"))
    later = years.join(cohorts, "student_id").select("cohort_year", "grade", (F.col("schyear") - F.col("cohort_year")).alias("years_later"))
    counts = later.groupBy("cohort_year", "years_later").agg(
        F.count("*").alias("enrolled"), F.count_if(F.col("grade") >= COHORT_GRADE + F.col("years_later")).alias("on_grade")
    )
    newest = years.agg(F.max("schyear").alias("newest"))
    offsets = F.explode(F.sequence(F.lit(0), F.lit(COHORT_YEARS - 1))).alias("years_later")
    grid = cohorts.groupBy("cohort_year").agg(F.count("*").alias("cohort_size")).select("*", offsets)
    grid = grid.join(F.broadcast(newest), F.col("cohort_year") + F.col("years_later") <= F.col("newest"))  # one row
    filled = grid.join(counts, ["cohort_year", "years_later"], "left").fillna(0, ["enrolled", "on_grade"])
    return filled.select(
        F.col("cohort_year").cast("int"), F.col("years_later").cast("int"), "cohort_size", "enrolled", "on_grade",
        (F.col("enrolled") / F.col("cohort_size")).alias("enrolled_rate"), (F.col("on_grade") / F.col("cohort_size")).alias("on_grade_rate"),
    )


def ninth_grade_cohort_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ninth-grade cohort of the enrolment feed, followed through high school."""
    return cohort_persistence(read_feed(spark, data_dir, "enrollment_stints"))


def headcount(stints: DataFrame) -> DataFrame:
    """Students enrolled at each school on each day, with arrivals and departures.

    An open stint lasts to the latest exit of its school year. A student's
    stints at a school that overlap or touch are one stay. Only the first and
    last days of stays are counted and summed up day by day, so the work does
    not grow with the length of the stays.
    """
    used = actual_stints(stints)
    closing = used.groupBy("schyear").agg(F.max("xdate").alias("closing"))
    covered = used.join(F.broadcast(closing), "schyear").select(  # a row for each school year
        "student_id", to_int_id("schoolc", "int").alias("school_code"), "edate", F.coalesce("xdate", "closing", "edate").alias("last")
    ).where(F.col("last") >= F.col("edate")).distinct()
    in_order = Window.partitionBy("student_id", "school_code").orderBy("edate", "last")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stays = covered.withColumn("begins", F.coalesce(F.col("edate") > F.date_add(before, 1), F.lit(True)).cast("int"))
    stays = stays.withColumn("stay", F.sum("begins").over(in_order)).groupBy("student_id", "school_code", "stay").agg(
        F.min("edate").alias("first"), F.date_add(F.max("last"), 1).alias("gone")
    )
    moves = stays.select("school_code", F.inline(F.array(
        F.struct(F.col("first").alias("date"), F.lit(1).alias("arrived"), F.lit(0).alias("departed")),
        F.struct(F.col("gone").alias("date"), F.lit(0).alias("arrived"), F.lit(1).alias("departed")),
    ))).groupBy("school_code", "date").agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    by_day = Window.partitionBy("school_code").orderBy("date")
    known = moves.withColumns({
        "students": F.sum(F.col("arrived") - F.col("departed")).over(by_day),
        "until": F.coalesce(F.date_sub(F.lead("date").over(by_day), 1), F.col("date")),
    })
    days = known.select("school_code", "date", "students", "arrived", "departed", F.explode(F.sequence("date", "until")).alias("day"))
    on_move = lambda count: F.when(F.col("day") == F.col("date"), F.col(count)).otherwise(0).alias(count)
    days = days.select("school_code", F.col("day").alias("date"), "students", on_move("arrived"), on_move("departed"))
    return days.where((F.col("students") > 0) | (F.col("departed") > 0))


def daily_headcount_by_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headcount of every school on every day of the enrolment feed."""
    return headcount(read_feed(spark, data_dir, "enrollment_stints"))


def _latest_sql(rows: str, student: str, order: str, shown: str) -> str:
    return f"(SELECT * FROM (SELECT {student} AS id, {shown}, row_number() OVER (PARTITION BY {student} ORDER BY {order}) AS rn FROM ({rows})) WHERE rn = 1)"


def _periods_sql(column: str) -> str:
    return f"CASE {column} WHEN 'EOY' THEN 1 WHEN 'MOY' THEN 2 WHEN 'BOY' THEN 3 END"


def _screening_sql(rows: str, subject: str) -> str:
    shown = f"{subject}_composite_score AS score, {subject}_composite_status AS status"
    kept = f"SELECT * FROM ({rows}) WHERE benchmark_period IN {PERIODS}"
    return _latest_sql(kept, "ssid", f"school_year DESC, {_periods_sql('benchmark_period')}", shown)


def _state_sql(rows: str) -> str:
    return _latest_sql(rows, "ssid", "school_year DESC, grade DESC", "performance AS level")


# The class sheets as plain SQL over the landed feeds.
HOMEROOM_CLASS_SHEET_SQL = f"""
SELECT h.local_id, h.school_id, h.homeroom_teacher, s.display_last || ', ' || s.display_first AS student_name, s.grade,
  r.score AS reading_score, r.status AS reading_status, m.score AS math_score, m.status AS math_status,
  ela.level AS ela_level, math.level AS math_level, science.level AS science_level,
  w.overall AS english_level, t.index_score AS fluency_index, a.absence_rate
FROM ({homeroom.HOMEROOM_SQL}) h
LEFT JOIN ({sis.STUDENT_DIMENSION_SQL}) s ON s.local_id = h.local_id
LEFT JOIN {_screening_sql(acadience.ACADIENCE_READING_SQL, "reading")} r ON r.id = h.ssid
LEFT JOIN {_screening_sql(acadience.ACADIENCE_MATH_SQL, "math")} m ON m.id = h.ssid
LEFT JOIN {_state_sql(rise.RISE_ELA_SQL)} ela ON ela.id = h.ssid
LEFT JOIN {_state_sql(rise.RISE_MATH_SQL)} math ON math.id = h.ssid
LEFT JOIN {_state_sql(rise.RISE_SCIENCE_SQL)} science ON science.id = h.ssid
LEFT JOIN {_latest_sql(wida.WIDA_SQL, "local_id", "school_year DESC", "overall")} w ON w.id = h.local_id
LEFT JOIN {_latest_sql(f"SELECT * FROM ({toscrf.TOSCRF_SQL}) WHERE assessment_window IN {PERIODS}", "local_id",
                       f"school_year DESC, {_periods_sql('assessment_window')}", "index_score")} t ON t.id = h.local_id
LEFT JOIN (SELECT local_id, sum(absences) / sum(periods) AS absence_rate FROM ({attendance.ATTENDANCE_DAILY_SQL}) GROUP BY 1) a
  ON a.local_id = h.local_id
"""


def _agreement_sql(subject: str, screened: str, screenings: str, results: str) -> str:
    at, below = "status IN ('At Benchmark', 'Above Benchmark')", "status IN ('Below Benchmark', 'Well Below Benchmark')"
    return f"""
SELECT '{subject}' AS subject, school_year, benchmark_period, grade, count(*) AS pairs,
  CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation,
  count(*) FILTER ({at}) AS at_benchmark, count(*) FILTER ({at} AND performance >= 3) AS at_benchmark_proficient,
  count(*) FILTER ({below}) AS below_benchmark, count(*) FILTER ({below} AND performance >= 3) AS below_benchmark_proficient
FROM (
  SELECT r.school_year, s.benchmark_period, r.grade, s.{screened}_composite_score AS x, r.scale_score AS y,
    s.{screened}_composite_status AS status, r.performance
  FROM ({screenings}) s JOIN ({results}) r
    ON s.ssid = r.ssid AND s.school_year[3:5] || s.school_year[8:9] = r.school_year
) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""


# Agreement of screenings with state tests as plain SQL.
AGREEMENT_SQL = (
    _agreement_sql("ela", "reading", acadience.ACADIENCE_READING_SQL, rise.RISE_ELA_SQL)
    + "\nUNION ALL"
    + _agreement_sql("math", "math", acadience.ACADIENCE_MATH_SQL, rise.RISE_MATH_SQL)
)

# Ninth-grade cohorts over four years as plain SQL.
COHORT_PERSISTENCE_SQL = """
WITH used AS (SELECT * FROM enrollment_stints WHERE NOT is_projected),
cohort AS (SELECT student_id, min(schyear) AS cohort_year FROM used WHERE graden = 9 GROUP BY 1),
grid AS (
  SELECT DISTINCT cohort_year, k AS years_later FROM cohort, range(4) t(k) WHERE cohort_year + k <= (SELECT max(schyear) FROM used)
)
SELECT g.cohort_year::INTEGER AS cohort_year, g.years_later::INTEGER AS years_later, count(DISTINCT c.student_id) AS cohort_size,
  count(DISTINCT u.student_id) AS enrolled, count(DISTINCT u.student_id) FILTER (u.graden >= 9 + g.years_later) AS on_grade,
  count(DISTINCT u.student_id) / count(DISTINCT c.student_id) AS enrolled_rate,
  count(DISTINCT u.student_id) FILTER (u.graden >= 9 + g.years_later) / count(DISTINCT c.student_id) AS on_grade_rate
FROM grid g JOIN cohort c USING (cohort_year)
LEFT JOIN used u ON u.student_id = c.student_id AND u.schyear = g.cohort_year + g.years_later
GROUP BY ALL
"""

# Headcounts as plain SQL: every day of every stay is a row.
HEADCOUNT_SQL = f"""
WITH used AS (SELECT *, max(xdate) OVER (PARTITION BY schyear) AS closing FROM enrollment_stints WHERE NOT is_projected),
day AS (
  SELECT DISTINCT student_id, {q.int_id('schoolc', 'INTEGER')} AS school_code,
    unnest(generate_series(edate, coalesce(xdate, closing, edate), INTERVAL 1 DAY))::DATE AS date FROM used
),
move AS (
  SELECT student_id, school_code, date, 1 AS here, 0 AS there FROM day
  UNION ALL SELECT student_id, school_code, date + 1, 0, 1 FROM day
),
place AS (SELECT student_id, school_code, date, max(here) AS here, max(there) AS there FROM move GROUP BY ALL)
SELECT school_code, date, sum(here)::BIGINT AS students, sum(here * (1 - there))::BIGINT AS arrived, sum(there * (1 - here))::BIGINT AS departed
FROM place GROUP BY ALL
"""
