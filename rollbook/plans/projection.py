"""Next year's enrolment, projected from the moves of the latest year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import to_int_id
from rollbook.plans import sqltext as q
from rollbook.sources import read_feed

PLACE = ("school_code", "grade")


def project_enrollment(stints: DataFrame) -> DataFrame:
    """Expected students per school and grade, beside those the student system projects.

    A student counts where the latest stint of a year began. Of the students
    now in a place, the same shares move on as between the last two years;
    students who were new this year are expected again in the same number.
    Schools without a readable number form a place of their own.
    """
    base = stints.where(~F.col("is_projected")).agg(F.max("schyear").alias("base"))
    ahead = F.col("schyear") - F.col("base")
    stint = F.struct("edate", to_int_id("schoolc", "int").alias("school_code"), F.col("graden").alias("grade"))
    latest = lambda years, projected: F.max(F.when((ahead == years) & (F.col("is_projected") == projected), stint))
    students = (
        stints.join(F.broadcast(base), ahead.between(-1, 1))  # one row
        .groupBy("base", "student_id").agg(latest(-1, False).alias("before"), latest(0, False).alias("now"), latest(1, True).alias("sent"))
    )
    places = [F.when(F.col(c).isNotNull(), F.struct(*(F.col(c)[p].alias(p) for p in PLACE))).alias(c) for c in ("before", "now", "sent")]
    # From here on the rows are as many as there are pairs of places, not students.
    moves = students.select("base", *places).groupBy("base", "before", "now", "sent").agg(F.count("*").alias("n"))

    counted = lambda column, name: moves.where(F.col(column).isNotNull()).groupBy("base", column).agg(F.sum("n").alias(name))
    sizes = counted("before", "previous").join(
        counted("now", "current").select(F.col("now").alias("place"), "current"), F.col("before").eqNullSafe(F.col("place"))
    ).select("place", (F.col("current") / F.col("previous")).alias("growth"))
    flows = moves.where(F.col("now").isNotNull()).groupBy("base", "before", "now").agg(F.sum("n").alias("n"))
    flows = flows.join(sizes, F.col("before").eqNullSafe(F.col("place")), "left")
    share = F.when(F.col("before").isNull(), F.col("n")).otherwise(F.col("n") * F.coalesce("growth", F.lit(0.0)))

    none = F.lit(0)
    found = flows.select("base", F.col("now").alias("place"), F.col("n").alias("current"), share.alias("expected"), none.alias("sent")).union(
        counted("sent", "n").select("base", "sent", none, none, "n")
    )
    totals = found.groupBy("base", "place").agg(*(F.sum(c).alias(c) for c in ("current", "expected", "sent")))
    return totals.where("current > 0 OR expected > 0 OR sent > 0").select(
        (F.col("base") + 1).cast("int").alias("school_year"), "place.school_code", "place.grade",
        "current", F.col("expected").cast("double").alias("expected"), F.col("sent").alias("source_projected"),
    )


def enrollment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's enrolment per school and grade."""
    return project_enrollment(read_feed(spark, data_dir, "enrollment_stints"))


# The projection as plain SQL, place by place.
ENROLLMENT_PROJECTION_SQL = f"""
WITH stint AS (
  SELECT *, {q.int_id('schoolc', 'INTEGER')} AS school_code, (SELECT max(schyear) FROM enrollment_stints WHERE NOT is_projected) AS base
  FROM enrollment_stints
),
placed AS (
  SELECT student_id, schyear - base AS ahead, is_projected, base, {{'s': school_code, 'g': graden}}::VARCHAR AS place, school_code, graden AS grade
  FROM stint QUALIFY row_number() OVER (
    PARTITION BY student_id, schyear, is_projected ORDER BY edate DESC, school_code DESC NULLS LAST, graden DESC) = 1
),
before AS (SELECT * FROM placed WHERE ahead = -1 AND NOT is_projected),
now AS (SELECT * FROM placed WHERE ahead = 0 AND NOT is_projected),
sent AS (SELECT * FROM placed WHERE ahead = 1 AND is_projected),
previous AS (SELECT place, count(*) AS n FROM before GROUP BY 1),
current AS (SELECT place, count(*) AS n FROM now GROUP BY 1),
moved AS (SELECT b.place AS p, n.place AS q, count(*) AS n FROM before b JOIN now n USING (student_id) GROUP BY ALL),
newcomer AS (SELECT place AS q, count(*) AS n FROM now WHERE student_id NOT IN (SELECT student_id FROM before) GROUP BY 1),
expected AS (
  SELECT q, sum(n) AS n FROM (
    SELECT q, c.n * m.n / p.n AS n FROM moved m JOIN previous p ON p.place = m.p JOIN current c ON c.place = m.p
    UNION ALL SELECT q, n FROM newcomer
  ) GROUP BY 1
),
source AS (SELECT place, count(*) AS n FROM sent GROUP BY 1)
SELECT (a.base + 1)::INTEGER AS school_year, a.school_code, a.grade, coalesce(c.n, 0) AS current,
  coalesce(e.n, 0)::DOUBLE AS expected, coalesce(s.n, 0) AS source_projected
FROM (SELECT DISTINCT base, place, school_code, grade FROM placed) a
LEFT JOIN current c ON c.place = a.place LEFT JOIN expected e ON e.q = a.place LEFT JOIN source s ON s.place = a.place
WHERE coalesce(c.n, 0) > 0 OR coalesce(e.n, 0) > 0 OR coalesce(s.n, 0) > 0
"""
