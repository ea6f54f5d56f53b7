"""Student reports: roster counts, duplicate and shared ids, and identity
groups linking every student id across feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import non_blank, to_int_id
from rollbook.operators import connected_components, duplicate_report
from rollbook.plans import sis
from rollbook.plans import sqltext as q
from rollbook.sources import read_feed


def _export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "student_export")


def roster_counts(export: DataFrame) -> DataFrame:
    """Active students per school and grade with subgroup counts."""
    students = sis.one_row_per_student(export, ["student_exit_code", "iep_disability", "ell", "homeless"])
    return students.where(F.col("student_exit_code").isNull()).groupBy("school_id", "grade").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(non_blank("iep_disability")).alias("iep"),
        F.count_if(non_blank("ell")).alias("ml"),
        F.count_if(to_int_id("homeless", "int") > 0).alias("homeless"),
    )


def dual_enrolment(export: DataFrame) -> DataFrame:
    """Students with two or more export rows, and all their school codes."""
    rows = sis.typed_export(export).where(F.col("local_id").isNotNull())
    return duplicate_report(rows, "local_id", F.col("school_id"), "school_ids")


def shared_state_ids(export: DataFrame) -> DataFrame:
    """State ids held by more than one student in the student dimension."""
    students = sis.one_row_per_student(export, []).where(F.col("ssid_id").isNotNull())
    return students.groupBy(F.col("ssid_id").alias("ssid")).agg(
        F.sort_array(F.collect_set("local_id")).alias("local_ids")
    ).where(F.size("local_ids") > 1)


KIND_ORDER = {"act": 0, "local": 1, "state": 2}


def _node(kind: str, value) -> F.Column:
    return F.when(value.isNotNull(), F.concat(F.lit(kind + ":"), value.cast("string")))


def identity_groups(export: DataFrame, stints: DataFrame, roster: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every local, state and college-entrance id with its identity group.

    Ids are linked when a row carries both (local and state ids in the
    export, enrolment and homeroom feeds; college-entrance and state ids in
    the crosswalk). A group is a connected component; its id is the smallest
    local id in it (NULL when it has none).
    """
    pairs = [
        export.select(to_int_id("student_id").alias("l"), to_int_id("ssid").alias("s")),
        stints.select(F.col("student_id").cast("bigint").alias("l"), F.col("ssid").cast("bigint").alias("s")),
        roster.select(F.col("student_id").cast("bigint").alias("l"), F.col("ssid").cast("bigint").alias("s")),
    ]
    links = None
    for p in pairs:
        e = p.select(_node("local", F.col("l")).alias("src"), _node("state", F.col("s")).alias("dst"))
        links = e if links is None else links.unionByName(e)
    cw = crosswalk.select(
        _node("act", F.col("id_act")).alias("src"), _node("state", to_int_id("id_stateassign")).alias("dst")
    )
    links = links.unionByName(cw)
    nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    nodes = nodes.where(F.col("node").isNotNull()).distinct()
    edges = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    labels = connected_components(nodes, edges)
    parts = F.split(F.col("node"), ":", 2)
    typed = labels.select(parts[0].alias("kind"), parts[1].alias("id"), "label")
    groups = typed.groupBy("label").agg(
        F.min(F.when(F.col("kind") == "local", F.col("id").cast("bigint"))).alias("group_id"),
        F.count(F.lit(1)).alias("group_size"),
    )
    return typed.join(groups, "label").select("kind", "id", "group_id", "group_size")


def school_roster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active students per school and grade, with subgroup counts."""
    return roster_counts(_export(spark, data_dir))


def dual_enrollment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students appearing more than once in the export, with their schools."""
    return dual_enrolment(_export(spark, data_dir))


def shared_state_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """State ids held by more than one local id."""
    return shared_state_ids(_export(spark, data_dir))


def student_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity groups of every student id across feeds."""
    return identity_groups(
        _export(spark, data_dir),
        read_feed(spark, data_dir, "enrollment_stints"),
        read_feed(spark, data_dir, "homeroom_roster"),
        read_feed(spark, data_dir, "act_crosswalk"),
    )


# Active students per school and grade as plain SQL.
SCHOOL_ROSTER_COUNTS_SQL = f"""
SELECT school_id, grade, count(*) AS students,
  count(*) FILTER (WHERE {q.non_blank('iep_disability')}) AS iep,
  count(*) FILTER (WHERE {q.non_blank('ell')}) AS ml,
  count(*) FILTER (WHERE homeless > 0) AS homeless
FROM ({sis.STUDENT_DIMENSION_SQL}) WHERE exit_code IS NULL GROUP BY ALL
"""

# Students with several export rows as plain SQL.
DUAL_ENROLLMENT_SQL = f"""
SELECT local_id, count(*) AS row_count,
  coalesce(list_sort(list_distinct(list(school_id) FILTER (WHERE school_id IS NOT NULL))), []) AS school_ids
FROM (
  SELECT {q.int_id('student_id')} AS local_id, {q.int_id('school_code', 'INTEGER')} AS school_id,
    {q.int_id('grade_level', 'INTEGER')} AS grade
  FROM student_export
) WHERE grade IS DISTINCT FROM -1 AND local_id IS NOT NULL
GROUP BY local_id HAVING count(*) > 1
"""

# State ids shared by several students as plain SQL.
SHARED_STATE_ID_SQL = f"""
SELECT ssid, list_sort(list_distinct(list(local_id))) AS local_ids
FROM ({sis.STUDENT_DIMENSION_SQL}) WHERE ssid IS NOT NULL
GROUP BY ssid HAVING count(DISTINCT local_id) > 1
"""
