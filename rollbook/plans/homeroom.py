"""Current homeroom roster to the homeroom dimension.

The roster view carries no school year, so the loader is told which year it
is; about one student in three hundred has two homerooms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import last_first
from rollbook.operators import keep_first, require_valid_keys
from rollbook.plans.common import audited, fresh_store, materialize, upsert_counted
from rollbook.sources import read_feed
from rollbook.warehouse.audit import LoadResult
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import DIM_HOMEROOM

CURRENT_SCHOOL_YEAR = 2026


def homeroom_batch(roster: DataFrame, school_year: int) -> DataFrame:
    """One row per student for `school_year`: the homeroom smallest in
    (course, teacher last name, teacher first name), NULLs last."""
    def asc_nulls_last(c: str):
        return [F.col(c).isNull(), F.col(c)]

    order = [
        *asc_nulls_last("course"),
        *asc_nulls_last("teacher_last_name"),
        *asc_nulls_last("teacher_first_name"),
        *asc_nulls_last("abbrev"),
        *asc_nulls_last("schoolc"),
        *asc_nulls_last("ssid"),
    ]
    one = keep_first(roster.where(F.col("student_id").isNotNull()), ["student_id"], order)
    return one.select(
        F.col("student_id").cast("bigint").alias("local_id"),
        F.lit(school_year).cast("int").alias("school_year"),
        F.col("ssid").cast("bigint").alias("ssid"),
        F.col("schoolc").cast("int").alias("school_id"),
        F.col("abbrev").alias("school_abbrev"),
        F.col("course").alias("homeroom_course"),
        last_first("teacher_last_name", "teacher_first_name").alias("homeroom_teacher"),
    )


def load_homeroom(
    store: TableStore, roster: DataFrame, school_year: int = CURRENT_SCHOOL_YEAR,
    raise_on_failure: bool = True,
) -> LoadResult:
    """Upsert the roster into `dim_homeroom` by (local_id, school_year)."""
    def steps() -> int:
        batch = materialize(homeroom_batch(roster, school_year))
        rows = require_valid_keys(batch, DIM_HOMEROOM.key, DIM_HOMEROOM.name)
        return upsert_counted(store, DIM_HOMEROOM, batch, rows)

    return audited(store, "homeroom", steps, raise_on_failure)


def homeroom_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The homeroom dimension for 2025-26 after a load into an empty warehouse."""
    store = fresh_store(spark, "homeroom")
    load_homeroom(store, read_feed(spark, data_dir, "homeroom_roster"))
    return store.read(DIM_HOMEROOM)


# The 2025-26 homeroom dimension as plain SQL.
HOMEROOM_SQL = """
SELECT CAST(student_id AS BIGINT) AS local_id, 2026 AS school_year, CAST(ssid AS BIGINT) AS ssid,
  CAST(schoolc AS INTEGER) AS school_id, abbrev AS school_abbrev, course AS homeroom_course,
  teacher_last_name || ', ' || teacher_first_name AS homeroom_teacher
FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY course ASC NULLS LAST,
    teacher_last_name ASC NULLS LAST, teacher_first_name ASC NULLS LAST, abbrev ASC NULLS LAST,
    schoolc ASC NULLS LAST, ssid ASC NULLS LAST) AS rn
  FROM homeroom_roster WHERE student_id IS NOT NULL
) WHERE rn = 1
"""
