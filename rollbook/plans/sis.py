"""Student information export to the student and school dimensions.

The export has one row per enrolment line: a dual-enrolled student appears
once per school, some rows are exact repeats, ids may carry `.0` or padding,
and dates come in two layouts or as junk.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import display_name, to_date_lenient, to_int_id
from rollbook.operators import keep_first_by_priority, require_valid_keys
from rollbook.plans.common import (
    audited,
    fresh_store,
    materialize,
    upsert_counted,
    utc_now,
    write_snapshot,
)
from rollbook.plans import sqltext as q
from rollbook.sources import read_feed
from rollbook.warehouse.audit import LoadResult
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import DIM_SCHOOLS, DIM_STUDENTS

PRESCHOOL_GRADE = -1
RAW_SNAPSHOT = "raw_student_export"


def typed_export(raw: DataFrame) -> DataFrame:
    """The export with integer ids, preschool rows removed (NULL grades stay)."""
    return raw.withColumns(
        {
            "local_id": to_int_id("student_id"),
            "ssid_id": to_int_id("ssid"),
            "school_id": to_int_id("school_code", "int"),
            "grade": to_int_id("grade_level", "int"),
        }
    ).where(~F.col("grade").eqNullSafe(PRESCHOOL_GRADE))


def student_rows(raw: DataFrame) -> DataFrame:
    """Every kept export row, typed, before choosing one row per student."""
    return typed_export(raw).where(F.col("local_id").isNotNull())


def one_row_per_student(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Typed ids and the given export columns of each student's chosen row:
    the one with the lowest school id (NULLs last), then the earliest."""
    rows = student_rows(raw).select("local_id", "ssid_id", "school_id", "grade", *columns, "src_file", "src_line")
    return keep_first_by_priority(rows, ["local_id"], "school_id")


def student_batch(raw: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """One row per student: the row with the lowest school id (NULLs last),
    then the earliest in the export. `per` names columns of which each value
    has an export of its own, such as the night."""
    one = keep_first_by_priority(student_rows(raw), [*per, "local_id"], "school_id")
    return one.select(
        *per,
        "local_id",
        F.col("ssid_id").alias("ssid"),
        "ferpa_opt_out",
        F.col("student_preferred_first_name").alias("preferred_first"),
        F.col("student_preferred_last_name").alias("preferred_last"),
        F.col("student_legal_first_name").alias("legal_first"),
        F.col("student_legal_last_name").alias("legal_last"),
        display_name("student_preferred_first_name", "student_legal_first_name").alias("display_first"),
        display_name("student_preferred_last_name", "student_legal_last_name").alias("display_last"),
        F.col("student_sex").alias("gender"),
        to_date_lenient("student_birth_date").alias("date_of_birth"),
        "grade",
        F.col("student_ethnicity").alias("ethnicity"),
        F.col("student_race").alias("race"),
        F.col("student_home_city").alias("home_city"),
        "school_id",
        to_date_lenient("student_entry_date").alias("entry_date"),
        to_date_lenient("student_exit_date").alias("exit_date"),
        F.col("student_exit_code").alias("exit_code"),
        F.col("student_exit_code").isNull().alias("is_active"),
        "economically_disadvantaged",
        "iep_disability",
        "tribal_affiliation",
        "yic",
        "ell",
        to_int_id("homeless", "int").alias("homeless"),
        "migrant",
        F.col("student_email_address").alias("email"),
        F.col("contact1_last_name").alias("contact1_last"),
        F.col("contact1_first_name").alias("contact1_first"),
        F.col("contact1_email_address").alias("contact1_email"),
    )


def school_batch(raw: DataFrame) -> DataFrame:
    """Distinct (school id, school name) pairs with a school id, taken before
    students are deduplicated. A school id with two names breaks the key and
    is caught by validation."""
    return (
        typed_export(raw)
        .where(F.col("school_id").isNotNull())
        .select("school_id", "school_name")
        .distinct()
    )


def load_sis(
    store: TableStore,
    raw: DataFrame,
    started: _dt.datetime | None = None,
    tables: tuple[str, ...] = ("dim_students", "dim_schools"),
    raise_on_failure: bool = True,
    source: str = "sis",
    snapshot: bool = True,
) -> LoadResult:
    """Snapshot the raw export, then upsert the student and school dimensions.

    Both batches are validated before either is written, so a failure leaves
    both tables untouched. `snapshot=False` skips the raw snapshot, for
    warehouses built only to serve a view.
    """
    started = started or utc_now()

    def steps() -> int:
        if snapshot:
            write_snapshot(store, RAW_SNAPSHOT, raw, started, keep_all=True)
        batches = {}
        if "dim_students" in tables:
            batches[DIM_STUDENTS] = student_batch(raw)
        if "dim_schools" in tables:
            batches[DIM_SCHOOLS] = school_batch(raw)
        batches = {spec: materialize(b) for spec, b in batches.items()}
        rows = {spec: require_valid_keys(b, spec.key, spec.name) for spec, b in batches.items()}
        return sum(upsert_counted(store, spec, b, rows[spec]) for spec, b in batches.items())

    return audited(store, source, steps, raise_on_failure)


def student_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student dimension after loading the export into an empty warehouse."""
    store = fresh_store(spark, "student_dimension")
    load_sis(store, read_feed(spark, data_dir, "student_export"), tables=("dim_students",))
    return store.read(DIM_STUDENTS)


def school_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The school dimension after loading the export into an empty warehouse."""
    store = fresh_store(spark, "school_dimension")
    load_sis(store, read_feed(spark, data_dir, "student_export"), tables=("dim_schools",))
    return store.read(DIM_SCHOOLS)


_STUDENT_TYPED = f"""
  SELECT *, {q.int_id('student_id')} AS local_id, {q.int_id('ssid')} AS ssid_id,
         {q.int_id('school_code', 'INTEGER')} AS school_id, {q.int_id('grade_level', 'INTEGER')} AS grade
  FROM student_export
"""


def student_dimension_sql(source: str = "student_export") -> str:
    """The student dimension as plain SQL over a table or subquery of export rows."""
    return f"""
WITH typed AS ({_STUDENT_TYPED.replace('student_export', source)}),
kept AS (SELECT * FROM typed WHERE grade IS DISTINCT FROM -1 AND local_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY local_id ORDER BY school_id ASC NULLS LAST, src_file, src_line) AS rn
  FROM kept
)
SELECT local_id, ssid_id AS ssid, ferpa_opt_out,
  student_preferred_first_name AS preferred_first, student_preferred_last_name AS preferred_last,
  student_legal_first_name AS legal_first, student_legal_last_name AS legal_last,
  coalesce(nullif({q.strip('student_preferred_first_name')}, ''), {q.strip('student_legal_first_name')}) AS display_first,
  coalesce(nullif({q.strip('student_preferred_last_name')}, ''), {q.strip('student_legal_last_name')}) AS display_last,
  student_sex AS gender, {q.lenient_date('student_birth_date')} AS date_of_birth, grade,
  student_ethnicity AS ethnicity, student_race AS race, student_home_city AS home_city, school_id,
  {q.lenient_date('student_entry_date')} AS entry_date, {q.lenient_date('student_exit_date')} AS exit_date,
  student_exit_code AS exit_code, student_exit_code IS NULL AS is_active,
  economically_disadvantaged, iep_disability, tribal_affiliation, yic, ell,
  {q.int_id('homeless', 'INTEGER')} AS homeless, migrant, student_email_address AS email,
  contact1_last_name AS contact1_last, contact1_first_name AS contact1_first,
  contact1_email_address AS contact1_email
FROM ranked WHERE rn = 1
"""


# The student dimension, one row per student.
STUDENT_DIMENSION_SQL = student_dimension_sql()

# The school dimension as plain SQL (valid when no school id has two names).
SCHOOL_DIMENSION_SQL = f"""
WITH typed AS ({_STUDENT_TYPED})
SELECT DISTINCT school_id, school_name FROM typed
WHERE grade IS DISTINCT FROM -1 AND school_id IS NOT NULL
"""
