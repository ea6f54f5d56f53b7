"""Enrolment stints to the enrolment fact.

Re-enrolment is legal, so the fact has no key: each loaded school year is
replaced as a whole. Membership days come from the source system.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.common import audited, fresh_store, replace_counted
from rollbook.sources import read_feed
from rollbook.warehouse.audit import LoadResult
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import FACT_ENROLLMENT

FULL_YEAR_DAYS = 160
LABEL_COLUMNS = ("school_year", "entry_code", "exit_code", "residency")


def full_year(membership) -> F.Column:
    """Membership of at least 160 days; NULL membership is false."""
    return F.coalesce(membership >= FULL_YEAR_DAYS, F.lit(False))


def enrollment_batch(stints: DataFrame, school_years: Sequence[int] | None = None) -> DataFrame:
    """One fact row per stint of the given years (all years when None):
    no filter and no dedup, since repeated stints are legal."""
    if school_years is not None:
        stints = stints.where(F.col("schyear").isin(list(school_years)))
    s = stints.drop(*[c for c in LABEL_COLUMNS if c in stints.columns])
    membership = F.col("membership").cast("decimal(18,6)")
    return s.select(
        F.col("student_id").cast("bigint").alias("local_id"),
        F.col("schyear").cast("int").alias("school_year"),
        F.col("trkuniq").cast("bigint").alias("track_id"),
        F.col("ssid").cast("bigint").alias("ssid"),
        F.col("stuuniq").cast("bigint").alias("aspire_student_id"),
        F.col("schoolc").alias("school_code"),
        "school_abbrev",
        F.col("graden").cast("int").alias("grade"),
        F.col("edate").alias("entry_date"),
        F.col("xdate").alias("exit_date"),
        F.col("entryc").alias("entry_code"),
        F.col("exitc").alias("exit_code"),
        F.col("stustatc").alias("student_status"),
        "is_part_time",
        "residency_code",
        F.col("membership_multiplier").cast("decimal(18,6)").alias("membership_multiplier"),
        "is_projected",
        "day_count",
        membership.alias("membership"),
        full_year(membership).alias("enrolled_160_days"),
        "row_student_year",
        "row_student_track",
    )


def load_enrollment(
    store: TableStore, stints: DataFrame, school_years: Sequence[int] | None = None,
    raise_on_failure: bool = True,
) -> LoadResult:
    """Replace each loaded school year of `fact_enrollment`."""
    def steps() -> int:
        return replace_counted(store, FACT_ENROLLMENT, enrollment_batch(stints, school_years))

    return audited(store, "enrollment", steps, raise_on_failure)


def enrollment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrolment fact after loading every year into an empty warehouse."""
    store = fresh_store(spark, "enrollment")
    load_enrollment(store, read_feed(spark, data_dir, "enrollment_stints"))
    return store.read(FACT_ENROLLMENT)


# The enrolment fact of every year as plain SQL.
ENROLLMENT_SQL = """
SELECT CAST(student_id AS BIGINT) AS local_id, CAST(schyear AS INTEGER) AS school_year,
  CAST(trkuniq AS BIGINT) AS track_id, CAST(ssid AS BIGINT) AS ssid, CAST(stuuniq AS BIGINT) AS aspire_student_id,
  schoolc AS school_code, school_abbrev, CAST(graden AS INTEGER) AS grade, edate AS entry_date,
  xdate AS exit_date, entryc AS entry_code, exitc AS exit_code, stustatc AS student_status,
  is_part_time, residency_code, CAST(membership_multiplier AS DECIMAL(18,6)) AS membership_multiplier,
  is_projected, day_count, CAST(membership AS DECIMAL(18,6)) AS membership,
  coalesce(membership >= 160, false) AS enrolled_160_days, row_student_year, row_student_track
FROM enrollment_stints
"""
