"""High-school summative files, one per school year, to their fact.

The vendor changes the files' columns from year to year; ELA and English were
dropped from 2023-24 on. A column that a file lacks, or leaves empty in every
row, keeps its stored values when the file is loaded. A column that is there
overwrites them, also with NULL where a cell is empty or unreadable.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import school_year_from_path, to_int_id, to_number
from rollbook.operators import add_rank_pairs, keep_first, require_valid_keys
from rollbook.plans.common import audited, fresh_store, materialize
from rollbook.plans import sqltext as q
from rollbook.sources import read_feed
from rollbook.warehouse.audit import LoadResult
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import (
    ASPIRE_AREAS,
    ASPIRE_PREDICTED,
    ASPIRE_PROFICIENCY,
    FACT_ASPIRE_PLUS,
)

log = logging.getLogger(__name__)

COHORT = ("school_year", "school_number", "grade")


def _fed_columns() -> dict[str, tuple[str, ...]]:
    """The fact's columns that each column of a file feeds, ranks included."""
    fed = {"statewide_student_id": ("ssid",), "actual_grade_of_student": ("grade",), "reporting_school_number": ("school_number",)}
    for a in ASPIRE_AREAS:
        fed[f"{a}_scale_score"] = (f"{a}_scale_score", f"{a}_class_rank", f"{a}_quartile")
        if a in ASPIRE_PROFICIENCY:
            fed[f"{a}_proficiency_level"] = (f"{a}_proficiency",)
        if a in ASPIRE_PREDICTED:
            for end, target in (("", ""), ("_range_low", "_low"), ("_range_high", "_high")):
                fed[f"{a}_predicted_act_score{end}"] = (f"{a}_predicted_act{target}",)
    return fed


FED_COLUMNS = _fed_columns()


def typed_scores(raw: DataFrame) -> DataFrame:
    """Every row typed: integer ids, school year from the file name, numbers.
    A column that no file has is NULL."""
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in FED_COLUMNS if c not in raw.columns})

    cols = [
        to_int_id("local_student_id").alias("local_id"),
        school_year_from_path("src_file").alias("school_year"),
        to_int_id("statewide_student_id").alias("ssid"),
        to_int_id("actual_grade_of_student", "int").alias("grade"),
        to_int_id("reporting_school_number", "int").alias("school_number"),
        "src_file",
        "src_line",
    ]
    for a in ASPIRE_AREAS:
        cols.append(to_number(f"{a}_scale_score").alias(f"{a}_scale_score"))
        if a in ASPIRE_PROFICIENCY:
            cols.append(to_number(f"{a}_proficiency_level").alias(f"{a}_proficiency"))
        if a in ASPIRE_PREDICTED:
            base = f"{a}_predicted_act_score"
            cols += [
                to_number(base).alias(f"{a}_predicted_act"),
                to_number(f"{base}_range_low").alias(f"{a}_predicted_act_low"),
                to_number(f"{base}_range_high").alias(f"{a}_predicted_act_high"),
            ]
    return raw.select(*cols)


def aspire_batch(raw: DataFrame) -> DataFrame:
    """The fact's columns and `src_file`: rows with a local id, first per
    (local id, year) in input order, each scale score ranked within (year,
    school, grade)."""
    kept = keep_first(typed_scores(raw).where(F.col("local_id").isNotNull()), ["local_id", "school_year"])
    ranked = add_rank_pairs(kept, {f"{a}_": f"{a}_scale_score" for a in ASPIRE_AREAS}, list(COHORT))
    return ranked.select(*FACT_ASPIRE_PLUS.column_names, "src_file")


def files_by_absent_columns(raw: DataFrame) -> dict[tuple[str, ...], list[str]]:
    """Files by the columns they lack: those without a cell in any row.

    Judged by the raw cells, as a cell that can't be read is still there. One
    small aggregate with a row for each file."""
    present = [c for c in FED_COLUMNS if c in raw.columns]
    found = raw.groupBy("src_file").agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in present])
    files: dict[tuple[str, ...], list[str]] = {}
    for row in found.collect():
        absent = tuple(c for c in FED_COLUMNS if c not in present or not row[c])
        files.setdefault(absent, []).append(row["src_file"])
    return files


def load_aspire_plus(store: TableStore, raw: DataFrame, raise_on_failure: bool = True) -> LoadResult:
    """Upsert `fact_aspire_plus` by (local_id, school_year)."""
    def steps() -> int:
        bad_ids = raw.where(
            F.col("local_student_id").isNotNull() & to_int_id("local_student_id").isNull()
        ).count()
        log.info("aspire_plus: %d rows dropped for unreadable local ids", bad_ids)
        batch = materialize(aspire_batch(raw))
        rows = require_valid_keys(batch, FACT_ASPIRE_PLUS.key, FACT_ASPIRE_PLUS.name)
        for absent, files in files_by_absent_columns(raw).items():
            rows_of_files = batch.where(F.col("src_file").isin(files))
            store.upsert(FACT_ASPIRE_PLUS, rows_of_files.drop("src_file", *[c for a in absent for c in FED_COLUMNS[a]]))
        return rows

    return audited(store, "aspire_plus", steps, raise_on_failure)


def aspire_plus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summative fact after loading every file into an empty warehouse."""
    store = fresh_store(spark, "aspire_plus")
    load_aspire_plus(store, read_feed(spark, data_dir, "aspire_plus_scores"))
    return store.read(FACT_ASPIRE_PLUS)


def summative_sql(source: str = "aspire_plus_scores") -> str:
    """The fact's rows as plain SQL over a table or subquery of landed rows."""
    cols = []
    for a in ASPIRE_AREAS:
        cols.append(f"{q.number(f'{a}_scale_score')} AS {a}_scale_score")
        if a in ASPIRE_PROFICIENCY:
            cols.append(f"{q.number(f'{a}_proficiency_level')} AS {a}_proficiency")
        if a in ASPIRE_PREDICTED:
            b = f"{a}_predicted_act_score"
            cols += [
                f"{q.number(b)} AS {a}_predicted_act",
                f"{q.number(b + '_range_low')} AS {a}_predicted_act_low",
                f"{q.number(b + '_range_high')} AS {a}_predicted_act_high",
            ]
    ranks = ", ".join(
        q.rank_pair(f"{a}_scale_score", list(COHORT), f"{a}_class_rank", f"{a}_quartile")
        for a in ASPIRE_AREAS
    )
    return f"""
WITH typed AS (
  SELECT {q.int_id('local_student_id')} AS local_id, {q.year_of_path('src_file')} AS school_year,
    {q.int_id('statewide_student_id')} AS ssid, {q.int_id('actual_grade_of_student', 'INTEGER')} AS grade,
    {q.int_id('reporting_school_number', 'INTEGER')} AS school_number, src_file, src_line, {", ".join(cols)}
  FROM {source}
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY local_id, school_year ORDER BY src_file, src_line) AS _rn
    FROM typed WHERE local_id IS NOT NULL
  ) WHERE _rn = 1
)
SELECT {", ".join(FACT_ASPIRE_PLUS.column_names)} FROM (SELECT *, {ranks} FROM kept)
"""


# The high-school summative fact as plain SQL.
ASPIRE_PLUS_SQL = summative_sql()
