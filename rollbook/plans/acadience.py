"""Reading and math screening export to the two benchmark facts.

One wide export row per student and screening period (BOY, MOY, EOY)
carries both subjects; it is cleaned and deduplicated once, then split.
Each composite score is ranked within its cohort: year, period, canonical
school name and grade.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollbook.functions import canonical_school_name, non_blank, to_date_lenient, to_int_id, to_number
from rollbook.operators import add_rank_pair, keep_first, require_valid_keys
from rollbook.plans.common import (
    audited,
    fresh_store,
    materialize,
    read_snapshot,
    upsert_counted,
    utc_now,
    write_snapshot,
)
from rollbook.plans import sqltext as q
from rollbook.sources import read_feed
from rollbook.warehouse.audit import LoadResult
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import FACT_ACADIENCE_MATH, FACT_ACADIENCE_READING, TableSpec

RAW_SNAPSHOT = "raw_acadience_benchmark"
RAW_KEY = ("student_state_id", "school_year", "benchmark_period")
COHORT = ("school_year", "benchmark_period", "school_name", "grade")
CONTEXT = ("ssid", "school_year", "benchmark_period", "school_name", "grade")


def clean_benchmark(raw: DataFrame) -> DataFrame:
    """Rows with a period, a state id and a non-blank school; the first row
    per raw (state id, year, period) in input order."""
    kept = raw.where(
        F.col("benchmark_period").isNotNull()
        & F.col("student_state_id").isNotNull()
        & non_blank("school_name")
    )
    return keep_first(kept, list(RAW_KEY))


def _measure(name: str, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.DoubleType):
        return to_number(name).alias(name)
    if isinstance(dtype, T.DateType):
        return to_date_lenient(name).alias(name)
    return F.col(name).alias(name)


def subject_batch(clean: DataFrame, spec: TableSpec, subject: str) -> DataFrame:
    """The context plus one subject's measures, typed by the fact's columns,
    with the composite ranked in its cohort."""
    rank_cols = {f"{subject}_composite_class_rank", f"{subject}_composite_quartile"}
    measures = [
        _measure(f.name, f.dataType)
        for f in spec.schema.fields
        if f.name not in CONTEXT and f.name not in rank_cols
    ]
    typed = clean.select(
        to_int_id("student_state_id").alias("ssid"),
        "school_year",
        "benchmark_period",
        canonical_school_name("school_name").alias("school_name"),
        F.col("student_grade_level").alias("grade"),
        *measures,
    )
    return add_rank_pair(
        typed, f"{subject}_composite_score", list(COHORT),
        f"{subject}_composite_class_rank", f"{subject}_composite_quartile",
    )


def reading_batch(raw: DataFrame) -> DataFrame:
    """The reading fact batch of a raw screening export."""
    return subject_batch(clean_benchmark(raw), FACT_ACADIENCE_READING, "reading")


def math_batch(raw: DataFrame) -> DataFrame:
    """The math fact batch of a raw screening export."""
    return subject_batch(clean_benchmark(raw), FACT_ACADIENCE_MATH, "math")


SUBJECT_FACTS = {"reading": FACT_ACADIENCE_READING, "math": FACT_ACADIENCE_MATH}


def load_acadience(
    store: TableStore,
    raw: DataFrame,
    started: _dt.datetime | None = None,
    backfill: bool = False,
    raise_on_failure: bool = True,
    subjects: tuple[str, ...] = ("reading", "math"),
) -> LoadResult:
    """Replace the raw snapshot (skipped for a backfill), then upsert the
    reading and math facts; both batches are validated before writing.
    The cleaned, deduplicated export is computed once for both subjects."""
    started = started or utc_now()

    def steps() -> int:
        if not backfill:
            write_snapshot(store, RAW_SNAPSHOT, raw, started, keep_all=False)
        clean = materialize(clean_benchmark(raw))
        batches = {SUBJECT_FACTS[s]: subject_batch(clean, SUBJECT_FACTS[s], s) for s in subjects}
        batches = {spec: materialize(b) for spec, b in batches.items()}
        rows = {spec: require_valid_keys(b, spec.key, spec.name) for spec, b in batches.items()}
        return sum(upsert_counted(store, spec, b, rows[spec]) for spec, b in batches.items())

    return audited(store, "acadience", steps, raise_on_failure)


def acadience_reading_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading benchmark fact after a load into an empty warehouse."""
    store = fresh_store(spark, "acadience_reading")
    load_acadience(store, read_feed(spark, data_dir, "acadience_benchmark"))
    return store.read(FACT_ACADIENCE_READING)


def acadience_math_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The math benchmark fact after a load into an empty warehouse."""
    store = fresh_store(spark, "acadience_math")
    load_acadience(store, read_feed(spark, data_dir, "acadience_benchmark"))
    return store.read(FACT_ACADIENCE_MATH)


def benchmark_snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw screening snapshot after two runs and a backfill run: only the
    second run's rows remain, stamped with its start time; the backfill
    leaves it as it was."""
    store = fresh_store(spark, "benchmark_snapshot")
    raw = read_feed(spark, data_dir, "acadience_benchmark")
    t1 = utc_now()
    t2 = t1 + _dt.timedelta(seconds=1)
    for started in (t1, t2):
        write_snapshot(store, RAW_SNAPSHOT, raw, started, keep_all=False)
    load_acadience(store, raw, started=t2 + _dt.timedelta(seconds=1), backfill=True)
    return read_snapshot(store, RAW_SNAPSHOT, raw, keep_all=False)


def _benchmark_sql(spec: TableSpec, subject: str) -> str:
    rank_cols = {f"{subject}_composite_class_rank", f"{subject}_composite_quartile"}
    measures = []
    for f in spec.schema.fields:
        if f.name in CONTEXT or f.name in rank_cols:
            continue
        if isinstance(f.dataType, T.DoubleType):
            measures.append(f"{q.number(f.name)} AS {f.name}")
        elif isinstance(f.dataType, T.DateType):
            measures.append(f"{q.lenient_date(f.name)} AS {f.name}")
        else:
            measures.append(f.name)
    rank = q.rank_pair(
        f"{subject}_composite_score", list(COHORT),
        f"{subject}_composite_class_rank", f"{subject}_composite_quartile",
    )
    return f"""
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY student_state_id, school_year, benchmark_period
                                 ORDER BY src_file, src_line) AS _rn
    FROM acadience_benchmark
    WHERE benchmark_period IS NOT NULL AND student_state_id IS NOT NULL AND {q.non_blank('school_name')}
  ) WHERE _rn = 1
), typed AS (
  SELECT {q.int_id('student_state_id')} AS ssid, school_year, benchmark_period,
    {q.school_alias('school_name')} AS school_name, student_grade_level AS grade, {", ".join(measures)}
  FROM kept
)
SELECT *, {rank} FROM typed
"""


# The reading benchmark fact as plain SQL.
ACADIENCE_READING_SQL = _benchmark_sql(FACT_ACADIENCE_READING, "reading")
# The math benchmark fact as plain SQL.
ACADIENCE_MATH_SQL = _benchmark_sql(FACT_ACADIENCE_MATH, "math")
