"""Reading-fluency sheets, one per school year and window, to their fact.

Blank cells land as empty strings, and an empty school or grade is a real
cohort value here, not a missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import school_year_from_path, to_int_id, to_number
from rollbook.operators import add_rank_pair, keep_first, require_valid_keys
from rollbook.plans.common import audited, fresh_store, materialize, upsert_counted
from rollbook.plans import sqltext as q
from rollbook.sources import read_feed
from rollbook.warehouse.audit import LoadResult
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import FACT_TOSCRF

COHORT = ("school_year", "assessment_window", "school_name", "grade")


def window_of_path(path: str = "src_file") -> F.Column:
    """`BOY`, `MOY` or `EOY` from `toscrf/YY-YY/{window}.csv`."""
    w = F.regexp_extract(F.col(path), r"/([A-Za-z]+)\.csv$", 1)
    return F.when(w != "", w)


def toscrf_batch(raw: DataFrame) -> DataFrame:
    """Rows with a descriptive term and an integer id, first per (id, year,
    window) in input order, ranked on the index score."""
    rows = raw.where(F.col("descriptive_term").isNotNull() & (F.col("descriptive_term") != "")).select(
        to_int_id("id").alias("local_id"),
        school_year_from_path("src_file").alias("school_year"),
        window_of_path().alias("assessment_window"),
        "school_name", "grade", "form", "test_date",
        to_number("raw_score").alias("raw_score"),
        "age", "age_equivalent", "grade_equivalent",
        to_number("percentile_rank").alias("percentile_rank"),
        to_number("index_score").alias("index_score"),
        "descriptive_term", "src_file", "src_line",
    ).where(F.col("local_id").isNotNull())
    first = keep_first(rows, ["local_id", "school_year", "assessment_window"])
    ranked = add_rank_pair(first, "index_score", list(COHORT))
    return ranked.select(*FACT_TOSCRF.column_names)


def load_toscrf(store: TableStore, raw: DataFrame, raise_on_failure: bool = True) -> LoadResult:
    """Upsert `fact_toscrf` by (local_id, school_year, assessment_window)."""
    def steps() -> int:
        batch = materialize(toscrf_batch(raw))
        rows = require_valid_keys(batch, FACT_TOSCRF.key, FACT_TOSCRF.name)
        return upsert_counted(store, FACT_TOSCRF, batch, rows)

    return audited(store, "toscrf", steps, raise_on_failure)


def toscrf_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading-fluency fact after a load into an empty warehouse."""
    store = fresh_store(spark, "toscrf")
    load_toscrf(store, read_feed(spark, data_dir, "toscrf_scores"))
    return store.read(FACT_TOSCRF)


# The reading-fluency fact as plain SQL.
TOSCRF_SQL = f"""
WITH typed AS (
  SELECT {q.int_id('id')} AS local_id, {q.year_of_path('src_file')} AS school_year,
    nullif(regexp_extract(src_file, '/([A-Za-z]+)\\.csv$', 1), '') AS assessment_window,
    school_name, grade, form, test_date, {q.number('raw_score')} AS raw_score, age, age_equivalent,
    grade_equivalent, {q.number('percentile_rank')} AS percentile_rank,
    {q.number('index_score')} AS index_score, descriptive_term, src_file, src_line
  FROM toscrf_scores WHERE descriptive_term IS NOT NULL AND descriptive_term <> ''
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY local_id, school_year, assessment_window
                                 ORDER BY src_file, src_line) AS _rn
    FROM typed WHERE local_id IS NOT NULL
  ) WHERE _rn = 1
)
SELECT {", ".join(FACT_TOSCRF.column_names)} FROM (
  SELECT *, {q.rank_pair('index_score', list(COHORT), 'class_rank', 'quartile')} FROM kept
)
"""
