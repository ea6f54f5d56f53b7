"""Extracts from the source databases' views and table functions.

The extract functions take a `reader` (view name to DataFrame), so the
same projection and filters run against a JDBC source, where Spark pushes
them into the database query, or against landed Parquet copies of the
views, where they are pushed into the file scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.landed import read_feed

Reader = Callable[[str], DataFrame]

WIDA_ASSESSMENT = "WIDA ACCESS"

HOMEROOM_COLUMNS = (
    "student_id", "ssid", "schoolc", "abbrev", "course", "teacher_last_name", "teacher_first_name",
)


def jdbc_reader(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
    query_timeout: int = 30,
) -> Reader:
    """Read views and tables of one database through Spark's JDBC source."""
    props = dict(properties or {})

    def read(name: str) -> DataFrame:
        r = (
            spark.read.format("jdbc")
            .option("url", url)
            .option("dbtable", name)
            .option("fetchsize", fetch_size)
            .option("queryTimeout", query_timeout)
        )
        for k, v in props.items():
            r = r.option(k, v)
        return r.load()

    return read


def jdbc_years(
    spark: SparkSession,
    url: str,
    table: str,
    year_column: str,
    years: Sequence[int],
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Backfill read: one JDBC partition (one query) per school year."""
    years = list(years)
    if not years:
        raise ValueError("backfill needs at least one school year")
    predicates = [f"{year_column} = {int(y)}" for y in years]
    return spark.read.jdbc(url, table, predicates=predicates, properties=dict(properties or {}))


def extract_homerooms(reader: Reader, view: str = "homeroom_roster") -> DataFrame:
    """The current homeroom roster, only the columns the load uses."""
    return reader(view).select(*HOMEROOM_COLUMNS)


def extract_attendance(reader: Reader, school_year: int, view: str = "attendance_periods") -> DataFrame:
    """Period attendance of one school year."""
    return reader(view).where(F.col("school_year") == school_year)


def extract_attendance_years(reader: Reader, school_years: Sequence[int], view: str = "attendance_periods") -> DataFrame:
    """Period attendance of several school years in one pushed-down read."""
    years = list(school_years)
    if not years:
        raise ValueError("backfill needs at least one school year")
    return reader(view).where(F.col("school_year").isin(years))


def extract_enrollment(reader: Reader, school_year: int | None = None, view: str = "enrollment_stints") -> DataFrame:
    """Enrolment stints, optionally of one school year."""
    df = reader(view)
    return df if school_year is None else df.where(F.col("schyear") == school_year)


def extract_wida(reader: Reader, view: str = "wida_scores") -> DataFrame:
    """English-proficiency rows of the proficiency assessment only."""
    return reader(view).where(F.col("short_title") == WIDA_ASSESSMENT)


def landed_reader(spark: SparkSession, data_dir: str) -> Reader:
    """Read landed Parquet copies of the source views, by view name."""
    return lambda name: read_feed(spark, data_dir, name)


def source_view_extract(spark: SparkSession, data_dir: str, school_year: int = 2026) -> DataFrame:
    """Run the four source extracts and report rows per extract and year.

    The year parameters and the assessment filter are pushed into the scan
    (PushedFilters on Parquet, the WHERE clause of the query over JDBC).
    """
    reader = landed_reader(spark, data_dir)
    parts = {
        "homerooms": extract_homerooms(reader).select(F.lit(None).cast("int").alias("school_year")),
        "attendance": extract_attendance(reader, school_year).select(F.col("school_year").cast("int")),
        "attendance_backfill": extract_attendance_years(reader, range(2021, 2027)).select(
            F.col("school_year").cast("int")
        ),
        "enrollment": extract_enrollment(reader, school_year).select(F.col("schyear").cast("int").alias("school_year")),
        "wida": extract_wida(reader).select(F.col("year").cast("int").alias("school_year")),
    }
    out = None
    for name, df in parts.items():
        counted = df.groupBy("school_year").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("extract"), "school_year", "rows"
        )
        out = counted if out is None else out.unionByName(counted)
    return out
