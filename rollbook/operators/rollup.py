"""Aggregations that collapse repeated measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_attendance(
    periods: DataFrame, drop_null_keys: bool = True, per_year: bool = True
) -> DataFrame:
    """Class-period attendance rows to one row per student and day.

    With `per_year` each school year is rolled up on its own, so a day filed
    under two years gives one row in each; otherwise a day is one row whose
    school_year is the greatest it was filed under.

    school_year, term and school_id (a track id) are the day's maxima;
    periods counts every row, repeats included; absences counts rows with
    `inclass = 0` (a NULL `inclass` is not an absence); the three flags are
    summed. All aggregates combine map-side, so a student holding many rows
    is pre-summed before the shuffle.
    """
    if drop_null_keys:
        periods = periods.where(F.col("suniq").isNotNull() & F.col("ddate").isNotNull())
    keys = [F.col("suniq").cast("bigint").alias("local_id"), F.col("ddate").alias("date")]
    if per_year:
        keys.append(F.col("school_year").alias("_year"))
    return periods.groupBy(*keys).agg(
        F.max("school_year").cast("int").alias("school_year"),
        F.max("trkuniq").cast("bigint").alias("school_id"),
        F.max("termnum").cast("int").alias("term"),
        F.count(F.lit(1)).cast("int").alias("periods"),
        F.count_if(F.col("inclass") == 0).cast("int").alias("absences"),
        F.sum("excused_absence_flag").cast("int").alias("excused_absences"),
        F.sum("unexcused_absence_flag").cast("int").alias("unexcused_absences"),
        F.sum("istardy").cast("int").alias("tardies"),
    ).select(
        "local_id", "date", "school_year", "school_id", "term", "periods",
        "absences", "excused_absences", "unexcused_absences", "tardies",
    )


def median_collapse(
    df: DataFrame,
    group: Sequence[str],
    score: Column | str,
    first_non_null: dict[str, Column] | None = None,
    order: Sequence[str] = ("src_file", "src_line"),
) -> DataFrame:
    """One row per group: the exact median of `score` (mean of the middle two
    when even, NULL when no value), rounded half to even to an int, plus for
    each `{name: column}` in `first_non_null` the first non-NULL value in
    input order. NULL group keys form groups of their own.
    """
    s = F.col(score) if isinstance(score, str) else score
    aggs = [F.bround(F.median(s), 0).cast("int").alias("score")]
    when_ordered = F.struct(*[F.col(c) for c in order])
    for name, c in (first_non_null or {}).items():
        aggs.append(F.min_by(c, F.when(c.isNotNull(), when_ordered)).alias(name))
    return df.groupBy(*group).agg(*aggs)
