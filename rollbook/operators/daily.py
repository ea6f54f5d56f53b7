"""Year-scoped daily attendance rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.rollup import daily_attendance


def daily_attendance_for_year(periods: DataFrame, school_year: int, drop_null_keys: bool = False) -> DataFrame:
    """Student-days of one school year, NULL keys kept unless asked, so that
    a key check can count them."""
    return daily_attendance(periods.where(F.col("school_year") == school_year), drop_null_keys=drop_null_keys)
