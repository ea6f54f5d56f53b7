"""Landed feed tables.

Each nightly feed lands as one Parquet table named after the feed. File
feeds keep every cell as text and carry `src_file` and `src_line`, the row's
position in its landed file, which defines input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = (
    "student_export", "homeroom_roster", "attendance_periods", "enrollment_stints",
    "wida_scores", "acadience_benchmark", "acadience_progress", "act_sittings",
    "act_crosswalk", "aspire_plus_scores", "rise_scores", "toscrf_scores",
)


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed feed `name` from `data_dir` (`{data_dir}/{name}.parquet`)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
