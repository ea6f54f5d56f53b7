"""Windowed daily attendance counts that drop rows arriving too late.

Event time is the attendance date. Rows are counted into one-day windows
per track; once the stream has seen dates more than the allowed lateness
past a day, that day's window is final and later rows for it are dropped.
Windows are kept current with update output mode and upserted by
(school_id, date), so every run shows all open and closed days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import TableSpec, schema_of

ALLOWED_LATENESS = "7 days"
WINDOW_COUNTS = TableSpec(
    "attendance_window_counts",
    schema_of("school_id bigint, date date, periods bigint, absences bigint, tardies bigint, attendance_rate double"),
    key=("school_id", "date"),
)


def windowed_counts(stream: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Per track and one-day window: periods, absences, tardies and rate, late rows dropped."""
    events = stream.where(F.col("ddate").isNotNull()).withColumn("event_time", F.col("ddate").cast("timestamp"))
    agg = events.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", "1 day"), F.col("trkuniq")
    ).agg(
        F.count(F.lit(1)).alias("periods"),
        F.count_if(F.col("inclass") == 0).alias("absences"),
        F.sum("istardy").cast("bigint").alias("tardies"),
    )
    return agg.select(
        F.col("trkuniq").cast("bigint").alias("school_id"),
        F.to_date(F.col("window.start")).alias("date"),
        "periods", "absences", "tardies",
        (1 - F.col("absences") / F.col("periods")).alias("attendance_rate"),
    )


def start_window_counts(store: TableStore, stream: DataFrame, checkpoint: str, lateness: str = ALLOWED_LATENESS,
                        available_now: bool = True):
    """Upsert each micro-batch's updated windows (their full counts so far)."""
    writer = (
        windowed_counts(stream, lateness).writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: store.upsert(WINDOW_COUNTS, df))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
