"""Keep the daily attendance fact current from a stream of period rows.

Each micro-batch is rolled up to student-days and added to the stored days
it touches: counts and sums add, maxima take the greater value. The stored
table is partitioned by the month of the date (a key's date never changes,
so a row never moves), so a micro-batch rewrites only the months it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import daily_attendance
from rollbook.plans.common import fresh_store
from rollbook.streaming.common import batch_tag, run_stream, stream_feed
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import ATTENDANCE_COLUMNS, TableSpec, schema_of

STREAM_FACT = TableSpec(
    "fact_attendance_daily_stream",
    schema_of(ATTENDANCE_COLUMNS + ", month date"),
    key=("local_id", "date"),
    partition_by="month",
    mode="replace",
)
OUTPUT_COLUMNS = [c for c in STREAM_FACT.column_names if c != "month"]
ADDED = ("periods", "absences", "excused_absences", "unexcused_absences", "tardies")
GREATEST = ("school_year", "school_id", "term")
JOB = "attendance"


def add_days(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Stored student-days plus a batch's student-days, key by key."""
    stored = stored.drop("month")
    d = delta.select(
        F.col("local_id").alias("_lid"), F.col("date").alias("_date"),
        *[F.col(c).alias(f"_d_{c}") for c in (*ADDED, *GREATEST)],
    )
    j = stored.join(d, (stored["local_id"] == d["_lid"]) & (stored["date"] == d["_date"]), "full_outer")
    cols = [
        F.coalesce(stored["local_id"], F.col("_lid")).alias("local_id"),
        F.coalesce(stored["date"], F.col("_date")).alias("date"),
    ]
    cols.append(F.trunc(cols[1], "month").alias("month"))
    for c in GREATEST:
        cols.append(F.greatest(stored[c], F.col(f"_d_{c}")).alias(c))
    for c in ADDED:
        cols.append((F.coalesce(stored[c], F.lit(0)) + F.coalesce(F.col(f"_d_{c}"), F.lit(0))).alias(c))
    return j.select(*cols)


def apply_attendance_batch(store: TableStore, batch: DataFrame, batch_id: int, job: str = JOB) -> None:
    """Fold one micro-batch of period rows into the stored daily fact, once."""
    tag = batch_tag(job, batch_id)
    if store.has_tag(STREAM_FACT, tag):
        return
    delta = daily_attendance(batch, per_year=False).withColumn("month", F.trunc("date", "month")).persist()
    months = [r[0] for r in delta.select("month").distinct().collect()]
    if months:
        stored = store.read(STREAM_FACT, months)
        merged = add_days(stored, delta)
        store.replace_partitions(STREAM_FACT, merged, tag=tag)
    delta.unpersist()


def start_attendance_stream(store: TableStore, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Start the job; returns the StreamingQuery."""
    return run_stream(
        stream, lambda df, bid: apply_attendance_batch(store, df, bid), checkpoint, available_now
    )


def attendance_stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily fact after streaming every period row into an empty warehouse."""
    store = fresh_store(spark, "attendance_stream")
    q = start_attendance_stream(store, stream_feed(spark, data_dir, "attendance_periods"),
                                store.root + "/_checkpoints/attendance")
    q.awaitTermination()
    return store.read(STREAM_FACT).select(*OUTPUT_COLUMNS)


# The streamed daily fact as plain SQL: one row per student-day over all rows.
ATTENDANCE_STREAM_SQL = """
SELECT CAST(suniq AS BIGINT) AS local_id, ddate AS date, CAST(max(school_year) AS INTEGER) AS school_year,
  CAST(max(trkuniq) AS BIGINT) AS school_id, CAST(max(termnum) AS INTEGER) AS term,
  CAST(count(*) AS INTEGER) AS periods, CAST(count(*) FILTER (WHERE inclass = 0) AS INTEGER) AS absences,
  CAST(sum(excused_absence_flag) AS INTEGER) AS excused_absences,
  CAST(sum(unexcused_absence_flag) AS INTEGER) AS unexcused_absences,
  CAST(sum(istardy) AS INTEGER) AS tardies
FROM attendance_periods WHERE suniq IS NOT NULL AND ddate IS NOT NULL
GROUP BY suniq, ddate
"""
