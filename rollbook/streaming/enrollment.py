"""Keep each student's current enrolment from a stream of stints.

The current stint is the greatest by (school year, entry date, row year,
track), later columns breaking any remaining tie. Taking the greater of
the stored and the incoming candidate is idempotent, so replaying a batch
cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.common import fresh_store
from rollbook.streaming.common import batch_tag, run_stream, stream_feed
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import TableSpec, schema_of

CURRENT_ENROLMENT = TableSpec(
    "current_enrollment",
    schema_of(
        "local_id bigint, school_year int, school_code string, grade int, student_status string, "
        "is_projected boolean, exit_date date, active boolean, entry_date date, row_student_year int, "
        "track_id bigint"
    ),
    key=("local_id",),
    buckets=8,
)
OUTPUT_COLUMNS = (
    "local_id", "school_year", "school_code", "grade", "student_status", "is_projected", "exit_date", "active",
)
RANK_ORDER = (
    "school_year", "entry_date", "row_student_year", "track_id",
    "school_code", "grade", "student_status", "is_projected", "exit_date", "active",
)
JOB = "enrollment"


def candidates(stints: DataFrame) -> DataFrame:
    """Stints shaped as current-enrolment rows with their ordering columns."""
    return stints.select(
        F.col("student_id").cast("bigint").alias("local_id"),
        F.col("schyear").cast("int").alias("school_year"),
        F.col("schoolc").alias("school_code"),
        F.col("graden").cast("int").alias("grade"),
        F.col("stustatc").alias("student_status"),
        "is_projected",
        F.col("xdate").alias("exit_date"),
        F.col("exitc").isNull().alias("active"),
        F.col("edate").alias("entry_date"),
        F.col("row_student_year").cast("int"),
        F.col("trkuniq").cast("bigint").alias("track_id"),
    ).where(F.col("local_id").isNotNull())


def latest_per_student(rows: DataFrame) -> DataFrame:
    """The greatest stint per student by the ranking order."""
    cols = CURRENT_ENROLMENT.column_names
    best = F.max_by(F.struct(*cols), F.struct(*RANK_ORDER))
    return rows.groupBy("local_id").agg(best.alias("_b")).select("_b.*")


def apply_enrolment_batch(store: TableStore, batch: DataFrame, batch_id: int, job: str = JOB) -> None:
    """Fold one micro-batch of stints into the current enrolment, once."""
    tag = batch_tag(job, batch_id)
    if store.has_tag(CURRENT_ENROLMENT, tag):
        return
    incoming = store.conform(CURRENT_ENROLMENT, latest_per_student(candidates(batch)))
    stored = store.read_beside(CURRENT_ENROLMENT, incoming)
    if stored is None:
        return
    touched = stored.join(incoming.select("local_id"), "local_id", "left_semi")
    store.upsert(CURRENT_ENROLMENT, latest_per_student(touched.unionByName(incoming)), tag=tag)


def start_enrolment_stream(store: TableStore, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Start the enrolment job; returns the StreamingQuery."""
    return run_stream(stream, lambda df, bid: apply_enrolment_batch(store, df, bid), checkpoint, available_now)


def enrollment_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's current enrolment after streaming every stint."""
    store = fresh_store(spark, "enrollment_stream")
    q = start_enrolment_stream(store, stream_feed(spark, data_dir, "enrollment_stints"),
                               store.root + "/_checkpoints/enrollment")
    q.awaitTermination()
    return store.read(CURRENT_ENROLMENT).select(*OUTPUT_COLUMNS)


# Each student's current enrolment as plain SQL.
CURRENT_ENROLMENT_SQL = """
SELECT CAST(student_id AS BIGINT) AS local_id,
  arg_max_null(struct_pack(school_year := schyear, school_code := schoolc, grade := graden,
      student_status := stustatc, is_projected := is_projected, exit_date := xdate, active := exitc IS NULL),
    (schyear, edate, row_student_year, trkuniq, schoolc, graden, stustatc, is_projected, xdate, exitc IS NULL)) AS b
FROM enrollment_stints WHERE student_id IS NOT NULL GROUP BY student_id
"""
CURRENT_ENROLMENT_SQL = f"""
SELECT local_id, CAST(b.school_year AS INTEGER) AS school_year, b.school_code, CAST(b.grade AS INTEGER) AS grade,
  b.student_status, b.is_projected, b.exit_date, b.active
FROM ({CURRENT_ENROLMENT_SQL})
"""
