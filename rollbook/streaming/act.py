"""Ingest college-entrance roster files as they land.

Each micro-batch matches state ids from the crosswalk (a static table),
quarantines rows with unreadable test dates, and keeps the first row per
(act id, test date) in input order across everything seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import school_year_from_month, to_int_id
from rollbook.operators import keep_first
from rollbook.plans.act import PREAMBLE_LINES, crosswalk_ids
from rollbook.plans import sqltext as q
from rollbook.plans.common import fresh_store, utc_now
from rollbook.sources import read_feed
from rollbook.streaming.common import batch_tag, run_stream, stream_feed
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import ACT_QUARANTINE, TableSpec, schema_of

SITTINGS = TableSpec(
    "act_sittings_stream",
    schema_of(
        "act_id string, test_date string, ssid bigint, school_year string, school_org_number int, "
        "composite_score int, src_file string, src_line bigint"
    ),
    key=("act_id", "test_date"),
    buckets=8,
)
OUTPUT_COLUMNS = ("act_id", "test_date", "ssid", "school_year", "school_org_number", "composite_score")
JOB = "act"


def apply_sitting_batch(store: TableStore, batch: DataFrame, crosswalk: DataFrame, batch_id: int, job: str = JOB) -> None:
    """Fold one micro-batch of roster rows into the sittings table, once."""
    tag = batch_tag(job, batch_id)
    if store.has_tag(SITTINGS, tag):
        return
    rows = batch.where(F.col("src_line") > PREAMBLE_LINES)
    ids = crosswalk_ids(crosswalk)
    typed = rows.join(ids, rows["act_id"] == ids["id_act"], "left").select(
        "act_id", "test_date", "ssid",
        school_year_from_month("test_date").alias("school_year"),
        to_int_id("school_org_number", "int").alias("school_org_number"),
        to_int_id("act_composite_score", "int").alias("composite_score"),
        "src_file", "src_line",
    ).persist()
    bad = typed.where(F.col("school_year").isNull())
    if not store.has_tag(ACT_QUARANTINE, tag):
        store.append(ACT_QUARANTINE, bad.select(
            "src_file", "src_line", "act_id", "test_date",
            F.lit("unreadable test_date").alias("reason"),
            F.lit(utc_now()).cast("timestamp").alias("quarantined_at"),
        ), tag=tag)
    good = store.conform(SITTINGS, typed.where(F.col("school_year").isNotNull()))
    beside = store.read_beside(SITTINGS, good)
    if beside is not None:
        stored = beside.join(good.select("act_id", "test_date").distinct(), ["act_id", "test_date"], "left_semi")
        store.upsert(SITTINGS, keep_first(stored.unionByName(good), ["act_id", "test_date"]), tag=tag)
    typed.unpersist()


def start_sitting_stream(store: TableStore, stream: DataFrame, crosswalk: DataFrame, checkpoint: str,
                         available_now: bool = True):
    """Start the roster job; returns the StreamingQuery."""
    return run_stream(
        stream, lambda df, bid: apply_sitting_batch(store, df, crosswalk, bid), checkpoint, available_now
    )


def act_sitting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sittings after streaming every roster row into an empty warehouse."""
    store = fresh_store(spark, "act_stream")
    q = start_sitting_stream(store, stream_feed(spark, data_dir, "act_sittings"),
                             read_feed(spark, data_dir, "act_crosswalk"), store.root + "/_checkpoints/act")
    q.awaitTermination()
    return store.read(SITTINGS).select(*OUTPUT_COLUMNS)


# Streamed sittings as plain SQL.
ACT_STREAM_SQL = f"""
WITH cw AS (
  SELECT id_act, CASE WHEN regexp_matches(trim(id_stateassign), '{q.NUMBER_RE}')
      AND TRY_CAST(trim(id_stateassign) AS DECIMAL(38,10)) = floor(TRY_CAST(trim(id_stateassign) AS DECIMAL(38,10)))
      THEN CAST(TRY_CAST(trim(id_stateassign) AS DECIMAL(38,10)) AS BIGINT) END AS ssid
  FROM (SELECT *, row_number() OVER (PARTITION BY id_act ORDER BY src_file, src_line) AS rn
        FROM act_crosswalk WHERE id_stateassign IS NOT NULL) WHERE rn = 1
),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY act_id, test_date ORDER BY src_file, src_line) AS rn
    FROM act_sittings
    WHERE src_line > 3 AND regexp_matches(trim(test_date), '{q.MONTHS_RE}')
  ) WHERE rn = 1
)
SELECT s.act_id, s.test_date, cw.ssid, {q.school_year_from_month('s.test_date')} AS school_year,
  {q.int_id('s.school_org_number', 'INTEGER')} AS school_org_number,
  {q.int_id('s.act_composite_score', 'INTEGER')} AS composite_score
FROM s LEFT JOIN cw ON s.act_id = cw.id_act
"""
