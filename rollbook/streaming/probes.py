"""Keep the median-collapsed probe fact current from a stream of probes.

A median can't be updated from running totals, but it can from a histogram: how
often each score was seen in each probe group. A micro-batch adds its counts to
those of its own groups and takes their medians anew. Both tables are split by
a hash of the group, so the work of a batch follows from its own groups, not
from the probes seen before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans.acadience_pm import GROUP, probe_rows
from rollbook.plans.common import fresh_store, materialize
from rollbook.streaming.common import batch_tag, run_stream, stream_feed
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import TableSpec, schema_of

_GROUP_COLUMNS = (
    "ssid bigint, school_year string, assessment_date date, measure string, school_name string, grade string, subject string"
)
BUCKETS = 16

#: How often each score was seen, with the first monitor level beside it and where that stood.
SCORE_COUNTS = TableSpec(
    "stream_probe_score_counts",
    schema_of(f"{_GROUP_COLUMNS}, score_value double, probes bigint, monitor_level double, level_file string, level_line bigint"),
    key=(*GROUP, "score_value"),
    buckets=BUCKETS,
    bucket_by=GROUP,
)
PROBE_FACT = TableSpec(
    "fact_acadience_pm_stream", schema_of(f"{_GROUP_COLUMNS}, monitor_level double, score int"), key=GROUP, buckets=BUCKETS
)
JOB = "probes"


def _first_level(place) -> dict[str, F.Column]:
    """The earliest monitor level that isn't null, and its place."""
    known = F.when(F.col("monitor_level").isNotNull(), place)
    return {name: F.min_by(F.col(name), known) for name in ("monitor_level", "level_file", "level_line")}


def add_counts(counts: DataFrame) -> DataFrame:
    """One row for each group and score, from several with their own counts."""
    levels = _first_level(F.struct("level_file", "level_line"))
    return counts.groupBy(*GROUP, "score_value").agg(
        F.sum("probes").alias("probes"), *(column.alias(name) for name, column in levels.items())
    )


def collapse_counts(counts: DataFrame) -> DataFrame:
    """The median score and first monitor level of each group, as from its single probes."""
    level = _first_level(F.struct("level_file", "level_line"))["monitor_level"]
    median = F.expr("percentile(score_value, 0.5, probes)")
    return counts.groupBy(*GROUP).agg(level.alias("monitor_level"), F.bround(median, 0).cast("int").alias("score"))


def apply_probe_batch(store: TableStore, batch: DataFrame, batch_id: int, job: str = JOB) -> None:
    """Count a micro-batch's probes once, then renew the medians of its groups."""
    tag = batch_tag(job, batch_id)
    one = probe_rows(batch).withColumns({"probes": F.lit(1), "level_file": F.col("src_file"), "level_line": F.col("src_line")})
    new = materialize(store.conform(SCORE_COUNTS, add_counts(one)))
    stored = store.read_beside(SCORE_COUNTS, new)
    if stored is None:
        return
    touched = new.select(*GROUP).distinct()

    def of_touched(counts: DataFrame) -> DataFrame:
        return counts.join(touched, [counts[c].eqNullSafe(touched[c]) for c in GROUP], "left_semi")

    if store.has_tag(SCORE_COUNTS, tag):  # counted before a restart
        counts = of_touched(stored)
    else:
        counts = materialize(add_counts(of_touched(stored).unionByName(new)))
        store.upsert(SCORE_COUNTS, counts, tag=tag)
    store.upsert(PROBE_FACT, collapse_counts(counts))


def start_probe_stream(store: TableStore, stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Start the probe job; returns the StreamingQuery."""
    return run_stream(stream, lambda df, bid: apply_probe_batch(store, df, bid), checkpoint, available_now)


def pm_probe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probe fact after streaming every probe into an empty warehouse."""
    store = fresh_store(spark, "pm_stream")
    q = start_probe_stream(store, stream_feed(spark, data_dir, "acadience_progress"),
                           store.root + "/_checkpoints/probes")
    q.awaitTermination()
    return store.read(PROBE_FACT)
