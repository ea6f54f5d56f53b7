"""Run one streaming job from the command line.

    python -m rollbook.streaming JOB LANDING_DIR WAREHOUSE_DIR [--once]

JOB is one of: attendance, probes, enrollment, act, windows. The job watches
LANDING_DIR for the feed's Parquet files and keeps its table in
WAREHOUSE_DIR current; progress is checkpointed under
WAREHOUSE_DIR/_checkpoints/JOB, so a restarted job resumes where it
stopped. With --once it processes what has landed and exits.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rollbook.sources import read_feed
from rollbook.streaming import act, attendance, enrollment, probes, watermark
from rollbook.streaming.common import stream_feed
from rollbook.warehouse.store import TableStore

FEEDS = {
    "attendance": "attendance_periods",
    "probes": "acadience_progress",
    "enrollment": "enrollment_stints",
    "act": "act_sittings",
    "windows": "attendance_periods",
}


def main(argv=None) -> int:
    """Run the named streaming job; returns the exit status."""
    p = argparse.ArgumentParser(description="Run a rollbook streaming job.")
    p.add_argument("job", choices=sorted(FEEDS))
    p.add_argument("landing_dir")
    p.add_argument("warehouse_dir")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"rollbook-stream-{args.job}").getOrCreate()
    store = TableStore(spark, args.warehouse_dir)
    stream = stream_feed(spark, args.landing_dir, FEEDS[args.job])
    ckpt = f"{store.root}/_checkpoints/{args.job}"
    now = args.once
    if args.job == "attendance":
        q = attendance.start_attendance_stream(store, stream, ckpt, now)
    elif args.job == "probes":
        q = probes.start_probe_stream(store, stream, ckpt, now)
    elif args.job == "enrollment":
        q = enrollment.start_enrolment_stream(store, stream, ckpt, now)
    elif args.job == "act":
        q = act.start_sitting_stream(store, stream, read_feed(spark, args.landing_dir, "act_crosswalk"), ckpt, now)
    else:
        q = watermark.start_window_counts(store, stream, ckpt, available_now=now)
    q.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
