"""Where jobs keep their working files.

Jobs that need a fresh warehouse or lineage-cutting scratch space use the
shared folder the cluster names in `spark.checkpoint.dir`, never a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from rollbook.warehouse.store import new_stamp


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the checkpoint root for one run of `purpose`."""
    return f"{checkpoint_root(spark)}/rollbook/{purpose}-{new_stamp()}-{uuid.uuid4().hex[:6]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at the session's setting
    when the context has none yet (the setting may be made after start-up)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
