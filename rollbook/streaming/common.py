"""Stream sources and the run helper shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def stream_feed(
    spark: SparkSession,
    folder: str,
    name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of a landed feed.

    With `name`, every landing of that feed in `folder` is read:
    `{name}.parquet` and any `{name}.{label}.parquet`, each a file or a folder
    of part files. Without it every Parquet file in `folder` is. The schema
    comes from what is already there. A file is read once by its path, so
    each landing needs a label of its own.
    """
    path = f"{folder.rstrip('/')}/{name}{{,.*}}.parquet" if name else folder
    schema = spark.read.option("pathGlobFilter", "*.parquet").parquet(path).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_tag(job: str, batch_id: int) -> str:
    """Commit tag naming one micro-batch of one job."""
    return f"{job}.b{batch_id}"


def run_stream(
    stream: DataFrame,
    apply: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start `apply` on every micro-batch, checkpointing progress in `checkpoint`.

    With `available_now` the query processes what is there and stops, which
    suits scheduled runs; otherwise it keeps running until stopped.
    """
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="30 seconds")
    return writer.start()
