"""Append a warehouse table to a relational database in batches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    connections: int = 8,
    column_types: str | None = None,
) -> None:
    """Append `df` to `table` with multi-row batches of `batch_size`.

    `connections` caps how many tasks write at once, so the database sees a
    bounded number of sessions however large the cluster is.
    `column_types` (for example `name VARCHAR(64)`) sets column types when
    the table is created.
    """
    w = df.coalesce(connections).write.mode("append").option("batchsize", batch_size)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=dict(properties or {}))
