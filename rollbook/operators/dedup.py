"""Keep-first deduplication in input order.

A DataFrame has no row order, so "first" is always made explicit: the feeds
carry their landed position (`src_file`, `src_line`) and every keep-first
names the columns that order it.

The operator is an aggregate, not a `row_number` window: Spark combines each
key map-side before the shuffle, so a key holding a large share of the rows
costs one row per map task instead of one giant sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUT_ORDER = ("src_file", "src_line")


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str] = INPUT_ORDER,
) -> DataFrame:
    """One whole row per key: the one smallest in `order`.

    NULL keys form one group, as equal keys do. Rows tied in `order` must be
    exact copies for the result to be deterministic; the landed feeds promise
    this for (`src_file`, `src_line`).
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    first = F.min_by(row, F.struct(*_as_cols(order)))
    return df.groupBy(*keys).agg(first.alias("_first")).select("_first.*")


def keep_first_by_priority(
    df: DataFrame,
    keys: Sequence[str],
    priority: Column | str,
    order: Sequence[Column | str] = INPUT_ORDER,
) -> DataFrame:
    """One row per key: lowest `priority` first with NULLs last, then `order`."""
    p = F.col(priority) if isinstance(priority, str) else priority
    return keep_first(df, keys, [p.isNull(), p, *_as_cols(order)])


def keep_latest_per(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """`key` and the given columns of each key's row that is greatest in `order`.

    The columns come from one row: a NULL there stays NULL, whatever earlier
    rows hold.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order))
    return df.groupBy(key).agg(latest.alias("_latest")).select(key, *(F.col("_latest")[c].alias(c) for c in columns))
