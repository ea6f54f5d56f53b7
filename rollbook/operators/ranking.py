"""Class rank and quartile of a score within a cohort.

`class_rank` is the competition rank, highest score first (100, 90, 90, 70
rank 1, 2, 2, 4). `quartile` cuts the tie-averaged descending percentile at
.25/.5/.75 (right-closed) into 4, 3, 2, 1: with `rank` the competition rank,
`at_least` the rows scoring at least as high and `n` the scored rows,
t = 2 * (rank + at_least) gives 4 when t <= n, 3 when t <= 2n, 2 when
t <= 3n, else 1. A NULL score or NULL cohort key gives NULL for both.

Plan: both values depend only on the cohort's score histogram, so rows are
first counted per (cohort, score) with map-side combining, the cumulative
counts are windowed over that much smaller table (one sort per cohort's
*distinct* scores, not its rows), and the result is joined back on
(cohort, score). A cohort holding a large share of the rows never has to be
sorted inside one task; AQE broadcasts the histogram when it is small and
splits skewed join partitions when it is not.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_table(df: DataFrame, score: str, cohort: Sequence[str], rows: Column | None = None) -> DataFrame:
    """Rank and quartile of each (cohort, score); `rows` counts the rows of a group."""
    valid = F.col(score).isNotNull()
    for c in cohort:
        valid = valid & F.col(c).isNotNull()
    counted = F.count(F.lit(1)) if rows is None else rows
    hist = df.where(valid).groupBy(*cohort, score).agg(counted.alias("_at"))
    by_cohort = Window.partitionBy(*cohort)
    higher_first = by_cohort.orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    higher = F.coalesce(F.sum("_at").over(higher_first), F.lit(0))
    hist = hist.withColumn("_higher", higher).withColumn("_n", F.sum("_at").over(by_cohort))
    rank = F.col("_higher") + 1
    t = 2 * (rank + F.col("_higher") + F.col("_at"))
    n = F.col("_n")
    quartile = (
        F.when(t <= n, 4).when(t <= 2 * n, 3).when(t <= 3 * n, 2).otherwise(1)
    )
    return hist.select(*cohort, score, rank.cast("int").alias("_rank"), quartile.cast("int").alias("_quartile"))


def add_rank_pair(
    df: DataFrame,
    score: str,
    cohort: Sequence[str],
    rank_col: str = "class_rank",
    quartile_col: str = "quartile",
) -> DataFrame:
    """Add `rank_col` and `quartile_col` for `score` within `cohort`."""
    keys = [*cohort, score]
    table = _rank_table(df, score, cohort).select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col("_rank").alias(rank_col),
        F.col("_quartile").alias(quartile_col),
    )
    cond = [df[k] == table[f"_key{i}"] for i, k in enumerate(keys)]
    joined = df.join(table, on=cond, how="left")
    return joined.select(*[df[c] for c in df.columns], table[rank_col], table[quartile_col])


def add_rank_pairs(
    df: DataFrame,
    scores: Mapping[str, str],
    cohort: Sequence[str],
) -> DataFrame:
    """Rank several scores in one cohort: `{prefix: score_col}` adds
    `{prefix}class_rank` and `{prefix}quartile` for each score present.

    Rows with the same cohort and scores have the same ranks, so these
    combinations are counted once, stacked to (measure, cohort, score), ranked
    with one join, and joined back to the rows, whatever the number of scores.
    """
    columns = set(df.columns)
    present = {p: s for p, s in scores.items() if s in columns}
    if len(present) <= 1:
        for prefix, score in present.items():
            df = add_rank_pair(df, score, cohort, f"{prefix}class_rank", f"{prefix}quartile")
        return df
    keys = list(dict.fromkeys([*cohort, *present.values()]))
    combinations = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(p).alias("_measure"), F.col(s).cast("double").alias("_score"))
                for p, s in present.items()
            ]
        )
    )
    long = combinations.select(*keys, "_rows", stacked.alias("_cell")).select(*keys, "_rows", "_cell.*")
    table = _rank_table(long, "_score", [*cohort, "_measure"], F.sum("_rows"))
    added = [(f"{p}{name}", p, value) for p in present for name, value in (("class_rank", "_rank"), ("quartile", "_quartile"))]
    ranks = (
        long.join(table, [*cohort, "_measure", "_score"])
        .groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)])
        .agg(*[F.max(F.when(F.col("_measure") == p, F.col(value))).alias(name) for name, p, value in added])
    )
    cond = [df[k].eqNullSafe(ranks[f"_key{i}"]) for i, k in enumerate(keys)]
    return df.join(ranks, on=cond, how="left").select(*[df[c] for c in df.columns], *[ranks[name] for name, _, _ in added])
