"""Data-quality operators: key checks, reject accounting, batch profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.session import fresh_folder


class KeyViolation(ValueError):
    """A batch breaks its table's key; raised before anything is written."""


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def key_violations(
    df: DataFrame,
    key: Sequence[str],
    student_col: str | None = None,
    students: DataFrame | None = None,
    student_key: str = "local_id",
) -> DataFrame:
    """Counts of rule breaks as rows `(rule, violations)`.

    null_key: rows with any key column NULL. duplicate_key: rows in non-NULL
    key groups holding more than one row, all of them counted.
    orphan_student (when a student column and the student table are given):
    rows whose non-NULL student is absent from `students`.
    """
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    null_key = _any_null(key)
    counts = groups.agg(
        F.coalesce(F.sum(F.when(null_key, F.col("_n"))), F.lit(0)).alias("null_key"),
        F.coalesce(
            F.sum(F.when(~null_key & (F.col("_n") > 1), F.col("_n"))), F.lit(0)
        ).alias("duplicate_key"),
    )
    rules = ["null_key", "duplicate_key"]
    if student_col is not None and students is not None:
        known = students.select(F.col(student_key).alias("_sk")).where(F.col("_sk").isNotNull())
        orphans = (
            df.where(F.col(student_col).isNotNull())
            .join(known, F.col(student_col) == F.col("_sk"), "left_anti")
            .agg(F.count(F.lit(1)).alias("orphan_student"))
        )
        counts = counts.unionByName(orphans, allowMissingColumns=True).agg(
            *[F.max(r).alias(r) for r in [*rules, "orphan_student"]]
        )
        rules.append("orphan_student")
    stack = ", ".join(f"'{r}', cast(coalesce({r}, 0) as bigint)" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)")


def rule_violations(
    df: DataFrame,
    key: Sequence[str] = (),
    required: Sequence[str] = (),
    known: Mapping[str, tuple[str, DataFrame]] | None = None,
) -> DataFrame:
    """Rows that break each rule that applies, as rows `(rule, violations)`, zeros included.

    null_key and duplicate_key, with a key: rows with any key column NULL, and
    rows whose key without NULLs is held by several. missing_value, with
    `required` columns: rows where any of them is NULL. `known` maps further
    rules to a column and the one-column table of its known values: rows with
    another value, not NULL.

    The table is read once, for all rules together.
    """
    flags = {"missing_value": _any_null(required)} if required else {}
    for n, (rule, (column, values)) in enumerate((known or {}).items()):
        marked = values.toDF(f"_value{n}").where(F.col(f"_value{n}").isNotNull()).distinct().withColumn(f"_known{n}", F.lit(True))
        df = df.join(marked, df[column] == marked[f"_value{n}"], "left")
        flags[rule] = df[column].isNotNull() & F.col(f"_known{n}").isNull()
    counts = [F.count_if(flag).alias(rule) for rule, flag in flags.items()]
    if key:
        # Rows are counted by key first, so that one pass serves keys and flags.
        null_key = _any_null(key)
        groups = df.groupBy(*key).agg(F.count("*").alias("_rows"), *counts)
        of_keys = {"null_key": null_key, "duplicate_key": ~null_key & (F.col("_rows") > 1)}
        totals = groups.agg(
            *(F.sum(F.when(broken, F.col("_rows"))).alias(rule) for rule, broken in of_keys.items()), *(F.sum(r).alias(r) for r in flags)
        )
        rules = [*of_keys, *flags]
    else:
        totals, rules = df.agg(*counts), list(flags)
    each = F.array(*(F.struct(F.lit(r).alias("rule"), F.coalesce(r, F.lit(0)).cast("bigint").alias("violations")) for r in rules))
    return totals.select(F.inline(each))


def require_valid_keys(df: DataFrame, key: Sequence[str], table: str, shown: int = 10) -> int:
    """Raise `KeyViolation` when the batch has a NULL or repeated key;
    otherwise return the batch's row count.

    The error shows the first `shown` offending keys and names a Parquet
    folder that lists them all with their row counts (column `_n`).

    One aggregate job counts rows and violations together; offending keys
    are only fetched when there are some.
    """
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    bad = _any_null(key) | (F.col("_n") > 1)
    totals = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.count_if(bad).alias("bad_groups"),
    ).first()
    if totals["bad_groups"]:
        folder = fresh_folder(df.sparkSession, f"key-violations-{table}")
        groups.where(bad).write.parquet(folder)
        rows = df.sparkSession.read.parquet(folder).limit(shown).collect()
        named = "; ".join(
            "(" + ", ".join(f"{k}={r[k]!r}" for k in key) + f") x{r['_n']}" for r in rows
        )
        raise KeyViolation(
            f"{table}: {totals['bad_groups']} null or repeated keys ({', '.join(key)}), all in {folder}: {named}"
        )
    return int(totals["rows"])


def reject_counts(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]],
    dedup_key: Sequence[str],
    dedup_rule: str = "duplicate",
) -> DataFrame:
    """Rows removed by each cleaning rule, each counted on the survivors of
    the rules before it, as rows `(step, rule, removed)`.

    `rules` lists `(name, removes_row)` conditions in order; the last step
    drops all but one row per `dedup_key`. A step-0 row `kept` holds the
    survivors, so removed plus kept equals the input row count.
    """
    step = F.lit(0)
    for i, (_, cond) in reversed(list(enumerate(rules, start=1))):
        step = F.when(F.coalesce(cond, F.lit(False)), F.lit(i)).otherwise(step)
    labelled = df.withColumn("_step", step)
    by_rule = labelled.where(F.col("_step") > 0).groupBy(F.col("_step").alias("step")).agg(
        F.count(F.lit(1)).alias("removed")
    )
    survivors = labelled.where(F.col("_step") == 0)
    groups = survivors.groupBy(*dedup_key).agg(F.count(F.lit(1)).alias("_n"))
    dup_step = len(rules) + 1
    tail = groups.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("dup"),
        F.count(F.lit(1)).alias("kept"),
    ).selectExpr(f"stack(2, {dup_step}, dup, 0, kept) as (step, removed)")
    names = [(0, "kept"), *[(i, n) for i, (n, _) in enumerate(rules, start=1)], (dup_step, dedup_rule)]
    name_df = df.sparkSession.createDataFrame(names, "step int, rule string")
    counts = by_rule.unionByName(tail)
    return (
        name_df.join(counts, "step", "left")
        .select(
            F.col("step").cast("int"),
            "rule",
            F.coalesce(F.col("removed"), F.lit(0)).cast("bigint").alias("removed"),
        )
    )


def profile_batch(
    df: DataFrame,
    feed: str,
    student: Column,
    year: Column,
    grade: Column | None,
    flagged: Column,
) -> DataFrame:
    """One row: rows, distinct non-NULL students and years, the sorted
    distinct non-NULL grades, and the count of rows where `flagged` holds."""
    grades = (
        F.sort_array(F.collect_set(grade.cast("int")))
        if grade is not None
        else F.array().cast("array<int>")
    )
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(student).alias("distinct_students"),
        F.count_distinct(year).alias("distinct_years"),
        grades.alias("grades"),
        F.count_if(F.coalesce(flagged, F.lit(False))).alias("flagged"),
    ).select(F.lit(feed).alias("feed"), "*")


def duplicate_report(df: DataFrame, key: str, values: Column, values_name: str) -> DataFrame:
    """Keys held by two or more rows: `row_count` (all rows, repeats included)
    and the sorted distinct non-NULL `values` of each."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sort_array(F.collect_set(values)).alias(values_name),
        )
        .where(F.col("row_count") > 1)
    )
