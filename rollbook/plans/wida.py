"""English-proficiency scores (long form) to the proficiency fact (wide)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import is_number_text, school_year_from_end_year, to_number
from rollbook.operators import pivot_first, require_valid_keys
from rollbook.plans.common import audited, fresh_store, materialize, upsert_counted
from rollbook.plans import sqltext as q
from rollbook.sources import read_feed
from rollbook.warehouse.audit import LoadResult
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import FACT_WIDA, WIDA_DOMAINS

ASSESSMENT = "WIDA ACCESS"
TITLE_PREFIX = "Proficiency Level - "


def domain_titles(domains: Sequence[str] = WIDA_DOMAINS) -> dict[str, str]:
    """`{title: column}` for each proficiency domain."""
    return {f"{TITLE_PREFIX}{d}": d.lower() for d in domains}


def valid_scores(scores: DataFrame, domains: Sequence[str] = WIDA_DOMAINS) -> DataFrame:
    """Rows that can hold a domain score: the right assessment and title, a
    student and year, and a numeric score. Filtering before dedup makes the
    first *valid* score win."""
    return scores.where(
        (F.col("short_title") == ASSESSMENT)
        & F.col("title").isin(list(domain_titles(domains)))
        & F.col("student_id").isNotNull()
        & F.col("year").isNotNull()
        & is_number_text("score")
    )


def wida_batch(scores: DataFrame, domains: Sequence[str] = WIDA_DOMAINS) -> DataFrame:
    """One row per student and year, one column per domain: the score of the
    domain's row with the lowest score id."""
    wide = pivot_first(
        valid_scores(scores, domains),
        ["student_id", "year"],
        "title",
        domain_titles(domains),
        to_number("score"),
        F.col("score_id"),
    )
    return wide.select(
        F.col("student_id").cast("bigint").alias("local_id"),
        school_year_from_end_year("year").alias("school_year"),
        *[d.lower() for d in domains],
    )


def seen_domains(scores: DataFrame, domains: Sequence[str] = WIDA_DOMAINS) -> list[str]:
    """Domains with at least one valid score in the batch (one small aggregate)."""
    titles = domain_titles(domains)
    row = valid_scores(scores, domains).agg(
        *[F.max(F.when(F.col("title") == t, 1)).alias(c) for t, c in titles.items()]
    ).first()
    return [d for d in domains if row[d.lower()] is not None]


def load_wida(
    store: TableStore, scores: DataFrame, domains: Sequence[str] = WIDA_DOMAINS,
    raise_on_failure: bool = True,
) -> LoadResult:
    """Upsert the proficiency fact. Domains absent from the batch are left
    out of it, so their stored values stay."""
    def steps() -> int:
        present = seen_domains(scores, domains)
        if not present:
            return 0
        batch = materialize(wida_batch(scores, present))
        rows = require_valid_keys(batch, FACT_WIDA.key, FACT_WIDA.name)
        return upsert_counted(store, FACT_WIDA, batch, rows)

    return audited(store, "wida", steps, raise_on_failure)


def wida_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The proficiency fact after a load into an empty warehouse."""
    store = fresh_store(spark, "wida")
    load_wida(store, read_feed(spark, data_dir, "wida_scores"))
    return store.read(FACT_WIDA)


def wida_pivot_sql(where: str, domains=WIDA_DOMAINS) -> str:
    """Plain-SQL pivot of valid domain scores of rows matching `where`."""
    cols = ", ".join(
        f"arg_min({q.number('score')}, score_id) FILTER (WHERE title = '{TITLE_PREFIX}{d}') AS {d.lower()}"
        for d in domains
    )
    titles = ", ".join(f"'{TITLE_PREFIX}{d}'" for d in domains)
    return f"""
SELECT CAST(student_id AS BIGINT) AS local_id, {q.school_year_from_end('year')} AS school_year, {cols}
FROM wida_scores
WHERE short_title = '{ASSESSMENT}' AND title IN ({titles}) AND student_id IS NOT NULL
  AND year IS NOT NULL AND regexp_matches(trim(score), '{q.NUMBER_RE}') AND ({where})
GROUP BY student_id, year
"""


# The English-proficiency fact as plain SQL.
WIDA_SQL = wida_pivot_sql("true")
