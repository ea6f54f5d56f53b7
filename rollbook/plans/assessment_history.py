"""Every student's results from all tests in one long table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans import acadience, act, aspire_plus, rise, sis, toscrf, wida
from rollbook.sources import read_feed


class Test(NamedTuple):
    """Where a fact keeps a test's score, its quartile, and the occasion within the year."""

    score: str
    quartile: str | None = None
    occasion: str | None = None


TESTS = {
    "acadience_reading": Test("reading_composite_score", "reading_composite_quartile", "benchmark_period"),
    "acadience_math": Test("math_composite_score", "math_composite_quartile", "benchmark_period"),
    "rise_ela": Test("scale_score", "quartile"),
    "rise_math": Test("scale_score", "quartile"),
    "rise_science": Test("scale_score", "quartile"),
    "rise_writing": Test("writing_score"),
    "aspire_plus": Test("composite_scale_score", "composite_quartile"),
    "act": Test("composite_score", "composite_quartile", "test_date"),
    "toscrf": Test("index_score", "quartile", "assessment_window"),
    "wida": Test("overall"),
}
#: The two student ids, each with the other.
IDS = {"local_id": "ssid", "ssid": "local_id"}


def with_both_ids(rows: DataFrame, students: DataFrame) -> DataFrame:
    """`rows` with local_id and ssid. One that is null or absent comes from the
    student with the other id; the smallest, where several share it."""
    kept = [c for c in rows.columns if c not in IDS]
    own = {name: F.col(name) if name in rows.columns else F.lit(None).cast("bigint") for name in IDS}
    given = [name for name in IDS if name in rows.columns]
    for other in given:
        name = IDS[other]
        known = students.where(F.col(other).isNotNull()).groupBy(other).agg(F.min(name).alias(f"{name}_found"))
        rows = rows.join(known, other, "left")
        own[name] = F.coalesce(own[name], F.col(f"{name}_found"))
    return rows.select(*(column.alias(name) for name, column in own.items()), *kept)


def all_results(facts: Mapping[str, DataFrame], students: DataFrame) -> DataFrame:
    """One row per scored row of each fact, named as in `TESTS`, with the school year's ending year.

    A school year that doesn't end in two digits becomes null.
    """
    text = lambda name: F.col(name) if name else F.lit(None)
    ending = F.when(F.col("school_year").rlike(r"\d\d$"), 2000 + F.substring("school_year", -2, 2).cast("int"))
    history = None
    for source, fact in facts.items():
        test = TESTS[source]
        ids = [F.col(name).cast("bigint").alias(name) for name in IDS if name in fact.columns]
        rows = fact.where(F.col(test.score).isNotNull()).select(
            *ids, ending.alias("school_year"), text(test.occasion).cast("string").alias("occasion"),
            F.col(test.score).cast("double").alias("score"), text(test.quartile).cast("int").alias("quartile"),
        )
        rows = with_both_ids(rows, students).select(
            F.lit(source).alias("source"), "local_id", "ssid", "school_year", "occasion", "score", "quartile"
        )
        history = rows if history is None else history.union(rows)
    return history


def student_assessment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results of every test feed, all sittings of the college entrance test included."""
    feed = lambda name: read_feed(spark, data_dir, name)
    screenings, state = acadience.clean_benchmark(feed("acadience_benchmark")), feed("rise_scores")
    sittings = act.matched_sittings(act.roster_rows(feed("act_sittings"), latest_only=False), feed("act_crosswalk"))
    facts = {f"acadience_{s}": acadience.subject_batch(screenings, spec, s) for s, spec in acadience.SUBJECT_FACTS.items()}
    facts |= {f"rise_{s}": rise.subject_batch(state, s) for s in rise.RANKED_SUBJECTS}
    facts |= {
        "rise_writing": rise.writing_batch(state),
        "aspire_plus": aspire_plus.aspire_batch(feed("aspire_plus_scores")),
        "act": act.act_batch(sittings.where(F.col("school_year").isNotNull())),
        "toscrf": toscrf.toscrf_batch(feed("toscrf_scores")),
        "wida": wida.wida_batch(feed("wida_scores")),
    }
    return all_results(facts, sis.student_batch(feed("student_export")))


_FACT_SQL = {
    "acadience_reading": (acadience.ACADIENCE_READING_SQL, "NULL", "ssid"),
    "acadience_math": (acadience.ACADIENCE_MATH_SQL, "NULL", "ssid"),
    "rise_ela": (rise.RISE_ELA_SQL, "NULL", "ssid"),
    "rise_math": (rise.RISE_MATH_SQL, "NULL", "ssid"),
    "rise_science": (rise.RISE_SCIENCE_SQL, "NULL", "ssid"),
    "rise_writing": (rise.RISE_WRITING_SQL, "NULL", "ssid"),
    "aspire_plus": (aspire_plus.ASPIRE_PLUS_SQL, "local_id", "ssid"),
    "act": (act.ACT_HISTORY_SQL, "NULL", "ssid"),
    "toscrf": (toscrf.TOSCRF_SQL, "local_id", "NULL"),
    "wida": (wida.WIDA_SQL, "local_id", "NULL"),
}
_ROWS_SQL = "\nUNION ALL ".join(
    f"SELECT '{source}' AS source, {local_id}::BIGINT AS l, {ssid}::BIGINT AS s, school_year AS y, "
    f"{TESTS[source].occasion or 'NULL'}::VARCHAR AS occasion, {TESTS[source].score}::DOUBLE AS score, {TESTS[source].quartile or 'NULL'}::INTEGER AS quartile FROM ({sql})"
    for source, (sql, local_id, ssid) in _FACT_SQL.items()
)

# The history as plain SQL over the landed feeds.
ASSESSMENT_HISTORY_SQL = f"""
WITH student AS (SELECT local_id, ssid FROM ({sis.STUDENT_DIMENSION_SQL})), result AS ({_ROWS_SQL})
SELECT source, coalesce(l, (SELECT min(local_id) FROM student WHERE ssid = s)) AS local_id,
  coalesce(s, (SELECT min(ssid) FROM student WHERE local_id = l)) AS ssid,
  CASE WHEN regexp_matches(y, '[0-9][0-9]$') THEN 2000 + right(y, 2)::INTEGER END AS school_year, occasion, score, quartile
FROM result WHERE score IS NOT NULL
"""
