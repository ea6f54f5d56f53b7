"""State summative result files to the ELA, math, science and writing facts.

Files are `rise/{YY-YY}/{subject}{grade}.csv`. Each landed row keeps its
cells as (header, value) pairs because headers differ by subject, grade and
year; the loads name columns by rule from those headers: the summative
prefix `Summative: {Subject} Grade {n} ` is dropped, then the text is
lower-cased with each run of other characters turned into `_`.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions import performance_level, school_year_from_path, to_int_id, to_number
from rollbook.operators import add_rank_pair, keep_first, require_valid_keys
from rollbook.plans.common import audited, fresh_store, materialize, upsert_counted
from rollbook.plans import sqltext as q
from rollbook.sources import read_feed
from rollbook.warehouse.audit import LoadResult
from rollbook.warehouse.store import TableStore
from rollbook.warehouse.tables import (
    FACT_RISE_ELA,
    FACT_RISE_MATH,
    FACT_RISE_SCIENCE,
    FACT_RISE_WRITING,
    RISE_STRANDS,
    WRITING_RUBRIC_TYPES,
    TableSpec,
)

SUBJECT_SPECS = {
    "ela": FACT_RISE_ELA,
    "math": FACT_RISE_MATH,
    "science": FACT_RISE_SCIENCE,
}
RANKED_SUBJECTS = tuple(SUBJECT_SPECS)
COHORT = ("school_year", "school_name", "grade")
KEY = ("ssid", "school_year", "grade")

# Old writing-rubric trait headers and the column suffix each one gets.
WRITING_TRAIT_HEADERS = {
    "Conventions of Standard English": "conventions",
    "Evidence and Elaboration": "evidence_elaboration",
    "Purpose, Focus, and Organization": "purpose_focus_organization",
}


def subject_of_path(path: Column | str) -> Column:
    """`ela`, `math`, `science` or `writing` from `rise/YY-YY/{subject}{grade}.csv`."""
    p = F.col(path) if isinstance(path, str) else path
    s = F.regexp_extract(p, r"^(?:.*/)?rise/[0-9]{2}-[0-9]{2}/([a-z]+)[0-9]+\.csv$", 1)
    return F.when(s != "", s)


def column_name_of_header(header: Column) -> Column:
    """The column a header feeds: summative prefix dropped, lower case,
    runs of other characters as `_`."""
    h = F.regexp_replace(header, r"^Summative: [A-Za-z]+ Grade [0-9]+ ", "")
    h = F.lower(F.regexp_replace(h, r"[^A-Za-z0-9]+", "_"))
    return F.regexp_replace(h, r"^_+|_+$", "")


def _column_name(header: str) -> str:
    """Python twin of `column_name_of_header` for headers known in advance."""
    h = re.sub(r"^Summative: [A-Za-z]+ Grade [0-9]+ ", "", header)
    return re.sub(r"[^a-z0-9]+", "_", h.lower()).strip("_")


def cell(name: str) -> Column:
    """Text of the first cell whose header maps to column `name`, else NULL."""
    place = F.array_position("names", F.lit(name)) - 1
    return F.get("answers", place.cast("int"))["value"]


def with_column_names(raw: DataFrame) -> DataFrame:
    """Add `names`, the columns that the cells of `answers` feed, in their order.

    The rows of a file share its headers, so each header is named once a file,
    not once a cell. That table has a row for each file and is broadcast.
    """
    lists = raw.select(F.col("src_file").alias("_file"), F.col("answers.header").alias("_headers")).distinct()
    headers = lists.select("_file", F.explode("_headers").alias("_header")).distinct()
    named = headers.select("_file", "_header", column_name_of_header(F.col("_header")).alias("_name"))
    named = named.groupBy("_file").agg(F.collect_list(F.struct("_header", "_name")).alias("_named"))
    named = named.select("_file", F.col("_named._header").alias("_headers"), F.col("_named._name").alias("_names"))
    joined = raw.join(F.broadcast(named), F.col("src_file") == F.col("_file"), "left")
    place = lambda header: (F.array_position("_headers", header) - 1).cast("int")
    names = F.transform("answers.header", lambda header: F.get("_names", place(header)))
    return joined.select(*(raw[c] for c in raw.columns), names.alias("names"))


def typed_rows(raw: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Every row of the given subjects' files, typed: subject and school year
    from the path, integer state id and grade, and the cells with the names of
    their columns (see `cell`)."""
    of_subjects = raw.where(subject_of_path("src_file").isin(list(subjects)))
    return with_column_names(of_subjects).select(
        subject_of_path("src_file").alias("subject"),
        school_year_from_path("src_file").alias("school_year"),
        to_int_id("student_id").alias("ssid"),
        to_int_id("grade", "int").alias("grade"),
        F.col("enrolled_school").alias("school_name"),
        "names",
        "answers",
        "src_file",
        "src_line",
    )


def result_rows(raw: DataFrame, subjects: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Rows of the given subjects' files as the loads keep them: integer
    state id and grade (rows lacking either dropped), the first row per
    (subject, ssid, year, grade) in input order.

    `measures` are taken from the cells first, so that only they are shuffled."""
    rows = typed_rows(raw, subjects)
    rows = rows.where(F.col("ssid").isNotNull() & F.col("grade").isNotNull())
    context = ["subject", *KEY, "school_name", "src_file", "src_line"]
    rows = rows.select(*context, *(value.alias(name) for name, value in measures.items()))
    return keep_first(rows, ["subject", *KEY])


def subject_batch(raw: DataFrame, subject: str) -> DataFrame:
    """One subject's fact rows: scale score, levels, and the rank pair of the
    scale score within (year, school, grade)."""
    spec: TableSpec = SUBJECT_SPECS[subject]
    levels = ["performance", *(f"{s}_performance" for s in RISE_STRANDS[subject])]
    measures = {"scale_score": to_number(cell("scale_score")), **{c: performance_level(cell(c)) for c in levels}}
    ranked = add_rank_pair(result_rows(raw, [subject], measures), "scale_score", list(COHORT))
    return ranked.select(*spec.column_names)


def writing_batch(raw: DataFrame) -> DataFrame:
    """Writing rows with old and new rubric layouts merged.

    Composition and conventions take the Argument value when it is non-empty,
    else the Informative one; the prompt type is `informative` when an
    Informative composition is present, else `argument` when an Argument one
    is. An empty or missing total becomes composition + conventions (NULL
    unless both are numbers); a non-numeric total stays and reads as NULL.
    """
    def filled(c: Column) -> Column:
        return c.isNotNull() & (F.trim(c) != "")

    arg_comp, inf_comp = cell("argument_composition"), cell("informative_composition")
    arg_conv, inf_conv = cell("argument_conventions"), cell("informative_conventions")
    composition = to_number(F.when(filled(arg_comp), arg_comp).otherwise(inf_comp))
    conventions = to_number(F.when(filled(arg_conv), arg_conv).otherwise(inf_conv))
    total = F.coalesce(cell("score"), cell("scale_score"))
    writing_score = F.when(filled(total), to_number(total)).otherwise(composition + conventions)
    prompt = F.when(filled(inf_comp), F.lit("informative")).when(filled(arg_comp), F.lit("argument"))
    rubric = {
        f"{t}_{suffix}": to_number(cell(_column_name(f"{t}: {header}")))
        for t in WRITING_RUBRIC_TYPES
        for header, suffix in WRITING_TRAIT_HEADERS.items()
    }
    measures = {
        "writing_score": writing_score,
        **rubric,
        "composition_score": composition,
        "conventions_score": conventions,
        "writing_prompt_type": prompt,
    }
    return result_rows(raw, ["writing"], measures).select(*FACT_RISE_WRITING.column_names)


def load_rise(
    store: TableStore, raw: DataFrame, subjects: Sequence[str] = ("ela", "math", "science", "writing"),
    raise_on_failure: bool = True,
) -> LoadResult:
    """Upsert each subject's fact by (ssid, school_year, grade); all batches
    are validated before any is written."""
    def steps() -> int:
        batches = {}
        for s in subjects:
            if s == "writing":
                batches[FACT_RISE_WRITING] = writing_batch(raw)
            else:
                batches[SUBJECT_SPECS[s]] = subject_batch(raw, s)
        batches = {spec: materialize(b) for spec, b in batches.items()}
        rows = {spec: require_valid_keys(b, spec.key, spec.name) for spec, b in batches.items()}
        return sum(upsert_counted(store, spec, b, rows[spec]) for spec, b in batches.items())

    return audited(store, "rise", steps, raise_on_failure)


def _load_one(spark: SparkSession, data_dir: str, subject: str, spec: TableSpec) -> DataFrame:
    store = fresh_store(spark, f"rise_{subject}")
    load_rise(store, read_feed(spark, data_dir, "rise_scores"), [subject])
    return store.read(spec)


def rise_ela_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state ELA fact after a load into an empty warehouse."""
    return _load_one(spark, data_dir, "ela", FACT_RISE_ELA)


def rise_math_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state math fact after a load into an empty warehouse."""
    return _load_one(spark, data_dir, "math", FACT_RISE_MATH)


def rise_science_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state science fact after a load into an empty warehouse."""
    return _load_one(spark, data_dir, "science", FACT_RISE_SCIENCE)


def rise_writing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state writing fact after a load into an empty warehouse."""
    return _load_one(spark, data_dir, "writing", FACT_RISE_WRITING)


def _subject_sql(subject: str) -> str:
    spec = SUBJECT_SPECS[subject]
    levels = [f"{q.performance(q.rise_cell('performance'))} AS performance"] + [
        f"{q.performance(q.rise_cell(f'{s}_performance'))} AS {s}_performance"
        for s in RISE_STRANDS[subject]
    ]
    return f"""
WITH typed AS (
  SELECT ssid, school_year, grade, school_name, {q.number(q.rise_cell('scale_score'))} AS scale_score,
    {", ".join(levels)}
  FROM {q.rise_results([subject])}
)
SELECT {", ".join(spec.column_names)} FROM (
  SELECT *, {q.rank_pair('scale_score', list(COHORT), 'class_rank', 'quartile')} FROM typed
)
"""


def _writing_sql() -> str:
    rubric = ", ".join(
        f"{q.number(q.rise_cell(_column_name(f'{t}: {h}')))} AS {t}_{suffix}"
        for t in WRITING_RUBRIC_TYPES
        for h, suffix in WRITING_TRAIT_HEADERS.items()
    )

    def filled(x: str) -> str:
        return f"({x} IS NOT NULL AND trim({x}) <> '')"

    ac, ic = q.rise_cell("argument_composition"), q.rise_cell("informative_composition")
    av, iv = q.rise_cell("argument_conventions"), q.rise_cell("informative_conventions")
    comp = q.number(f"CASE WHEN {filled(ac)} THEN {ac} ELSE {ic} END")
    conv = q.number(f"CASE WHEN {filled(av)} THEN {av} ELSE {iv} END")
    total = f"coalesce({q.rise_cell('score')}, {q.rise_cell('scale_score')})"
    return f"""
SELECT ssid, school_year, grade, school_name,
  CASE WHEN {filled(total)} THEN {q.number(total)} ELSE {comp} + {conv} END AS writing_score,
  {rubric}, {comp} AS composition_score, {conv} AS conventions_score,
  CASE WHEN {filled(ic)} THEN 'informative' WHEN {filled(ac)} THEN 'argument' END AS writing_prompt_type
FROM {q.rise_results(['writing'])}
"""


# The state ELA, math, science and writing facts as plain SQL.
RISE_ELA_SQL = _subject_sql("ela")
RISE_MATH_SQL = _subject_sql("math")
RISE_SCIENCE_SQL = _subject_sql("science")
RISE_WRITING_SQL = _writing_sql()
