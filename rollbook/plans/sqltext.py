"""SQL text for the plain-SQL statements that test the loads and reports.

Each report module keeps, beside its Spark code, a plain SQL statement of
what it computes, runnable by DuckDB over the landed tables registered as
views under their feed names. These helpers spell the shared parsing rules
once, in that SQL dialect.
"""

from __future__ import annotations

NUMBER_RE = r"^-?[0-9]+(\.[0-9]+)?$"


def number(x: str) -> str:
    """Plain decimal text to DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_matches(trim({x}), '{NUMBER_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def int_id(x: str, typ: str = "BIGINT") -> str:
    """Integer text with an optional zero fraction, else NULL."""
    d = f"TRY_CAST(trim({x}) AS DECIMAL(38,10))"
    return (
        f"(CASE WHEN regexp_matches(trim({x}), '{NUMBER_RE}') AND {d} = floor({d}) "
        f"THEN CAST({d} AS {typ}) END)"
    )


def lenient_date(x: str) -> str:
    """MM/DD/YYYY or YYYY-MM-DD text to DATE, else NULL."""
    return (
        f"CAST(coalesce(try_strptime(trim({x}), '%m/%d/%Y'), "
        f"try_strptime(trim({x}), '%Y-%m-%d')) AS DATE)"
    )


def strip(x: str) -> str:
    """Remove outer whitespace of any kind."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def non_blank(x: str) -> str:
    """True when the text holds something besides whitespace."""
    return f"coalesce({strip(x)} <> '', false)"


def school_alias(x: str) -> str:
    """Vendor school spellings replaced by the canonical name."""
    return (
        f"(CASE {x} WHEN 'Birchwood Elem' THEN 'Birchwood Elementary' "
        f"WHEN 'Birchwood ES' THEN 'Birchwood Elementary' "
        f"WHEN 'Cedar Hollow Elem.' THEN 'Cedar Hollow Elementary' "
        f"WHEN 'Dunmore Elem' THEN 'Dunmore Elementary' "
        f"WHEN 'DUNMORE ELEMENTARY' THEN 'Dunmore Elementary' "
        f"WHEN 'Elk Ridge Elem' THEN 'Elk Ridge Elementary' ELSE {x} END)"
    )


def year_of_path(x: str) -> str:
    """`YY-YY` from a landed file path."""
    return f"nullif(regexp_extract({x}, '(^|/)([0-9]{{2}}-[0-9]{{2}})(/|\\.csv$)', 2), '')"


def performance(x: str) -> str:
    """State-test level of a label."""
    t = f"trim({x})"
    return (
        f"CAST(coalesce(CASE WHEN regexp_matches({t}, '^[0-9]+ - ') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]+) - ', 1) AS INTEGER) END, "
        f"CASE {t} WHEN 'Below Standard' THEN 1 WHEN 'At/Near Standard' THEN 2 "
        f"WHEN 'Above Standard' THEN 3 END, "
        f"CASE WHEN regexp_matches({t}, '^[0-9]+$') THEN TRY_CAST({t} AS INTEGER) END) AS INTEGER)"
    )


def rank_pair(score: str, cohort: list[str], rank_col: str, quartile_col: str) -> str:
    """Competition rank and tie-averaged quartile of `score` in `cohort`."""
    valid = " AND ".join([f"{score} IS NOT NULL", *[f"{c} IS NOT NULL" for c in cohort]])
    part = ", ".join(cohort)
    rank = f"rank() OVER (PARTITION BY {part} ORDER BY {score} DESC)"
    at_least = f"count({score}) OVER (PARTITION BY {part} ORDER BY {score} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    n = f"count({score}) OVER (PARTITION BY {part})"
    t = f"(2 * ({rank} + {at_least}))"
    quart = f"CASE WHEN {t} <= {n} THEN 4 WHEN {t} <= 2 * {n} THEN 3 WHEN {t} <= 3 * {n} THEN 2 ELSE 1 END"
    return (
        f"CAST(CASE WHEN {valid} THEN {rank} END AS INTEGER) AS {rank_col}, "
        f"CAST(CASE WHEN {valid} THEN {quart} END AS INTEGER) AS {quartile_col}"
    )


MONTHS_RE = "^(January|February|March|April|May|June|July|August|September|October|November|December) [0-9]{4}$"


def school_year_from_month(x: str) -> str:
    """`Month YYYY` to `YY-YY` (July starts the next year), else NULL."""
    d = f"try_strptime('1 ' || trim({x}), '%d %B %Y')"
    end = f"(year({d}) + CASE WHEN month({d}) >= 7 THEN 1 ELSE 0 END)"
    return (
        f"(CASE WHEN regexp_matches(trim({x}), '{MONTHS_RE}') THEN "
        f"lpad(CAST(({end} - 1) % 100 AS VARCHAR), 2, '0') || '-' || "
        f"lpad(CAST({end} % 100 AS VARCHAR), 2, '0') END)"
    )


def school_year_from_end(y: str) -> str:
    """Ending year to `YY-YY`."""
    return (
        f"(CASE WHEN {y} IS NOT NULL THEN lpad(CAST(({y} - 1) % 100 AS VARCHAR), 2, '0') "
        f"|| '-' || lpad(CAST({y} % 100 AS VARCHAR), 2, '0') END)"
    )


def header_name(h: str) -> str:
    """Column name of a state-test header."""
    return (
        f"trim(lower(regexp_replace(regexp_replace({h}, '^Summative: [A-Za-z]+ Grade [0-9]+ ', ''), "
        f"'[^A-Za-z0-9]+', '_', 'g')), '_')"
    )


def rise_cell(name: str, answers: str = "answers") -> str:
    """Text of the cell whose header maps to column `name`."""
    return f"(list_filter({answers}, lambda a: {header_name('a.header')} = '{name}')[1]).value"


def rise_subject(path: str) -> str:
    """Subject of a state-test file path."""
    return f"nullif(regexp_extract({path}, '(^|/)rise/[0-9]{{2}}-[0-9]{{2}}/([a-z]+)[0-9]+\\.csv$', 2), '')"


def rise_results(subjects: list[str]) -> str:
    """Deduplicated state-test rows of some subjects, as a subquery."""
    subj = ", ".join(f"'{s}'" for s in subjects)
    return f"""(
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject, ssid, school_year, grade ORDER BY src_file, src_line) AS _rn
    FROM (
      SELECT {rise_subject('src_file')} AS subject, {year_of_path('src_file')} AS school_year,
             {int_id('student_id')} AS ssid, {int_id('grade', 'INTEGER')} AS grade,
             enrolled_school AS school_name, answers, src_file, src_line
      FROM rise_scores
    ) WHERE subject IN ({subj}) AND ssid IS NOT NULL AND grade IS NOT NULL
  ) WHERE _rn = 1
)"""
