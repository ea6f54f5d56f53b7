"""The vendors' own CSV files, read into the landed feed tables.

Each vendor spells its headers in its own way: `Student State ID`,
`LocalStudentID`, `ID_StateAssign`. All of them follow from one rule, so a new
measure needs no entry here. Files of one feed may lack columns that others
have; a column that no file has is NULL throughout.

Reading order is kept: `src_file` is the file's path and `src_line` the row's
place in it. Cells that vendors write for a missing value become NULL, except
in the fluency sheets, where a blank cell is empty text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.session import fresh_folder
from rollbook.sources.csv_files import NA_TOKENS, column_named, read_csv_cells, read_csv_history
from rollbook.warehouse.tables import FACT_ACADIENCE_MATH, FACT_ACADIENCE_READING

#: Where each feed's files lie below the folder that vendors deliver to.
FILE_PATTERNS = {
    "student_export": "sis/*.csv",
    "acadience_benchmark": "acadience/benchmark_*.csv",
    "acadience_progress": "acadience/pm_*.csv",
    "act_sittings": "act/act_*.csv",
    "act_crosswalk": "act/crosswalk_*.csv",
    "aspire_plus_scores": "aspire_plus/*.csv",
    "rise_scores": "rise/*/*.csv",
    "toscrf_scores": "toscrf/*/*.csv",
}

#: Lines of other text before the header.
PREAMBLE_LINES = {"act_sittings": 3}

# Columns that the loads read, whether or not this year's files have them.
_EXPECTED = {
    "student_export": """
        student_id ssid school_code school_name grade_level student_preferred_first_name student_preferred_last_name
        student_legal_first_name student_legal_last_name student_birth_date student_entry_date student_exit_date
        student_sex student_ethnicity student_race student_home_city student_exit_code student_email_address
        ferpa_opt_out economically_disadvantaged iep_disability tribal_affiliation yic ell homeless migrant
        contact1_last_name contact1_first_name contact1_email_address""",
    "acadience_progress": """
        student_state_id school_year date school_name student_grade_level subject score_type monitor_level score""",
    "act_sittings": """
        act_id test_date school_org_number act_composite_score act_english_score act_math_score act_reading_score
        act_science_score act_stem_score""",
    "act_crosswalk": "id_act id_stateassign",
    "aspire_plus_scores": "local_student_id statewide_student_id actual_grade_of_student reporting_school_number",
    "toscrf_scores": """
        id school_name grade form test_date raw_score age age_equivalent grade_equivalent percentile_rank index_score
        descriptive_term""",
}


def landed_name(header: str) -> str:
    """The landed column of a header: lower case, words joined by `_`.

    `C&A Score` gives ca_score, `LocalStudentID` local_student_id.
    """
    words = header.strip().replace("&", "")
    if re.fullmatch("[A-Za-z0-9]+", words):
        words = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", words)
    return re.sub("[^a-z0-9]+", "_", words.lower()).strip("_")


def _expected(feed: str) -> list[str]:
    if feed == "acadience_benchmark":
        context = ["student_state_id", "school_year", "benchmark_period", "school_name", "student_grade_level"]
        facts = [*FACT_ACADIENCE_READING.column_names, *FACT_ACADIENCE_MATH.column_names]
        return [*context, *(c for c in dict.fromkeys(facts) if c not in ("ssid", "grade", *context))]
    return _EXPECTED[feed].split()


def read_vendor_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """The landed table of `feed`, read from the CSV files below `folder`.

    One task reads each file, since cells may hold line breaks, and a load reads
    its input several times. So the files are read once, into a Parquet table in
    the session's shared folder, which all later steps share among their tasks.
    """
    landed = f"{fresh_folder(spark, 'vendor-feed')}/{feed}.parquet"
    _parsed_feed(spark, folder, feed).write.parquet(landed)
    return spark.read.parquet(landed)


def _parsed_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    pattern = f"{folder.rstrip('/')}/{FILE_PATTERNS[feed]}"
    preamble = PREAMBLE_LINES.get(feed, 0)
    is_sheet = feed == "toscrf_scores"
    if feed == "rise_scores":
        return _state_results(read_csv_cells(spark, pattern), pattern)
    rows = read_csv_history(spark, pattern, None if is_sheet else NA_TOKENS, preamble_lines=preamble)
    if rows is None:
        raise FileNotFoundError(pattern)
    rows = rows.withColumn("src_line", F.col("src_line") + preamble)
    rows = rows.select(*(column_named(c).alias(landed_name(c)) for c in rows.columns))
    absent = {c: F.lit(None).cast("string") for c in _expected(feed) if c not in rows.columns}
    rows = rows.withColumns(absent)
    return rows.fillna("") if is_sheet else rows


def _state_results(rows: DataFrame | None, pattern: str) -> DataFrame:
    """State results: what tells the student, and every other cell under its own header."""
    if rows is None:
        raise FileNotFoundError(pattern)
    context = {"Student ID": "student_id", "Grade": "grade", "Enrolled School": "enrolled_school"}
    value = lambda header: F.try_element_at(F.filter("cells", lambda cell: cell["header"] == header), F.lit(1))["value"]
    return rows.select(
        "src_file", "src_line", *(value(header).alias(name) for header, name in context.items()),
        F.filter("cells", lambda cell: ~cell["header"].isin(list(context))).alias("answers"),
    )
