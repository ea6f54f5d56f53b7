"""Column expressions shared by the feed loads and reports."""

from rollbook.functions.parse import (
    blank_to_null,
    is_blank,
    is_number_text,
    non_blank,
    strip_ws,
    to_date_lenient,
    to_int_id,
    to_number,
)
from rollbook.functions.school import (
    SCHOOL_NAME_ALIASES,
    canonical_school_name,
    end_year_from_school_year,
    school_year_from_end_year,
    school_year_from_month,
    school_year_from_path,
    performance_level,
)
from rollbook.functions.names import display_name, last_first

__all__ = [
    "blank_to_null",
    "is_blank",
    "is_number_text",
    "non_blank",
    "strip_ws",
    "to_date_lenient",
    "to_int_id",
    "to_number",
    "SCHOOL_NAME_ALIASES",
    "canonical_school_name",
    "end_year_from_school_year",
    "school_year_from_end_year",
    "school_year_from_month",
    "school_year_from_path",
    "performance_level",
    "display_name",
    "last_first",
]
