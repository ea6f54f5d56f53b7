"""School-domain expressions: school-year forms, school aliases, level labels.

Three school-year forms coexist: an integer ending year (2026 is 2025-26),
the state's `YY-YY` text, and the screening vendor's `YYYY-YYYY` text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor spellings of school names and the canonical name each stands for.
# Matching is exact: case and surrounding spaces must agree.
SCHOOL_NAME_ALIASES: dict[str, str] = {
    "Birchwood Elem": "Birchwood Elementary",
    "Birchwood ES": "Birchwood Elementary",
    "Cedar Hollow Elem.": "Cedar Hollow Elementary",
    "Dunmore Elem": "Dunmore Elementary",
    "DUNMORE ELEMENTARY": "Dunmore Elementary",
    "Elk Ridge Elem": "Elk Ridge Elementary",
}

# Full English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
# The school year turns over on the first of this month.
SCHOOL_YEAR_START_MONTH = 7

# Performance labels of the state test and the level each one means.
PERFORMANCE_LABELS: dict[str, int] = {
    "Below Standard": 1,
    "At/Near Standard": 2,
    "Above Standard": 3,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _two_digits(y: Column) -> Column:
    return F.lpad(F.pmod(y, F.lit(100)).cast("string"), 2, "0")


def school_year_from_end_year(end_year: Column | str) -> Column:
    """Ending year to `YY-YY`: 2024 gives `23-24`, NULL stays NULL."""
    y = _col(end_year).cast("int")
    return F.when(y.isNotNull(), F.concat(_two_digits(y - 1), F.lit("-"), _two_digits(y)))


def month_year_parts(text: Column | str) -> tuple[Column, Column]:
    """(month number, year) of `Month YYYY` text with a full English month name.

    Both are NULL for any other text (`Mar 2025`, `2025-03`, empty).
    """
    t = F.trim(_col(text))
    pattern = r"^(" + "|".join(MONTH_NAMES) + r") ([0-9]{4})$"
    name = F.regexp_extract(t, pattern, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name).cast("int")
    ok = t.rlike(pattern)
    year = F.regexp_extract(t, pattern, 2).try_cast("int")
    return F.when(ok, month), F.when(ok, year)


def school_year_from_month(text: Column | str) -> Column:
    """`March 2025` gives `24-25`, `July 2025` gives `25-26`; unreadable text gives NULL."""
    month, year = month_year_parts(text)
    end_year = F.when(month >= SCHOOL_YEAR_START_MONTH, year + 1).otherwise(year)
    return F.when(month.isNotNull(), school_year_from_end_year(end_year))


def school_year_from_path(path: Column | str) -> Column:
    """The `YY-YY` year that names a landed file or its folder, else NULL."""
    y = F.regexp_extract(_col(path), r"(?:^|/)([0-9]{2}-[0-9]{2})(?:/|\.csv$)", 1)
    return F.when(y != "", y)


def end_year_from_school_year(school_year: Column | str) -> Column:
    """`24-25` to the ending year 2025 (20xx century assumed)."""
    t = _col(school_year)
    yy = F.regexp_extract(t, r"^[0-9]{2}-([0-9]{2})$", 1)
    return F.when(yy != "", F.lit(2000) + yy.cast("int"))


def canonical_school_name(name: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Replace vendor spellings by the canonical school name; others pass through."""
    aliases = SCHOOL_NAME_ALIASES if aliases is None else aliases
    c = _col(name)
    if not aliases:
        return c
    m = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(m, c), c)


def performance_level(label: Column | str) -> Column:
    """State-test level of a label, as an int.

    `N - ...` gives N; the three standard labels give 1-3; bare digits give
    their value; anything else (`Insufficient to score`, empty) is NULL.
    """
    t = F.trim(_col(label))
    lead = F.regexp_extract(t, r"^([0-9]+) - ", 1)
    m = F.create_map(*[F.lit(x) for kv in PERFORMANCE_LABELS.items() for x in kv])
    return F.coalesce(
        F.when(lead != "", lead.try_cast("int")),
        F.try_element_at(m, t),
        F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int")),
    ).cast("int")
