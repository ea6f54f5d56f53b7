"""Person-name expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.parse import blank_to_null, strip_ws


def display_name(preferred: Column | str, legal: Column | str) -> Column:
    """The stripped preferred name, else the stripped legal name.

    A preferred name of spaces or tabs counts as missing.
    """
    return F.coalesce(blank_to_null(preferred), strip_ws(legal))


def last_first(last: Column | str, first: Column | str) -> Column:
    """`Last, First`; NULL when either part is NULL (unlike `concat_ws`)."""
    last = F.col(last) if isinstance(last, str) else last
    first = F.col(first) if isinstance(first, str) else first
    return F.concat(last, F.lit(", "), first)
