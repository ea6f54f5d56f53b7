"""Lenient text parsing for feeds that land every cell as text.

All parsers map junk to NULL, never to NaN: Spark sorts NaN above every
number, which would corrupt ranks and maxima.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional fraction.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Whitespace that `trim` leaves behind (tabs, newlines) is stripped too.
_OUTER_WS = r"^\s+|\s+$"
# Date layouts the feeds use, tried in order.
DATE_FORMATS = ("MM/dd/yyyy", "yyyy-MM-dd")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs)."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only whitespace."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def non_blank(c: Column | str) -> Column:
    """True when the text holds something besides whitespace (NULL is false)."""
    return ~is_blank(c)


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, or NULL when nothing is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return F.coalesce(F.trim(_col(c).cast("string")).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """Text to double; anything but a plain decimal number becomes NULL.

    `<1`, `NaN`, `1d`, `--` and the empty string are all NULL. The pattern
    guard runs first because a bare cast accepts `NaN` and `1d`.
    """
    t = F.trim(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_int_id(c: Column | str, dtype: str = "bigint") -> Column:
    """Text to an integer id: `12`, ` 12 ` and `12.0` give 12; `12.5` and junk give NULL.

    A fractional id is rejected rather than truncated, so two different
    students can never collapse into one id.
    """
    t = F.trim(_col(c).cast("string"))
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,10)"))
    return F.when(d == F.floor(d), d.try_cast(dtype))


def to_date_lenient(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Text to date over the declared layouts; `00/00/0000`, `unknown` give NULL."""
    t = F.trim(_col(c).cast("string"))
    return F.coalesce(*[F.try_to_date(t, fmt) for fmt in formats])


def strict_int(c: Column | str, what: str = "value") -> Column:
    """Integer cast that fails the job on NULL or unreadable input, for
    columns a load must never see empty."""
    col = _col(c)
    v = col.cast("string").try_cast("bigint")
    message = F.concat(F.lit(f"unreadable {what}: "), F.coalesce(col.cast("string"), F.lit("NULL")))
    return F.when(v.isNull(), F.raise_error(message)).otherwise(v)
