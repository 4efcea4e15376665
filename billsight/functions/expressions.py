"""Column expressions shared by the report jobs.

All are built from Spark's built-in functions, so they stay inside
whole-stage code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid billing month: exactly six digits yyyyMM with the month 01 to 12.
VALID_MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"

# An activity date as the form should carry it.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def is_present(c: str | Column) -> Column:
    """Neither NULL nor the empty string."""
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def is_valid_month(c: str | Column) -> Column:
    """True for a well-formed yyyyMM month; nothing is trimmed first."""
    c = col_of(c)
    return F.coalesce(c.rlike(VALID_MONTH_PATTERN), F.lit(False))


def trimmed_or_null(c: str | Column) -> Column:
    """Strip leading and trailing white space; an empty result becomes NULL."""
    stripped = F.regexp_replace(col_of(c), r"^\s+|\s+$", "")
    return F.when(stripped != F.lit(""), stripped)


def strict_iso_date(c: str | Column) -> Column:
    """Parse yyyy-MM-dd into a date; anything else, or a day that does not exist, is NULL."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
