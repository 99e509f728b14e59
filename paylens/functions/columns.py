"""Scalar parsing and normalisation of the raw text columns.

Every helper returns a built-in ``Column`` expression, so it stays inside
whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.schema import AMOUNT_TYPE

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces...).

    ``trim`` only removes the ASCII space, so a Unicode-aware regex is used,
    but only on texts that do not both start and end with a visible ASCII
    character: it costs more than all other steps of cleaning.
    """
    text = _col(c)
    bare = F.ascii(text).between(33, 126) & F.ascii(F.right(text, F.lit(1))).between(33, 126)
    return F.when(bare, text).otherwise(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def parse_amount(c: ColumnOrName) -> Column:
    """Text to a dollar amount, NULL when the text is not a finite number.

    Accepts plain and scientific notation with surrounding white space;
    rejects 'NaN', 'inf', currency signs and thousands separators.  Values
    past two decimals are rounded half up to the cent.
    """
    return _col(c).try_cast(AMOUNT_TYPE)


def parse_year(c: ColumnOrName) -> Column:
    """Text to an integer year; '2022.0' is 2022, fractional or invalid text is NULL."""
    d = _col(c).try_cast("decimal(24,4)")
    return F.when(d == F.floor(d), d.try_cast("int"))


# Accepted payment date layouts: month/day/year with 1 or 2 digit month and day,
# or ISO year-month-day.
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(c: ColumnOrName) -> Column:
    """Text to a date if it is M/D/YYYY or YYYY-MM-DD and names a real calendar day."""
    c = _col(c)
    return (F.when(c.rlike(_MDY), F.try_to_date(c, "M/d/yyyy"))
            .when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd")))


def hierarchy_root(c: ColumnOrName, sep: str = "|", missing: str = "Unknown") -> Column:
    """First level of a pipe-separated hierarchy, stripped; NULL becomes ``missing``, '' stays ''."""
    return strip_ws(F.substring_index(F.coalesce(_col(c), F.lit(missing)), sep, 1))


def hierarchy_leaf(c: ColumnOrName, sep: str = "|") -> Column:
    """Last level of a pipe-separated hierarchy, stripped; NULL stays NULL."""
    return strip_ws(F.substring_index(_col(c), sep, -1))


def normalize_name(c: ColumnOrName) -> Column:
    """Full Unicode upper case, then outer white space stripped; inner text is kept."""
    return strip_ws(F.upper(_col(c)))
