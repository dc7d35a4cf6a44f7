"""Typed reading of export attribute text, as JVM-side column expressions.

Every XML attribute arrives as text. These helpers turn it into dates, decimals
and integer ids without a Python UDF, so the work stays inside whole-stage
codegen. Text that does not fit the expected form becomes NULL instead of
failing the job (ANSI casts would raise).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space of any kind (Spark's trim only strips spaces unless told otherwise).
WHITE_SPACE = " \t\n\x0b\f\r"
# A plain decimal number: optional sign, digits, optional fraction. No exponent,
# no thousands separator, no decimal comma.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# An integral plain number: digits, optionally followed by a zero fraction (12.0).
PLAIN_INTEGRAL = r"^[+-]?[0-9]+(\.0*)?$"
# An ampersand that starts no entity or character reference (&name; &#10; &#xA;).
BARE_AMPERSAND = r"&(?!(?:[A-Za-z_][A-Za-z0-9._-]*|#[0-9]+|#x[0-9A-Fa-f]+);)"

MONEY = T.DecimalType(18, 2)
QUANTITY = T.DecimalType(18, 3)


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def repair_bare_ampersands(c: Column) -> Column:
    """Read every ampersand that starts no reference as a literal ``&amp;``."""
    return F.regexp_replace(c, BARE_AMPERSAND, "&amp;")


def has_bare_ampersand(c: Column) -> Column:
    return c.contains("&") & c.rlike(BARE_AMPERSAND)


def business_day(c: Column) -> Column:
    """The first ten characters read as ``yyyy-MM-dd``; anything else is NULL.

    The export writes ``2025-04-29+03:00`` and ``2025-04-29T10:00:00+03:00``; the
    calendar day is taken as written, with no time-zone conversion.
    """
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def plain_decimal(c: Column, dtype: T.DecimalType) -> Column:
    """Trimmed plain decimal text as ``dtype``; commas, ``NaN`` or junk give NULL.

    Attribute values reach us after XML attribute-value normalisation (tabs and
    line breaks become spaces), so trimming spaces trims all white space.
    """
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(dtype))


def integral_id(c: Column) -> Column:
    """Trimmed integral text (``007``, ``12.0``) as bigint; fractions give NULL."""
    t = F.trim(c)
    return F.when(t.rlike(PLAIN_INTEGRAL), F.substring_index(t, ".", 1).try_cast(T.LongType()))


def display_day(c: Column) -> Column:
    """Render a date as ``dd-MM-yyyy``, the report's display form."""
    return F.date_format(c, "dd-MM-yyyy")
