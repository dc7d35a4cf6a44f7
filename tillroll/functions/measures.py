"""Ratio, rounding and label expressions used by the metrics and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.config import SHOP_LABEL_MAX_CHARS, SHOP_LABEL_PREFIX


def positive_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double when ``den > 0``, else 0.

    A zero or negative denominator gives 0, never NULL, and the quotient is
    never clamped, so shares above 1 stay visible.
    """
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def nonzero_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def round_cents_half_even(x: Column) -> Column:
    """Round a double to two decimals, halves to even on the scaled value.

    100 times the value is rounded to the nearest integer with ties to even, then
    divided by 100: 0.125 gives 0.12, 1.015 gives 1.01 and 0.545 gives 0.55.
    """
    return F.rint(x * 100) / 100


def percent_label(x: Column) -> Column:
    """A percentage with one decimal and a trailing ``%``, e.g. ``79.6%``; NULL stays NULL."""
    return F.when(x.isNotNull(), F.format_string("%.1f%%", x))


def shop_label(shop: Column) -> Column:
    """The per-shop sheet name: prefix plus the shop number, cut to 31 characters."""
    return F.substring(F.concat(F.lit(SHOP_LABEL_PREFIX), shop.cast("string")), 1, SHOP_LABEL_MAX_CHARS)


def distinct_with_null(c: Column) -> Column:
    """Distinct values of ``c`` with all NULLs counted together as one value."""
    return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
