"""Numeric column helpers that keep the arithmetic inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two numbers are treated as the same value when they differ by at most this much.
DEFAULT_TOLERANCE = 1e-6


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``) and keep a DOUBLE result."""
    return F.round(col(c).cast("double"), digits).cast("double")


def per_price(numerator: str | Column, price: str | Column) -> Column:
    """numerator / price, NULL when the price is NULL or 0 instead of failing or giving inf."""
    return F.try_divide(col(numerator).cast("double"), F.nullif(col(price).cast("double"), F.lit(0.0)))


def numbers_equal(a: str | Column, b: str | Column, tol: float = DEFAULT_TOLERANCE) -> Column:
    """NULL-safe equality with an absolute tolerance; never returns NULL."""
    a, b = col(a), col(b)
    both_null = a.isNull() & b.isNull()
    close = a.isNotNull() & b.isNotNull() & (F.abs(a.cast("double") - b.cast("double")) <= F.lit(tol))
    return both_null | close


def values_equal(a: str | Column, b: str | Column, numeric: bool, tol: float = DEFAULT_TOLERANCE) -> Column:
    """Equality used by snapshot comparison: numbers within ``tol``, anything else exactly."""
    return numbers_equal(a, b, tol) if numeric else col(a).eqNullSafe(col(b))


def leading_number(text: str | Column) -> Column:
    """The first decimal number in a text (thousands commas removed), or NULL."""
    cleaned = F.regexp_replace(col(text), ",", "")
    return F.regexp_extract(cleaned, r"(\d+(?:\.\d+)?)", 1).try_cast("double")


def leading_integer(text: str | Column) -> Column:
    """The integer a text starts with, or NULL when it does not start with digits."""
    return F.regexp_extract(col(text), r"^\s*(\d+)", 1).try_cast("long")


def double_text(c: str | Column) -> Column:
    """A double as its shortest round-trip text, in plain decimal form between 1e-4 and 1e16.

    Casting to DECIMAL keeps exactly the digits of the shortest representation;
    trailing zeros are then trimmed back to one digit after the point
    (0.0005, 2025.83, 12288.0). Other magnitudes keep Spark's own text.
    """
    x = col(c).cast("double")
    plain = col(x).try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(plain, "0+$", ""), r"\.$", ".0")
    small_or_huge = (F.abs(x) < F.lit(1e-4)) | (F.abs(x) >= F.lit(1e16)) | F.isnan(x) | plain.isNull()
    return F.when(x.isNull(), F.lit(None).cast("string")).when(x == 0, F.lit("0.0")).when(
        small_or_huge, x.cast("string")).otherwise(trimmed)
