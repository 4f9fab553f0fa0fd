"""Number cleaning expressions for text cells and JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def finite(col: Column | str) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    c = _c(col)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def number_from_text(col: Column | str) -> Column:
    """Double from number text; a decimal comma is accepted.

    Anything else (``NA``, ``NaN``, ``Infinity``, empty, prose) gives NULL.
    """
    c = F.trim(_c(col).cast("string"))
    ok = c.rlike(r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, (F.replace(c, F.lit(","), F.lit("."))).try_cast("double"))


def clean_decimal_comma(col: Column | str) -> Column:
    """Text of only digits and commas read with the comma as decimal point; else NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9,]+$"), (F.replace(c, F.lit(","), F.lit("."))).try_cast("double"))


def clean_spaced_int(col: Column | str) -> Column:
    """``"1 234"`` -> 1234 (spaces, including no-break spaces, removed); empty -> NULL."""
    c = F.regexp_replace(_c(col), r"[\s\u00A0\u202F]", "")
    return F.when(c != "", c.try_cast("bigint"))


def int_from_float_text(col: Column | str) -> Column:
    """Integer from ``"12"`` or ``"12.0"`` by cutting at the dot; empty or junk -> NULL."""
    c = F.trim(_c(col).cast("string"))
    return F.when(c.rlike(r"^[+-]?[0-9]+(\.[0-9]*)?$"), (F.split_part(c, F.lit("."), F.lit(1))).try_cast("bigint"))


def safe_ratio(num: Column | str, den: Column | str, factor: float | int = 1, digits: int | None = None) -> Column:
    """``factor * num / den``; NULL when the denominator is 0 or NULL."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    r = F.when(d != 0, F.lit(factor) * n / d)
    return F.round(r, digits) if digits is not None else r


# Population bands: exclusive upper edges and their labels, smallest first.
POPULATION_BANDS = [
    (100, "Moins de 100"),
    (200, "Entre 100 et 200"),
    (350, "Entre 200 et 350"),
    (500, "Entre 350 et 500"),
    (750, "Entre 500 et 750"),
    (1000, "Entre 750 et 1000"),
    (2000, "Entre 1000 et 2000"),
    (5000, "Entre 2000 et 5000"),
    (10000, "Entre 5000 et 10000"),
    (50000, "Entre 10000 et 50000"),
    (100000, "Entre 50000 et 100000"),
]
POPULATION_TOP_BAND = "Supérieur à 100000"


def bucketize(col: Column | str, bands: list[tuple[float, str]], top_label: str) -> Column:
    """Label of the first band whose exclusive upper edge exceeds the value; NULL stays NULL."""
    c = _c(col)
    expr = None
    for edge, label in bands:
        expr = F.when(c < edge, F.lit(label)) if expr is None else expr.when(c < edge, F.lit(label))
    return expr.when(c.isNotNull(), F.lit(top_label))


def population_band(col: Column | str) -> Column:
    return bucketize(col, POPULATION_BANDS, POPULATION_TOP_BAND)
