"""JSON expressions: typed field extraction and invalid-number cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from territoria.functions.numbers import finite, number_from_text

# Text values that mean "no number" in landed JSON, compared in upper case.
INVALID_NUMBER_TEXT = ["", "NA", "NAN", "INF", "+INF", "-INF", "INFINITY", "+INFINITY", "-INFINITY"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_path(key: str) -> str:
    """Variant path for a top-level key; keys may hold parentheses or spaces."""
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def clean_json_number(variant: Column | str, path: str) -> Column:
    """Double at ``path`` of a variant with invalid numbers turned into NULL.

    NaN and infinities (written by non-standard JSON as ``NaN`` or
    ``Infinity``), the strings ``INF``, ``NA``, ``NAN`` in any case and empty
    strings become NULL; numeric text (decimal comma allowed) is read.
    """
    v = _c(variant)
    as_text = F.try_variant_get(v, path, "string")
    bad = F.upper(F.trim(as_text)).isin(INVALID_NUMBER_TEXT)
    return F.when(bad, F.lit(None).cast("double")).otherwise(finite(number_from_text(as_text)))


def nullify_invalid(col: Column | str, dtype) -> Column:
    """Recursively replace NaN/infinite doubles and invalid-number strings by NULL.

    ``dtype`` is the column's Spark type; structs, arrays and maps are walked.
    """
    from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StringType, StructType

    c = _c(col)
    if isinstance(dtype, (DoubleType, FloatType)):
        return finite(c)
    if isinstance(dtype, StringType):
        return F.when(F.upper(F.trim(c)).isin(INVALID_NUMBER_TEXT), F.lit(None).cast("string")).otherwise(c)
    if isinstance(dtype, StructType):
        out = c
        for f in dtype.fields:
            out = out.withField(f.name, nullify_invalid(c.getField(f.name), f.dataType))
        return F.when(c.isNotNull(), out)
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda x: nullify_invalid(x, dtype.elementType))
    if isinstance(dtype, MapType):
        return F.transform_values(c, lambda _k, x: nullify_invalid(x, dtype.valueType))
    return c


def explode_records(df, variant: str, path: str = "$", keep: list[str] | None = None):
    """One row per element of the array at ``path`` of a variant column
    (``record`` column, variant); an empty or missing array gives no row."""
    arr = F.try_variant_get(F.col(variant), path, "array<variant>")
    return df.select(*(keep or []), F.explode(arr).alias("record"))


def explode_first(df, col: str, n: int, out: str | None = None, keep: list[str] | None = None):
    """One row for each non-NULL value among the first ``n`` elements of an array
    column (such as a commune's first two postcodes)."""
    return df.select(*(keep or []), F.explode(F.array_compact(F.slice(F.col(col), 1, n))).alias(out or col))


def flatten_keys(df, variant: str, keep: list[str] | None = None):
    """A text column for every top-level key found in any row's object.

    The key list comes from one distinct job over the keys (bounded by the
    number of keys, not rows); each value is read as text, NULL when absent.
    """
    keys = df.select(F.explode(F.map_keys(F.try_variant_get(F.col(variant), "$", "map<string,variant>"))).alias("k"))
    names = sorted(r[0] for r in keys.distinct().collect())
    return df.select(*(keep or []), *[F.try_variant_get(F.col(variant), json_path(k), "string").alias(k) for k in names])
