"""Shared steps of the indicator tables: current cube cells and reference columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from territoria.functions.codes import CUBE_LEVELS, territory_key
from territoria.sources.cube import current_as_parsed, current_records, is_merged, parse_cube_records


def level_name():
    """Indicator level (``commune``...) from a parsed record's cube level."""
    expr = None
    for lv, name in CUBE_LEVELS.items():
        expr = F.when(F.col("level") == lv, F.lit(name)) if expr is None else expr.when(F.col("level") == lv, F.lit(name))
    return expr


def cube_cells(records: DataFrame, source: str, levels=("COM", "DEP", "REG"), period: str | None = None) -> DataFrame:
    """Current records of one cube source at the given levels, with ``niveau`` and
    ``codgeo`` (regions prefixed ``reg``). The source filter reaches the scan.

    Level and period are parts of the record key, so they are filtered before
    the latest load is chosen: the de-duplication shuffles only the cells kept.
    ``records`` may be raw records or a merged current table (``upsert_into``),
    which is read as it is, with no JSON parsing and no de-duplication.
    """
    merged = is_merged(records)
    rows = records.filter(F.col("source") == source)
    parsed = current_as_parsed(rows) if merged else parse_cube_records(rows)
    parsed = parsed.filter(F.col("level").isin(list(levels)))
    if period is not None:
        parsed = parsed.filter(F.col("time_period") == period)
    # a merged current table holds one row per record key already
    cur = parsed if merged else current_records(parsed)
    return cur.withColumn("niveau", level_name()).withColumn("codgeo", territory_key(F.col("niveau"), F.col("code")))


def commune_reference(communes: DataFrame) -> DataFrame:
    """Code, name, type, population and the department/region/grouping codes."""
    return communes.select(
        "code",
        "nom",
        "type",
        "population",
        "centre_lat",
        "centre_lon",
        "codes_postaux",
        F.col("departement.code").alias("dep"),
        F.col("region.code").alias("reg"),
        F.col("epci.code").alias("epci_code"),
        F.col("epci.nom").alias("epci_nom"),
    )


def current_communes(communes: DataFrame) -> DataFrame:
    """Communes of type ``commune-actuelle`` (districts left out)."""
    return commune_reference(communes).filter(F.col("type") == "commune-actuelle")
