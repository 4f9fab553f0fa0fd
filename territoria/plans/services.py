"""Facilities and reception-centre capacity per territory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import COMMUNE, DEPARTEMENT, REGION
from territoria.functions.numbers import int_from_float_text
from territoria.operators.aggregates import rollup_hierarchy
from territoria.operators.reshape import pivot_max
from territoria.operators.setops import stack_levels
from territoria.plans.common import commune_reference, cube_cells, current_communes
from territoria.plans.geography import build_nearest_commune
from territoria.plans.tables import read
from territoria.sources.cube import dim

# Facility types published as columns (cube codes are upper case).
FACILITY_TYPES = ["A122", "A128", "A203", "A206", "A208", "A304", "A501", "A503", "A504"]


def build_local_services(records: DataFrame, communes: DataFrame) -> DataFrame:
    """Counts of nine facility types.

    Every current commune appears once, for the latest period found among all
    facility records (those of municipal districts too), with absent counts as 0; departments and regions appear
    for each period they have records. Each count is the greatest value of its
    facility type.
    """
    cells = cube_cells(records, "services", ("COM", "ARM", "DEP", "REG")).withColumn("_type", dim("FACILITY_TYPE"))
    cats = {t.lower(): t for t in FACILITY_TYPES}
    latest = cells.agg(F.max("time_period").alias("_latest"))
    per = pivot_max(cells.filter("level != 'ARM'"), ["codgeo", "niveau", "time_period"], "_type", cats, "value")

    com = per.filter(F.col("niveau") == COMMUNE).join(latest, F.col("time_period") == F.col("_latest"), "inner").select("codgeo", *cats)
    # ``latest`` is a global aggregate: exactly one row, attached to every commune
    base = current_communes(communes).select(F.col("code").alias("codgeo")).distinct().crossJoin(F.broadcast(latest))
    communes_out = base.join(com, "codgeo", "left").select(
        "codgeo", F.lit(COMMUNE).alias("niveau"), F.col("_latest").cast("int").alias("year"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cats]
    )
    upper = per.filter(F.col("niveau").isin(DEPARTEMENT, REGION)).select(
        "codgeo", "niveau", F.col("time_period").cast("int").alias("year"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in cats]
    )
    out = stack_levels([communes_out, upper])
    return out.select("codgeo", "niveau", "year", *[F.col(c).cast("double") for c in cats])


def local_services(spark: SparkSession, base: str) -> DataFrame:
    """Counts of nine facility types: every commune for the latest year, departments and regions for each year."""
    return build_local_services(read(spark, base, "cube_records"), read(spark, base, "communes"))


# Centre types published as columns, keyed by the cleaned type.
CENTRE_TYPES = {"cada": "CADA", "huda": "HUDA", "prahda": "PRAHDA", "cph": "CPH", "caes": "CAES", "disp_refu": "DISPOSITIF REFUGIES"}


def build_reception_capacity(centres: DataFrame, communes: DataFrame) -> DataFrame:
    """Places per centre type at commune, department and region level.

    Each located centre goes to its nearest commune; the department and region
    come from that commune. Places are summed per type; a type with no centre
    in a territory is NULL.
    """
    near = build_nearest_commune(centres, communes)
    kind = F.upper(F.trim(F.col("type")))
    facts = centres.select("id", kind.alias("_kind"), int_from_float_text("places").alias("_places")).filter(F.col("_kind").isin(list(CENTRE_TYPES.values())))
    ref = commune_reference(communes).select(F.col("code").alias("codgeo"), "dep", "reg")
    j = facts.join(near, "id", "inner").join(ref, "codgeo", "left")
    aggs = {}
    for col, label in CENTRE_TYPES.items():
        # sum of places; NULL when no centre of the type is there
        aggs[col] = F.when(F.count_if(F.col("_kind") == label) > 0, F.sum(F.when(F.col("_kind") == label, F.col("_places"))))
    out = rollup_hierarchy(j, {COMMUNE: "codgeo", DEPARTEMENT: "dep", REGION: "reg"}, [], aggs)
    out = out.filter(F.col("codgeo").isNotNull())
    return out.select("codgeo", "niveau", *[F.col(c).cast("bigint") for c in CENTRE_TYPES])


def reception_capacity(spark: SparkSession, base: str) -> DataFrame:
    """Places in asylum and refugee centres by centre type, at commune, department and region level."""
    return build_reception_capacity(read(spark, base, "centres"), read(spark, base, "communes"))
