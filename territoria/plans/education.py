"""School class sizes per commune and school year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import DEPARTEMENT, REGION, territory_key
from territoria.functions.jsonx import json_path
from territoria.functions.numbers import safe_ratio
from territoria.functions.text import normalize_name
from territoria.plans.common import current_communes
from territoria.plans.tables import read
from territoria.sources.json_pages import load_records

EDUCATION_SOURCE = "education_moyenne_eleve_commune"
PUPILS, CLASSES = "sum(nombre_total_eleves)", "sum(nombre_total_classes)"


def _class_records(pages: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of each education record, with its school year, pupils and classes."""
    r = F.col("record")
    return load_records(pages, [EDUCATION_SOURCE], as_variant=True).select(
        *columns,
        F.try_variant_get(r, "$.rentree_scolaire", "string").try_cast("int").alias("annee"),
        F.try_variant_get(r, json_path(PUPILS), "double").cast("bigint").alias("eleves"),
        F.try_variant_get(r, json_path(CLASSES), "double").cast("bigint").alias("classes"),
    )


def _place(key: str) -> Column:
    """Name of a record's place, normalised for matching."""
    return normalize_name(F.try_variant_get(F.col("record"), f"$.{key}", "string"), trim=True)


def _sizes(rows: DataFrame, *keys: str) -> DataFrame:
    """Pupils, classes and pupils per class; the last from the sums, not a mean of means."""
    agg = rows.groupBy(*keys, "annee").agg(F.sum("eleves").alias("nb_eleves"), F.sum("classes").alias("nb_classes"))
    return agg.select(*keys, "annee", "nb_eleves", "nb_classes", safe_ratio("nb_eleves", "nb_classes", 1, 2).alias("moyenne"))


def build_class_sizes(pages: DataFrame, communes: DataFrame) -> DataFrame:
    """Pupils, classes and pupils per class by commune and school year.

    A record matches the current commune listing its postcode whose normalised
    name equals the record's (postcode is the equi-join key, name the residual);
    unmatched records are dropped and a record matching several communes counts
    for each.
    """
    rows = _class_records(pages, F.try_variant_get(F.col("record"), "$.code_postal", "string").alias("_pc"), _place("commune").alias("_name"))
    ref = current_communes(communes).select(
        F.col("code").alias("codgeo"), F.explode(F.array_distinct("codes_postaux")).alias("_rpc"), normalize_name("nom", trim=True).alias("_rname")
    )
    return _sizes(rows.join(ref, (rows["_pc"] == ref["_rpc"]) & (rows["_name"] == ref["_rname"]), "inner"), "codgeo")


def build_area_class_sizes(pages: DataFrame, admin_units: DataFrame) -> DataFrame:
    """Pupils, classes and pupils per class of departments and regions by school year.

    Records are summed for each pair of place names first, so only one row for each pair
    and year is matched with the units, by level and normalised name; names without a
    match are dropped.
    """
    sums = _class_records(pages, _place("departement").alias("dep"), _place("region_academique").alias("reg"))
    sums = sums.groupBy("dep", "reg", "annee").agg(F.sum("eleves").alias("eleves"), F.sum("classes").alias("classes"))
    areas = F.array(*[F.struct(F.lit(level).alias("niveau"), F.col(name).alias("name")) for level, name in ((DEPARTEMENT, "dep"), (REGION, "reg"))])
    named = sums.select("annee", "eleves", "classes", F.inline(areas))
    units = admin_units.select(F.col("type").alias("niveau"), territory_key("type", "code").alias("codgeo"), normalize_name("intitule", trim=True).alias("name"))
    return _sizes(named.join(units.distinct(), ["niveau", "name"]), "codgeo", "niveau")


def class_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Pupils, classes and pupils per class by commune and school year."""
    return build_class_sizes(read(spark, base, "landing_pages"), read(spark, base, "communes"))


def area_class_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Pupils, classes and pupils per class by school year for departments and regions."""
    return build_area_class_sizes(read(spark, base, "landing_pages"), read(spark, base, "admin_units"))
