"""One row per territory with the figures a newcomer household asks about."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import COMMUNE, DEPARTEMENT, REGION, territory_key
from territoria.operators.setops import stack_levels
from territoria.plans import education, employment, housing, population, services
from territoria.plans.tables import read, run_folder
from territoria.sources.tables import materialize

PLACES = ["cada", "huda", "prahda", "cph", "caes", "disp_refu"]


def named_territories(communes: DataFrame) -> DataFrame:
    """``codgeo, niveau, nom`` of the current communes and of the departments and regions
    they lie in; the least name where a code has several."""
    current = communes.filter(F.col("type") == "commune-actuelle")
    levels = {COMMUNE: ("code", "nom"), DEPARTEMENT: ("departement.code", "departement.nom"), REGION: ("region.code", "region.nom")}
    rows = stack_levels([
        current.select(territory_key(F.lit(level), code).alias("codgeo"), F.lit(level).alias("niveau"), F.col(name).alias("nom"))
        for level, (code, name) in levels.items()
    ])
    return rows.filter("codgeo IS NOT NULL").groupBy("codgeo", "niveau").agg(F.min("nom").alias("nom"))


def latest(df: DataFrame, year: str, **values: Column) -> DataFrame:
    """``values`` of each territory's row with the greatest ``year``."""
    best = df.groupBy("codgeo").agg(F.max_by(F.struct(*[v.alias(k) for k, v in values.items()]), year).alias("best"))
    return best.select("codgeo", "best.*")


def _total(columns: list[str]) -> Column:
    """Sum of the columns, nulls skipped; null if all are."""
    return F.when(F.coalesce(*columns).isNotNull(), sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0)))


def build_territory_profile(communes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """The profile of every territory from its indicator tables, by their names.

    Each table is first brought to one row per territory, so all joins run on the same key
    and partitioning, and none multiplies rows.
    """
    counts = [c for c in tables["local_services"].columns if c not in ("codgeo", "niveau", "year")]
    sizes = [tables[t].select("codgeo", "annee", "moyenne") for t in ("class_sizes", "area_class_sizes")]
    stock = tables["housing_stock"].filter("year = 2022")
    parts = [
        tables["population_density"].select("codgeo", "population", "densite"),
        tables["households"].select("codgeo", "nb_menages"),
        tables["poverty_rates"].groupBy("codgeo").agg(F.max("tp60").alias("tp60")),
        stock.select("codgeo", F.col("LOG").alias("logements"), F.col("LOGVAC").alias("logements_vacants")),
        tables["job_seekers"].filter("YEAR = 'decembre_2023'").select("codgeo", F.col("nb_demandeurs").alias("demandeurs")),
        latest(tables["local_services"], "year", equipements=_total(counts)),
        tables["reception_capacity"].select("codgeo", _total(PLACES).cast("bigint").alias("places")),
        latest(stack_levels(sizes), "annee", eleves_par_classe=F.col("moyenne")),
    ]
    return reduce(lambda profile, part: profile.join(part, "codgeo", "left"), parts, named_territories(communes))


def territory_profile(spark: SparkSession, base: str) -> DataFrame:
    """Housing, employment, income, education, services and reception figures, one row per territory, stored as a table."""
    jobs = [
        population.population_density, population.households, population.poverty_rates, housing.housing_stock, employment.job_seekers,
        services.local_services, services.reception_capacity, education.class_sizes, education.area_class_sizes,
    ]
    profile = build_territory_profile(read(spark, base, "communes"), {job.__name__: job(spark, base) for job in jobs})
    return materialize(profile, "gold", "territory_profile", base=run_folder(spark, base, "tables"))
