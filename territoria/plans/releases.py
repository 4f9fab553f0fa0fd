"""What new loads change in the published figures."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.plans import housing, population, services
from territoria.plans.tables import read

KEYS = ["indicator", "codgeo", "year", "figure"]
DEFAULT_SINCE = dt.datetime(2025, 7, 1)


def published_figures(records: DataFrame, communes: DataFrame) -> DataFrame:
    """Every figure of the indicators built from cube records, one row each: ``KEYS`` and ``value``."""
    tables = {
        "population_density": population.build_population_density(records),
        "population_structure": population.build_population_structure(records),
        "housing_stock": housing.build_housing_stock(records),
        "local_services": services.build_local_services(records, communes),
    }

    def figures(name: str, table: DataFrame) -> DataFrame:
        columns = [c for c in table.columns if c not in ("codgeo", "niveau", "year")]
        values = F.array(*[F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in columns])
        return table.select(F.lit(name).alias("indicator"), "codgeo", F.col("year").cast("int").alias("year"), F.inline(values))

    return reduce(DataFrame.unionByName, [figures(name, table) for name, table in tables.items()])


def build_release_changes(records: DataFrame, communes: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Figures that differ between the release from loads before ``since`` and the one from all loads.

    A figure missing from a release is null there, and null differs from every number.
    Numbers are compared to six decimals. Both releases are stacked and compared in one
    aggregation, so they need no join.
    """
    before = F.lit(since).cast("timestamp_ntz")
    old = published_figures(records.filter(F.col("created_at") < before), communes).select(*KEYS, F.col("value").alias("old"), F.lit(None).cast("double").alias("new"))
    new = published_figures(records, communes).select(*KEYS, F.lit(None).cast("double").alias("old"), F.col("value").alias("new"))
    both = old.union(new).groupBy(*KEYS).agg(F.max("old").alias("old_value"), F.max("new").alias("new_value"))
    return both.filter(~F.round("old_value", 6).eqNullSafe(F.round("new_value", 6)))


def release_changes(spark: SparkSession, base: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Published figures that differ from the previous release, to review before publishing."""
    return build_release_changes(read(spark, base, "cube_records"), read(spark, base, "communes"), since)
