"""The whole run: raw loads to bronze, every indicator table, then the checks.

Each step writes its result under one run folder, so later steps and users read
stored tables rather than recomputing them, and a lost executor costs at most
the task it was running:

- ``bronze/landing``: raw pages foldered by domain and source;
- ``bronze/json/source={source}``: one row per record of the landed JSON pages;
- ``bronze/csv/tables/{source}``: one all-text table per landed CSV source, and
  ``bronze/csv/rows``: the parsed lines that these and the indicators are built from;
- ``bronze/cube_current``: the merged current cube table (versioned);
- ``gold/{table}``: every indicator table;
- ``quality/report`` and ``quality/failures/{check}``: the checks, run last.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.plans import checks, education, employment, geography, housing, ingest, politics, population, services
from territoria.plans.tables import Inputs, read
from territoria.session import run_jobs
from territoria.sources import cube

# Indicator tables in build order: table name -> function of (spark, base).
INDICATORS = {
    "territory_hierarchy": geography.territory_hierarchy,
    "territory_size_classes": geography.territory_size_classes,
    "administrative_seats": geography.administrative_seats,
    "grouping_members": population.grouping_members,
    "grouping_profile": population.grouping_profile,
    "households": population.households,
    "population_density": population.population_density,
    "municipal_population": population.municipal_population,
    "population_structure": population.population_structure,
    "poverty_rates": population.poverty_rates,
    "median_income": population.median_income,
    "job_seekers": employment.job_seekers,
    "employment_by_sector": employment.employment_by_sector,
    "commuter_volumes": employment.commuter_volumes,
    "commuter_flows": employment.commuter_flows,
    "hiring_summary": employment.hiring_summary,
    "hiring_by_occupation": employment.hiring_by_occupation,
    "hiring_by_sector": employment.hiring_by_sector,
    "housing_stock": housing.housing_stock,
    "social_housing_history": housing.social_housing_history,
    "social_housing_snapshot": housing.social_housing_snapshot,
    "class_sizes": education.class_sizes,
    "local_services": services.local_services,
    "reception_capacity": services.reception_capacity,
    "elected_leaders": politics.elected_leaders,
}


def build_all(spark: SparkSession, base: str, out_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Run the whole build from the raw tables in ``base`` into ``out_dir``.

    Returns one row per written table and per check: ``layer`` (``bronze``,
    ``gold`` or ``quality``), ``name``, ``rows`` (rows stored, or failing rows
    for a check) and ``passed`` (NULL for tables). Row counts are read from the
    stored files.
    """
    written: list[tuple[str, str, str]] = []

    landing_dir = os.path.join(out_dir, "bronze", "landing")
    ingest.land_raw_pages(spark, base, landing_dir)
    written.append(("bronze", "landing", landing_dir))

    bronze_dir = os.path.join(out_dir, "bronze")
    loaded = ingest.load_bronze_tables(spark, base, bronze_dir)

    cube_dir = os.path.join(out_dir, "bronze", "cube_current")
    cube.upsert_into(spark, cube_dir, read(spark, base, "cube_records"))
    written.append(("bronze", "cube_current", None))

    # indicators and checks read the parsed lines and the merged cube table just written, not raw text
    inputs = Inputs(base, {"csv_lines": os.path.join(bronze_dir, "csv", "rows"), "cube_records": cube.current_version(spark, cube_dir)})

    gold = {name: os.path.join(out_dir, "gold", name) for name in INDICATORS if tables is None or name in tables}

    def write(name: str) -> None:
        if name == "social_housing_snapshot" and "social_housing_history" in gold:
            table = housing.build_social_housing_snapshot(spark.read.parquet(gold["social_housing_history"]))
        else:
            table = INDICATORS[name](spark, inputs)
        table.write.mode("overwrite").parquet(gold[name])

    # the snapshot is taken from the stored history, so it follows the others
    last = [name for name in gold if name == "social_housing_snapshot"]
    for names in ([name for name in gold if name not in last], last):
        run_jobs({name: partial(write, name) for name in names})
    written += [("gold", name, path) for name, path in gold.items()]

    report = checks.write_quality_suite(spark, inputs, os.path.join(out_dir, "quality"))

    parts = []
    for layer, name, path in written:
        df = cube.read_current_table(spark, cube_dir) if path is None else spark.read.parquet(path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), F.lit(name).alias("name"), "rows"))
    summary = loaded.select(F.lit("bronze").alias("layer"), F.concat("format", F.lit("/"), "source").alias("name"), F.col("n_rows").alias("rows"))
    for p in parts:
        summary = summary.unionByName(p)
    summary = summary.withColumn("passed", F.lit(None).cast("boolean"))
    checks_part = report.select(F.lit("quality").alias("layer"), F.col("check").alias("name"), F.col("failing_rows").alias("rows"), "passed")
    return summary.unionByName(checks_part)
