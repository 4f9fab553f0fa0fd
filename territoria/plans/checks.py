"""Data checks over the raw tables and the indicator tables.

Each check returns its offending rows; an empty result passes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import BIG_CITIES, COMMUNE, repair_code
from territoria.operators import quality
from territoria.operators.aggregates import duplicate_keys
from territoria.operators.joins import remap_codes, rows_with_repeated_key
from territoria.operators.setops import stack_levels, symmetric_difference
from territoria.plans.geography import build_territory_hierarchy
from territoria.plans.population import build_households, build_municipal_population
from territoria.plans.tables import read, run_folder
from territoria.session import run_jobs
from territoria.sources import cube
from territoria.sources.csv_text import read_csv_source

# Centre types accepted as they are written (case and spaces count).
ACCEPTED_CENTRE_TYPES = ["CADA", "HUDA", "PRAHDA", "CPH", "CAES", "DISPOSITIF REFUGIES"]


def communes_missing_population(spark: SparkSession, base: str) -> DataFrame:
    """Communes (any type) whose population is NULL."""
    return quality.check_not_null(read(spark, base, "communes"), "population").select("code", "nom", "type")


def build_repeated_mayor_communes(lines: DataFrame) -> DataFrame:
    """Communes with more than one distinct (surname, given name) mayor across the officials files."""
    elus = read_csv_source(lines, "elus", ["nom_de_l_elu", "prenom_de_l_elu", "libelle_de_la_fonction", "com_code"])
    mayors = elus.filter((F.col("libelle_de_la_fonction") == "Maire") & F.col("com_code").isNotNull())
    pairs = mayors.select("com_code", "nom_de_l_elu", "prenom_de_l_elu").distinct()
    return pairs.groupBy("com_code").agg(F.count(F.lit(1)).alias("n_mayors")).filter(F.col("n_mayors") > 1)


def repeated_mayor_communes(spark: SparkSession, base: str) -> DataFrame:
    """Report communes with more than one distinct mayor across the officials files."""
    return build_repeated_mayor_communes(read(spark, base, "csv_lines"))


def unknown_centre_types(spark: SparkSession, base: str) -> DataFrame:
    """Reception centres whose non-NULL type is not one of the six accepted values."""
    return quality.check_accepted(read(spark, base, "centres"), "type", ACCEPTED_CENTRE_TYPES).select("id", "type")


def orphan_basin_communes(spark: SparkSession, base: str) -> DataFrame:
    """Basin memberships whose commune code is unknown to the commune reference."""
    members = read(spark, base, "basin_members")
    return quality.check_references(members, "code_commune_insee", read(spark, base, "communes"), "code").select("code_commune_insee", "code_bassin_bmo", "dep")


def orphan_seats(spark: SparkSession, base: str) -> DataFrame:
    """Department and region seats naming no current commune."""
    current = read(spark, base, "communes").filter(F.col("type") == "commune-actuelle")
    units = read(spark, base, "admin_units")
    return quality.check_references(units, "chef_lieu", current, "code").select("code", "type", "chef_lieu").distinct()


def negative_cube_values(spark: SparkSession, base: str) -> DataFrame:
    """Current cube records (one per record key) whose value is below 0."""
    records = read(spark, base, "cube_records")
    cur = records if cube.is_merged(records) else cube.current_records(cube.parse_cube_records(records))
    return quality.check_non_negative(cur, "value").select("source", "geo", "time_period", "dims", "value")


def missing_big_cities(spark: SparkSession, base: str) -> DataFrame:
    """The three largest cities' codes absent from the territory hierarchy."""
    hier = build_territory_hierarchy(read(spark, base, "communes")).select(F.col("CODGEO").alias("codgeo"))
    return quality.check_required_keys(spark, hier, "codgeo", sorted(BIG_CITIES.values()))


def build_population_outside_tolerance(communes: DataFrame, records: DataFrame, lo: float = 0.9, hi: float = 1.1) -> DataFrame:
    """Communes whose reference population differs from the cube's 2022 population by more than 10 %."""
    expected = communes.filter(F.col("type") == "commune-actuelle").select(F.col("code").alias("codgeo"), F.col("population").cast("bigint").alias("expected"))
    actual = build_municipal_population(records).select("codgeo", F.col("population_totale").alias("actual"))
    out = quality.check_tolerance(actual, expected, "codgeo", "expected", "actual", lo, hi)
    return out.select("codgeo", "expected", "actual", "ratio")


def population_outside_tolerance(spark: SparkSession, base: str) -> DataFrame:
    """Report communes whose reference population differs from the cube's 2022 population by more than ten percent."""
    return build_population_outside_tolerance(read(spark, base, "communes"), read(spark, base, "cube_records"))


def crosswalk_open_targets(spark: SparkSession, base: str) -> DataFrame:
    """Code changes whose target never appears as a source code of the crosswalk."""
    xw = read(spark, base, "code_changes")
    return quality.check_crosswalk_closed(xw).select("ancien_code", "code_courant", "annee").distinct()


def build_territory_coverage_gaps(households: DataFrame, hierarchy: DataFrame, upper_bound: str = "975") -> DataFrame:
    """Commune codes found in the household indicator or the hierarchy but not both.

    Codes from ``upper_bound`` upward (compared as text) are left out.
    """
    a = households.filter(F.col("niveau_geo") == COMMUNE).select("codgeo").filter(F.col("codgeo") < upper_bound)
    b = hierarchy.select(F.col("CODGEO").alias("codgeo")).filter(F.col("codgeo") < upper_bound)
    return symmetric_difference(a, b, "codgeo", "households", "hierarchy")


def territory_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Commune codes found in the household indicator or in the hierarchy but not both, tagged by side."""
    communes = read(spark, base, "communes")
    hh = build_households(read(spark, base, "csv_lines"), read(spark, base, "code_changes"), communes)
    return build_territory_coverage_gaps(hh, build_territory_hierarchy(communes))


def repeated_cube_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every raw cube record whose record key occurs more than once, with the key's row count."""
    parsed = cube.parse_cube_records(read(spark, base, "cube_records"))
    rep = rows_with_repeated_key(parsed, cube.KEY)
    return rep.select("id", "source", "geo", "time_period", "dims", "n_rows")


def duplicate_basin_members(spark: SparkSession, base: str) -> DataFrame:
    """Basin memberships appearing more than once, with their counts."""
    return duplicate_keys(read(spark, base, "basin_members"), ["code_commune_insee", "code_bassin_bmo"])


# The suite run after a build: check name -> function of (spark, base).
QUALITY_SUITE = {
    "communes_missing_population": communes_missing_population,
    "repeated_mayor_communes": repeated_mayor_communes,
    "unknown_centre_types": unknown_centre_types,
    "orphan_basin_communes": orphan_basin_communes,
    "orphan_seats": orphan_seats,
    "negative_cube_values": negative_cube_values,
    "missing_big_cities": missing_big_cities,
    "population_outside_tolerance": population_outside_tolerance,
    "crosswalk_open_targets": crosswalk_open_targets,
    "territory_coverage_gaps": territory_coverage_gaps,
}


def write_quality_suite(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Run the suite, writing each check's rows once, then the report beside them.

    Writes ``{out_dir}/failures/{check}`` (an empty table when the check passes)
    and ``{out_dir}/report``, whose counts are read from the stored rows, so no
    check is computed twice. Returns the report read back from storage.
    """
    def writer(name: str, fn):
        return lambda: fn(spark, base).write.mode("overwrite").parquet(os.path.join(out_dir, "failures", name))

    run_jobs({name: writer(name, fn) for name, fn in QUALITY_SUITE.items()})
    counts = None
    for name in QUALITY_SUITE:
        path = os.path.join(out_dir, "failures", name)
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("failing_rows")).select(
            F.lit(name).alias("check"), "failing_rows"
        )
        counts = part if counts is None else counts.unionByName(part)
    report = counts.withColumn("passed", F.col("failing_rows") == 0)
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def run_quality_suite(spark: SparkSession, base: str) -> DataFrame:
    """Run all data checks and report failing row counts per check.

    The report and failing rows are written under the session's shared folder.
    """
    return write_quality_suite(spark, base, run_folder(spark, base, "quality"))


# Columns of the landed files that hold commune codes, by source.
CODE_COLUMNS = {
    "taux_pauvrete_communes": ["codgeo"],
    "salaire_median": ["codgeo"],
    "menages": ["codgeo"],
    "flux_domicile_travail": ["codgeo", "dclt"],
    "eff_prive": ["code_commune"],
    "logements_sociaux_communes": ["depcom"],
    "elus": ["com_code"],
    "candidats_municipales": ["code_officiel_commune"],
}


def build_commune_code_inventory(lines: DataFrame, records: DataFrame, communes: DataFrame, code_changes: DataFrame) -> DataFrame:
    """Commune codes in the raw sources that the commune reference does not know.

    One row per source, column and code: ``retired`` with the ``new_code`` that the
    crosswalk gives, or ``unknown``. Codes are counted first, so only distinct ones are
    looked up.
    """
    def codes(source: str, columns: list[str]) -> DataFrame:
        rows = read_csv_source(lines, source, [*columns, *["nivgeo"] * (source == "menages")])
        if source == "menages":
            rows = rows.filter(F.col("nivgeo") == "COM")
        value = {c: repair_code(c) if source == "candidats_municipales" else F.col(c) for c in columns}
        return rows.select("source", F.inline(F.array(*[F.struct(F.lit(c).alias("column"), v.alias("code")) for c, v in value.items()])))

    geo = cube.parse_cube_records(records).filter(F.col("level").isin("COM", "ARM")).select("source", F.lit("geo").alias("column"), "code")
    found = stack_levels([geo, *[codes(source, columns) for source, columns in CODE_COLUMNS.items()]])
    found = found.filter(F.col("code").isNotNull()).groupBy("source", "column", "code").agg(F.count("*").alias("n_rows"))
    found = found.join(communes.select("code").distinct(), "code", "left_anti")
    remapped = remap_codes(found.withColumn("new_code", F.col("code")), code_changes, "new_code")
    new_code = F.nullif(F.col("new_code"), F.col("code"))
    status = F.when(new_code.isNull(), "unknown").otherwise("retired")
    return remapped.select("source", "column", "code", status.alias("status"), new_code.alias("new_code"), "n_rows")


def commune_code_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Which raw sources still use retired or unknown commune codes, and so need the crosswalk first."""
    return build_commune_code_inventory(*[read(spark, base, t) for t in ("csv_lines", "cube_records", "communes", "code_changes")])
