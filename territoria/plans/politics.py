"""Elected leaders and the political-leaning lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import COMMUNE, DEPARTEMENT, REGION, repair_code, territory_key
from territoria.operators.setops import stack_levels
from territoria.plans.common import current_communes
from territoria.plans.tables import read, run_folder
from territoria.sources.csv_text import read_csv_source
from territoria.sources.tables import materialize

UNKNOWN_LEANING = "Non connu"
# Functions of the published leaders, with their level and the code column naming their territory.
LEADER_FUNCTIONS = {
    "Maire": (COMMUNE, "com_code"),
    "Président du conseil départemental": (DEPARTEMENT, "dep_code"),
    "Président du conseil régional": (REGION, "reg_code"),
}


def build_leaning_labels(leanings: DataFrame) -> DataFrame:
    """One label per leaning code.

    Codes are trimmed of white space (case kept); a repeated header row and empty codes are
    dropped; a code with several labels keeps the least by code-point order,
    trimmed.
    """
    trimmed = lambda c: F.regexp_replace(c, r"^\s+|\s+$", "")
    code = trimmed(F.col("code_nuance"))
    rows = leanings.select(code.alias("code_nuance"), "libelle").filter(F.col("code_nuance").isNotNull() & (F.col("code_nuance") != "") & (F.col("code_nuance") != "code_nuance"))
    return rows.groupBy("code_nuance").agg(trimmed(F.min("libelle")).alias("libelle"))


def leaning_labels(spark: SparkSession, base: str) -> DataFrame:
    """The political-leaning lookup with one label per code, stored as a typed seed table."""
    return materialize(build_leaning_labels(read(spark, base, "leanings")), "seed", "leanings", base=run_folder(spark, base, "tables"))


def build_elected_leaders(lines: DataFrame, leanings: DataFrame) -> DataFrame:
    """Mayors and council presidents with their political leaning.

    A mayor's leaning comes from municipal candidates with the same surname,
    given name and commune code (candidate codes longer than 5 characters lose
    their third character); with several matches the least label wins; no
    match gives ``Non connu``.
    """
    elus = read_csv_source(lines, "elus", ["nom_de_l_elu", "prenom_de_l_elu", "libelle_de_la_fonction", "com_code", "dep_code", "reg_code"])
    fonction = F.col("libelle_de_la_fonction")
    niveau, codgeo = None, None
    for label, (level, col) in LEADER_FUNCTIONS.items():
        code = F.concat(F.lit("reg"), F.col(col)) if level == REGION else F.col(col)
        niveau = F.when(fonction == label, F.lit(level)) if niveau is None else niveau.when(fonction == label, F.lit(level))
        codgeo = F.when(fonction == label, code) if codgeo is None else codgeo.when(fonction == label, code)
    leaders = elus.filter(fonction.isin(list(LEADER_FUNCTIONS))).select(
        codgeo.alias("codgeo"), niveau.alias("niveau"), F.col("nom_de_l_elu").alias("nom"), F.col("prenom_de_l_elu").alias("prenom"), fonction.alias("fonction")
    ).distinct()

    cands = read_csv_source(lines, "candidats_municipales", ["nom", "prenom", "code_officiel_commune", "code_nuance"]).select(
        F.col("nom").alias("_cnom"), F.col("prenom").alias("_cprenom"), repair_code("code_officiel_commune").alias("_ccode"), F.col("code_nuance").alias("_cnuance")
    ).distinct()
    labels = build_leaning_labels(leanings).select(F.col("code_nuance").alias("_cnuance"), F.col("libelle").alias("_label"))
    cands = cands.join(labels, "_cnuance", "left")
    cond = (F.col("niveau") == COMMUNE) & (F.col("nom") == F.col("_cnom")) & (F.col("prenom") == F.col("_cprenom")) & (F.col("codgeo") == F.col("_ccode"))
    j = leaders.join(cands, cond, "left")
    keys = ["codgeo", "niveau", "nom", "prenom", "fonction"]
    out = j.groupBy(*keys).agg(F.min("_label").alias("_label"))
    return out.select(*keys[:4], "fonction", F.coalesce("_label", F.lit(UNKNOWN_LEANING)).alias("nuance"))


def elected_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Mayors and council presidents with their political leaning, defaulting to 'Non connu'."""
    return build_elected_leaders(read(spark, base, "csv_lines"), read(spark, base, "leanings"))


def build_territory_leaders(leaders: DataFrame, communes: DataFrame, admin_units: DataFrame) -> DataFrame:
    """Directory of territories and their leaders, from the rows of :func:`build_elected_leaders`.

    The current communes, departments and regions are stacked with their level, and one
    join on level and code names every leader's territory. A territory without a leader
    keeps a row, as does a leader whose code is missing or names no territory.
    """
    units = admin_units.filter(F.col("type").isin(DEPARTEMENT, REGION)).distinct()
    territories = stack_levels([
        current_communes(communes).select(F.lit(COMMUNE).alias("niveau"), F.col("code").alias("codgeo"), F.col("nom").alias("territoire")),
        units.select(F.col("type").alias("niveau"), territory_key("type", "code").alias("codgeo"), F.col("intitule").alias("territoire")),
    ])
    joined = leaders.join(territories, ["niveau", "codgeo"], "full")
    return joined.select("codgeo", "niveau", "territoire", "nom", "prenom", "fonction", "nuance")


def territory_leaders(spark: SparkSession, base: str) -> DataFrame:
    """Who leads each commune, department and region, with the territories that have no known leader."""
    return build_territory_leaders(elected_leaders(spark, base), read(spark, base, "communes"), read(spark, base, "admin_units"))
