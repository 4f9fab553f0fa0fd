"""Population indicators: households, density, structure, poverty, income, groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.functions.codes import COMMUNE, DEPARTEMENT, REGION, territory_key
from territoria.functions.numbers import clean_decimal_comma, int_from_float_text, number_from_text
from territoria.operators.aggregates import rollup_hierarchy, weighted_mean
from territoria.operators.joins import remap_codes
from territoria.operators.setops import stack_levels
from territoria.plans.common import cube_cells, commune_reference
from territoria.plans.tables import read
from territoria.sources.csv_text import keep_latest_file, read_csv_source
from territoria.sources.cube import dim
from territoria.sources.json_pages import load_records

HOUSEHOLD_YEAR = 2021


# --- households ---------------------------------------------------------------

def build_households(lines: DataFrame, code_changes: DataFrame, communes: DataFrame, year: int = HOUSEHOLD_YEAR) -> DataFrame:
    """Households and mean occupants per commune, department and region.

    Commune rows of the household census (latest file per code) are remapped
    from retired to current codes first, then summed: ``nb_menages = sum(NB)``
    and ``nb_occ_moyen`` the mean household size weighted by ``NB``. The three
    levels come from one grouping-sets aggregation; departments and regions use
    the commune reference, so codes unknown to it appear at commune level only.
    """
    rows = read_csv_source(lines, "menages", ["nivgeo", "codgeo", "nperc", "nb"]).filter(F.col("nivgeo") == "COM")
    rows = keep_latest_file(rows, "codgeo")
    rows = remap_codes(rows, code_changes, "codgeo")
    ref = commune_reference(communes).select(F.col("code").alias("codgeo"), "dep", "reg")
    facts = rows.select("codgeo", number_from_text("nperc").alias("nperc"), number_from_text("nb").alias("nb")).join(ref, "codgeo", "left")
    out = rollup_hierarchy(
        facts,
        {COMMUNE: "codgeo", DEPARTEMENT: "dep", REGION: "reg"},
        [],
        {"nb_menages": F.sum("nb"), "nb_occ_moyen": weighted_mean("nperc", "nb")},
        key="codgeo",
        level_col="niveau_geo",
    )
    out = out.filter(F.col("codgeo").isNotNull() | (F.col("niveau_geo") == COMMUNE))
    out = out.filter(~((F.col("niveau_geo") == REGION) & (F.col("codgeo") == "reg")))
    return out.select("codgeo", F.lit(year).alias("year"), F.col("nb_menages").cast("double"), F.col("nb_occ_moyen").cast("double"), "niveau_geo")


def households(spark: SparkSession, base: str) -> DataFrame:
    """Household counts and mean occupants for 2021 at three levels, retired codes remapped first."""
    return build_households(read(spark, base, "csv_lines"), read(spark, base, "code_changes"), read(spark, base, "communes"))


# --- area cube ------------------------------------------------------------------

def build_population_density(records: DataFrame, year: int = 2022) -> DataFrame:
    """Inhabitants per km² per territory: population and area (hectares) are the
    integer parts of the cube values; density = POP / (SUP / 100), rounded."""
    cells = cube_cells(records, "population_superficie", period=str(year)).filter(dim("OCS") == "_T")
    trunc = F.col("value").cast("bigint")
    agg = cells.groupBy("codgeo", "niveau").agg(
        F.max(F.when(dim("RP_MEASURE") == "POP", trunc)).alias("population"),
        F.max(F.when(dim("RP_MEASURE") == "SUP", trunc)).alias("superficie_ha"),
        F.count_if(dim("RP_MEASURE").isin("POP", "SUP")).alias("_n"),
    ).filter(F.col("_n") > 0)
    dens = F.when(F.col("superficie_ha") != 0, F.round(F.col("population") / (F.col("superficie_ha") / F.lit(100.0)), 0))
    return agg.select("codgeo", "niveau", F.lit(year).alias("year"), "population", "superficie_ha", dens.cast("bigint").alias("densite"))


def population_density(spark: SparkSession, base: str) -> DataFrame:
    """Inhabitants per square kilometre in 2022 for communes, departments and regions."""
    return build_population_density(read(spark, base, "cube_records"))


def build_municipal_population(records: DataFrame, year: int = 2022) -> DataFrame:
    """Total population of each commune from the area cube (integer part)."""
    cells = cube_cells(records, "population_superficie", levels=("COM",), period=str(year))
    cells = cells.filter((dim("OCS") == "_T") & (dim("RP_MEASURE") == "POP"))
    return cells.groupBy(F.col("code").alias("codgeo")).agg(F.max(F.col("value").cast("bigint")).alias("population_totale")).select(
        "codgeo", "population_totale", F.lit(year).alias("year")
    )


def municipal_population(spark: SparkSession, base: str) -> DataFrame:
    """Total population of each commune in 2022 from the area cube."""
    return build_municipal_population(read(spark, base, "cube_records"))


# --- age, sex and class structure -----------------------------------------------

AGE_BANDS = {"0015": "Y_LT15", "1524": "Y15T24", "2539": "Y25T39", "4054": "Y40T54", "5564": "Y55T64", "6579": "Y65T79", "80P": "Y_GE80"}
OVERLAPPING_AGE_BANDS = ["Y_LT20", "Y20T64", "Y_GE65"]
CLASSES = ["1", "2", "3", "4", "5", "6", "7", "9"]


def build_population_structure(records: DataFrame, year: int = 2022) -> DataFrame:
    """Population by sex and age band and over-15 population by occupational class.

    Each output column is a condition over the cube's dimensions, summed in one
    aggregation per cube (no self-joins); the two cubes are then joined on the
    territory. Only territories with female age rows and class rows appear.
    """
    age = cube_cells(records, "population_by_age_gender", period=str(year)).filter(~F.coalesce(dim("AGE").isin(OVERLAPPING_AGE_BANDS), F.lit(False)))
    sex, ag = dim("SEX"), dim("AGE")

    def cell(cond):
        return F.sum(F.when(cond, F.col("value")))

    age_cols = [cell((sex == "_T") & (ag == "_T")).alias("POP")]
    for letter, code in (("F", "F"), ("H", "M")):
        age_cols.append(cell((sex == code) & (ag == "_T")).alias("POP" + letter))
        age_cols += [cell((sex == code) & (ag == band)).alias(letter + name) for name, band in AGE_BANDS.items()]
    age_cols.append(F.count_if(sex == "F").alias("_n_female"))
    ages = age.groupBy("codgeo").agg(*age_cols).filter(F.col("_n_female") > 0).drop("_n_female")

    cls = cube_cells(records, "population_categorie_socio_pro", period=str(year))
    pcs = dim("PCS")
    classes = cls.groupBy("codgeo").agg(cell(pcs == "_T").alias("POP15P"), *[cell(pcs == c).alias("C" + c) for c in CLASSES])
    order = ["POP", "POPF", *["F" + n for n in AGE_BANDS], "POPH", *["H" + n for n in AGE_BANDS], "POP15P", *["C" + c for c in CLASSES]]
    out = ages.join(classes, "codgeo", "inner")
    return out.select("codgeo", F.lit(year).alias("year"), *[F.col(c).cast("double") for c in order])


def population_structure(spark: SparkSession, base: str) -> DataFrame:
    """Population in 2022 by sex and age band, with the over-15 total by occupational class."""
    return build_population_structure(read(spark, base, "cube_records"))


# --- poverty and income ---------------------------------------------------------

POVERTY_SOURCES = {COMMUNE: "taux_pauvrete_communes", DEPARTEMENT: "taux_pauvrete_departements", REGION: "taux_pauvrete_regions"}
DISTRICT_PREFIXES = ["751", "693", "132"]


def build_poverty_rates(lines: DataFrame, year: int = 2021) -> DataFrame:
    """Poverty rates at 40, 50 and 60 % for three levels; secret (``s``) and
    unavailable (``nd``) values are NULL; district codes are removed."""
    frames = []
    for level, source in POVERTY_SOURCES.items():
        rows = keep_latest_file(read_csv_source(lines, source, ["codgeo", "tp4021", "tp5021", "tp6021"]), "codgeo")
        if level == COMMUNE:
            for p in DISTRICT_PREFIXES:
                rows = rows.filter(~F.coalesce(F.col("codgeo").startswith(p), F.lit(False)))
        frames.append(
            rows.select(
                territory_key(F.lit(level), F.col("codgeo")).alias("codgeo"),
                F.lit(level).alias("niveau"),
                F.lit(year).alias("year"),
                clean_decimal_comma("tp4021").alias("tp40"),
                clean_decimal_comma("tp5021").alias("tp50"),
                clean_decimal_comma("tp6021").alias("tp60"),
            )
        )
    return stack_levels(frames).distinct()


def poverty_rates(spark: SparkSession, base: str) -> DataFrame:
    """Poverty rates at 40, 50 and 60 percent for 2021 at three levels, secret values kept null."""
    return build_poverty_rates(read(spark, base, "csv_lines"))


def build_median_income(lines: DataFrame, year: int = 2021) -> DataFrame:
    """The supplied median disposable income per commune, latest file per code."""
    rows = keep_latest_file(read_csv_source(lines, "salaire_median", ["codgeo", "libgeo", "q221"]), "codgeo")
    return rows.select("codgeo", "libgeo", int_from_float_text("q221").alias("q221"), F.lit(year).alias("year"))


def median_income(spark: SparkSession, base: str) -> DataFrame:
    """Publish the supplied 2021 median disposable income per commune."""
    return build_median_income(read(spark, base, "csv_lines"))


# --- groupings of communes -----------------------------------------------------

def build_grouping_members(lines: DataFrame) -> DataFrame:
    """The grouping register: each member with its grouping's name, member count
    and populations (latest file per member)."""
    cols = ["siren_membre", "nom_du_groupement", "nombre_de_membres", "population_totale", "population_totale_du_membre_du_groupement"]
    rows = keep_latest_file(read_csv_source(lines, "intercommunalites", cols), "siren_membre")
    return rows.select(
        F.col("siren_membre").alias("codgeo"),
        "nom_du_groupement",
        int_from_float_text("nombre_de_membres").cast("int").alias("nombre_de_membres"),
        int_from_float_text("population_totale").alias("population_totale"),
        int_from_float_text("population_totale_du_membre_du_groupement").alias("population_totale_du_membre"),
    )


def grouping_members(spark: SparkSession, base: str) -> DataFrame:
    """Publish the grouping register with member counts and populations."""
    return build_grouping_members(read(spark, base, "csv_lines"))


def build_grouping_profile(communes: DataFrame, records: DataFrame, pages: DataFrame) -> DataFrame:
    """Per commune: legal (PTOT) and municipal (PMUN) populations beside its
    grouping's member count, population totals and published population.

    Members are communes with a grouping and with population records; grouping
    totals are aggregated once per grouping and joined back.
    """
    pop = cube_cells(records, "population_totale", levels=("COM",))
    trunc = F.col("value").cast("bigint")
    per_commune = pop.groupBy(F.col("code").alias("codgeo")).agg(
        F.sum(F.when(dim("POPREF_MEASURE") == "PTOT", trunc)).alias("ptot_commune"),
        F.sum(F.when(dim("POPREF_MEASURE") == "PMUN", trunc)).alias("pmun_commune"),
    )
    ref = commune_reference(communes).filter(F.col("epci_code").isNotNull()).select(
        F.col("code").alias("codgeo"), "nom", F.col("epci_nom").alias("raison_sociale"), "epci_code", "population"
    )
    members = ref.join(per_commune, "codgeo", "inner")
    totals = members.groupBy("epci_code").agg(
        F.count(F.lit(1)).alias("nb_membres"),
        F.sum("ptot_commune").alias("total_ptot_communes"),
        F.sum("pmun_commune").alias("total_pmun_communes"),
        F.sum(F.col("population").cast("bigint")).alias("population_communes"),
    )
    epci = load_records(pages, ["epci"], as_variant=True).select(
        F.try_variant_get("record", "$.code", "string").alias("epci_code"),
        F.try_variant_get("record", "$.population", "bigint").alias("p"),
    ).groupBy("epci_code").agg(F.max("p").alias("epci_population"))
    out = members.join(totals, "epci_code", "inner").join(epci, "epci_code", "left")
    return out.select(
        "codgeo", "nom", "raison_sociale", "ptot_commune", "pmun_commune", "nb_membres",
        "total_ptot_communes", "total_pmun_communes", "population_communes", "epci_population",
    )


def grouping_profile(spark: SparkSession, base: str) -> DataFrame:
    """For each commune, its legal and municipal populations beside its grouping's totals."""
    return build_grouping_profile(read(spark, base, "communes"), read(spark, base, "cube_records"), read(spark, base, "landing_pages"))
