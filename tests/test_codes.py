"""Commune codes of raw sources, on small rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from territoria.plans.checks import build_commune_code_inventory

FILES = {
    "menages": ["NIVGEO;CODGEO;NB", "COM;01001;1", "COM;01999;1", "COM;01999;2", "DEP;01;5", "COM;;1"],
    "flux_domicile_travail": ["CODGEO;DCLT", "01001;01999", "99999;01001"],
    "candidats_municipales": ["Code officiel commune;nom", "010999;a", "01001;b"],
    "eff_prive": ['"Code commune","x"', '"01998","a,b"'],
}


def test_codes_the_reference_does_not_know(spark):
    rows = [(s, s, n, line) for s, text in FILES.items() for n, line in enumerate(text, 1)]
    lines = spark.createDataFrame(rows, "source string, file_name string, line_no int, line string").withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    geos = ["2025-COM-01999", "2025-DEP-77", "2025-ARM-69381", "2025-COM-01001"]
    data = [(i, "logements", f'{{"dimensions": {{"GEO": "{geo}"}}, "measures": {{}}}}') for i, geo in enumerate(geos)]
    records = spark.createDataFrame(data, "id long, source string, data string").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    communes = spark.createDataFrame([("01001",), ("69381",)], "code string")
    changes = spark.createDataFrame([(2019, "01999", "01001"), (2018, "01999", "01002"), (2019, "01998", "01998"), (2019, "01001", "01001")], "annee int, ancien_code string, code_courant string")
    got = {tuple(r) for r in build_commune_code_inventory(lines, records, communes, changes).collect()}
    assert got == {
        ("menages", "codgeo", "01999", "retired", "01001", 2),
        ("flux_domicile_travail", "dclt", "01999", "retired", "01001", 1),
        ("flux_domicile_travail", "codgeo", "99999", "unknown", None, 1),
        ("candidats_municipales", "code_officiel_commune", "01999", "retired", "01001", 1),
        ("eff_prive", "code_commune", "01998", "unknown", None, 1),
        ("logements", "geo", "01999", "retired", "01001", 1),
    }
