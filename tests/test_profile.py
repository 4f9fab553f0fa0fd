"""Figures joined by territory, on small rows made up for the tests."""

from __future__ import annotations

import json

from territoria.plans.education import build_area_class_sizes

COMMUNE = "code string, nom string, type string, departement struct<code string, nom string>, region struct<code string, nom string>"


def test_class_sizes_of_areas(spark):
    def record(dep, reg, year, pupils, classes):
        return {"departement": dep, "region_academique": reg, "rentree_scolaire": year, "sum(nombre_total_eleves)": pupils, "sum(nombre_total_classes)": classes}

    records = [record("AIN", "Île-de-là", "2022", 10, 1), record("Ain ", "ILE DE LA", "2022", 20, 3), record("Aïn", None, "2023", 5, 0), record("nowhere", "x", "2022", 9, 9)]
    pages = spark.createDataFrame([(1, "education_moyenne_eleve_commune", 1, 1, True, json.dumps([*records, records[0]]))], "page_id long, source string, run_id long, page int, success boolean, content string")
    units = spark.createDataFrame([("01", "departement", "Ain"), ("01", "departement", "Ain"), ("01", "region", "Île-de-là")], "code string, type string, intitule string")
    got = sorted(map(tuple, build_area_class_sizes(pages, units).collect()))
    assert got == [("01", "departement", 2022, 40, 5, 8.0), ("01", "departement", 2023, 5, 0, None), ("reg01", "region", 2022, 40, 5, 8.0)]
