"""Operators checked on small rows built here, odd rows included, against
brute force or exact round trips."""

import math
import random

import pytest
from pyspark.sql import functions as F

from territoria.functions.geo import haversine_km
from territoria.functions.text import sanitize_name
from territoria.operators.nearest import nearest_sites
from territoria.plans.services import build_local_services
from territoria.sources import cube
from territoria.sources.csv_text import clean_header, split_fields


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp, dl = p2 - p1, math.radians(lon2 - lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(a))


def test_nearest_sites_equals_brute_force(spark):
    rng = random.Random(7)
    # made-up sites: a dense cluster, a few far away, two at the same place, one by the antimeridian
    sites = [(f"S{i:03d}", 45 + rng.uniform(-1, 1), 2 + rng.uniform(-1, 1)) for i in range(60)]
    sites += [("F001", -33.9, 151.2), ("F002", 64.1, -21.9), ("T001", 10.0, 10.0), ("T000", 10.0, 10.0), ("W001", 0.0, 179.9)]
    points = [(i, 45 + rng.uniform(-3, 3), 2 + rng.uniform(-3, 3)) for i in range(80)]
    points += [(1000, 10.0, 10.0), (1001, 0.0, -179.95), (1002, 89.9, 0.0), (1003, -89.9, 45.0), (1004, -20.0, 100.0)]
    sdf = spark.createDataFrame(sites, "code string, lat double, lon double")
    pdf = spark.createDataFrame(points, "id long, lat double, lon double")
    got = {r.id: (r.code, r.distance_km) for r in nearest_sites(pdf, sdf).collect()}
    assert len(got) == len(points)
    for pid, lat, lon in points:
        best = min((round(_hav(lat, lon, s_lat, s_lon), 6), code) for code, s_lat, s_lon in sites)
        assert got[pid][0] == best[1], pid
        assert got[pid][1] == pytest.approx(best[0], abs=1e-5)


def test_haversine_matches_python(spark):
    df = spark.createDataFrame([(48.85, 2.35, 45.76, 4.84)], "a double, b double, c double, d double")
    got = df.select(haversine_km("a", "b", "c", "d").alias("km")).first().km
    assert got == pytest.approx(_hav(48.85, 2.35, 45.76, 4.84), rel=1e-9)


def test_sanitize_name(spark):
    expected = {
        "Été 2022": "ete_2022", "2022": "col_2022", "": "", "  ": "", "Nom  commune!": "nom__commune", "__x__": "x",
        "Ĳssel": "ijssel", "ÿ": "y", "9abc": "col_9abc", "a" * 80: "a" * 63, "Taux (%)": "taux", "_": "",
    }
    df = spark.createDataFrame([(n,) for n in expected], "n string")
    got = {r.n: r.s for r in df.select("n", sanitize_name(F.col("n")).alias("s")).collect()}
    assert got == expected


def test_csv_split_and_header(spark):
    # made-up CSV lines with quotes, empty fields and repeated or empty header names
    df = spark.createDataFrame([('a;"b;c";;"d""e"',), ("Code;code;;Libellé;Code",)], "line string")
    rows = df.select(split_fields(F.col("line"), ";").alias("f"), clean_header(split_fields(F.col("line"), ";")).alias("h")).collect()
    assert rows[0].f == ["a", "b;c", "", 'd"e']
    assert rows[1].h == ["code", None, None, "libelle", None]


def test_current_cube_latest_load_wins_and_merge_is_idempotent(spark, tmp_path):
    rec = '{"dimensions": {"GEO": "2025-COM-01001", "TIME_PERIOD": "2022", "SEX": "F"}, "measures": {"OBS_VALUE_NIVEAU": {"value": %s}}}'
    rows = [
        (1, "s", rec % "1.5", "2024-01-01 00:00:00"),
        (2, "s", rec % "1.5", "2024-01-01 00:00:00"),
        (3, "s", rec % '"2,5"', "2024-06-01 00:00:00"),
        (4, "s", (rec % "7").replace("COM-01001", "COM-01002"), "2024-02-01 00:00:00"),
        (5, "s", (rec % '"NA"').replace('"2022"', '"2021"'), "2024-02-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "id long, source string, data string, created_at string").withColumn(
        "created_at", F.to_timestamp_ntz("created_at")
    )
    cur = {(r.geo, r.time_period): r.value for r in cube.current_records(cube.parse_cube_records(df)).collect()}
    assert cur == {("2025-COM-01001", "2022"): 2.5, ("2025-COM-01002", "2022"): 7.0, ("2025-COM-01001", "2021"): None}
    path = str(tmp_path / "current")
    first = sorted(map(tuple, cube.upsert_into(spark, path, df).collect()))
    again = sorted(map(tuple, cube.upsert_into(spark, path, df).collect()))
    assert first == again and len(first) == 3


def test_json_record_helpers(spark):
    from territoria.functions.jsonx import explode_first, explode_records, flatten_keys

    # made-up pages: an array, an empty array, an object, and a non-array value
    df = spark.createDataFrame([(1, '{"results": [{"a": 1, "b": "x"}, {"a": 2}]}'), (2, '{"results": []}'), (3, '{"results": 5}')], "id int, t string")
    df = df.select("id", F.parse_json("t").alias("v"))
    recs = explode_records(df, "v", "$.results", keep=["id"])
    assert recs.count() == 2
    flat = sorted(tuple(r) for r in flatten_keys(recs, "record", keep=["id"]).collect())
    assert flat == [(1, "1", "x"), (1, "2", None)]
    codes = spark.createDataFrame([("a", ["01000", None, "01002"]), ("b", [None, "02000"]), ("c", [])], "k string, cp array<string>")
    got = sorted(tuple(r) for r in explode_first(codes, "cp", 2, keep=["k"]).collect())
    assert got == [("a", "01000"), ("b", "02000")]


def test_seed_bronze_and_export_round_trip(spark, tmp_path):
    from territoria.sources.tables import export_records, materialize, read_seed, write_bronze

    seed = tmp_path / "seed.csv"
    # made-up lookup rows with a leading zero and an accent
    seed.write_text("code;libelle;rang\n01;Ain;1\n2A;Corse-du-Sud;2\n07;Ardèche;\n", encoding="utf-8")
    df = read_seed(spark, str(seed), "code string, libelle string, rang int", sep=";")
    assert sorted(tuple(r) for r in df.collect()) == [("01", "Ain", 1), ("07", "Ardèche", None), ("2A", "Corse-du-Sud", 2)]
    write_bronze(df, str(tmp_path / "bronze"), ["code"], comments={"code": "department code"})
    bronze = spark.read.parquet(str(tmp_path / "bronze"))
    assert bronze.columns == ["id", "code", "libelle", "rang", "created_at"]
    assert bronze.select("id").distinct().count() == 3
    table = materialize(df, "silver", "departements", base=str(tmp_path))
    assert table.count() == 3
    export_records(table, ["code", "libelle"], str(tmp_path / "out"), "json")
    back = spark.read.json(str(tmp_path / "out"))
    assert sorted(tuple(r) for r in back.select("code", "libelle").collect()) == [("01", "Ain"), ("07", "Ardèche"), ("2A", "Corse-du-Sud")]


def test_latest_services_year_counts_district_records(spark):
    record = lambda geo, year: '{"dimensions": {"GEO": "%s", "TIME_PERIOD": "%s", "FACILITY_TYPE": "A122"}, "measures": {"OBS_VALUE_NIVEAU": {"value": 3}}}' % (geo, year)
    rows = [(1, "services", record("2025-COM-01001", "2022"), None), (2, "services", record("2025-ARM-75101", "2023"), None)]
    records = spark.createDataFrame(rows, "id long, source string, data string, created_at timestamp")
    named = "struct<code string, nom string>"
    communes = spark.createDataFrame(
        [("01001", "A", "commune-actuelle", 1, 1.0, 1.0, ["01000"], ("01", "a"), ("84", "b"), None)],
        f"code string, nom string, type string, population int, centre_lon double, centre_lat double, codes_postaux array<string>, departement {named}, region {named}, epci {named}",
    )
    found = build_local_services(records, communes).collect()
    assert [(r.codgeo, r.year, r.a122) for r in found] == [("01001", 2023, 0.0)]


def test_nearest_sites_among_many_in_one_place(spark):
    """Sites of one place are compared once, so no task holds every pair of point and site."""
    points = spark.range(300).selectExpr("id", "48.0 + id / 1000.0D as lat", "2.0D as lon")
    sites = spark.range(2000).selectExpr("lpad(cast(2000 - id as string), 5, '0') as code", "48.0D + id % 2 as lat", "2.0D as lon")
    found = nearest_sites(points, sites)
    assert {(r.code, r.distance_km == 0) for r in found.filter("id = 0").collect()} == {("00002", True)}
    assert {r.code for r in found.collect()} == {"00002"}
    assert "min(struct(d," not in found._jdf.queryExecution().optimizedPlan().toString()


def test_nearest_sites_sends_no_site_to_every_task(spark):
    """A task's memory must not hold all sites, so the search may not broadcast them."""
    points = spark.range(20).selectExpr("id", "48.0 + id / 100.0D as lat", "2.0D as lon")
    sites = spark.range(20).selectExpr("cast(id as string) as code", "48.0 + id / 100.0D as lat", "2.0D as lon")
    found = nearest_sites(points, sites)
    assert "broadcast" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert {r.id: r.code for r in found.collect()} == {i: str(i) for i in range(20)}


def test_nearest_sites_outside_the_globe(spark):
    """Made-up places beyond the poles, on the last meridian or that are no number still get a site."""
    sites = spark.createDataFrame([("A", 10.0, 10.0), ("B", 10.0, -179.9)], "code string, lat double, lon double")
    places = [(1, 95.0, 10.0), (2, -100.0, 10.0), (3, 10.0, 180.0), (4, float("nan"), 10.0), (5, 10.0, 370.0)]
    found = nearest_sites(spark.createDataFrame(places, "id long, lat double, lon double"), sites)
    got = {r.id: r.code for r in found.collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert (got[3], got[5]) == ("B", "A")
