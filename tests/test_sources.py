"""Landed pages and CSV lines, on small rows made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from territoria.plans.ingest import load_bronze_tables, load_csv_files, load_json_records
from territoria.plans.politics import leaning_labels
from territoria.plans.tables import read
from territoria.sources.csv_text import parse_files
from territoria.sources.cube import flatten_keys, parse_cube_records

PAGES = {
    "an array": ('[{"a": 1}, {"a": 2}]', [{"a": 1}, {"a": 2}]),
    "an empty array": ("[]", []),
    "an envelope": ('{"total": 2, "results": [{"a": 1}, 5]}', [{"a": 1}, 5]),
    "the other envelope": (' {"observations": [{"a": 1}]} ', [{"a": 1}]),
    "results that are no array": ('{"results": 5}', [{"results": 5}]),
    "one object": ('{"a": {"b": null}}', [{"a": {"b": None}}]),
    "a repeated key": ('[{"a": 1, "a": 2}]', [{"a": 2}]),
    "nested arrays": ("[[1], [2]]", [[1], [2]]),
    "a scalar": ("5", []),
    "text after an array": ('[{"a": 1}] trailing', None),
    "a second array": ("[1], [2]", None),
    "a bracket too many": ("[1]]", None),
    "text after an object": ('{"a": 1} {"a": 2}', None),
    "single quotes": ("{'a': 1}", None),
    "an array cut short": ('[{"a": 1}, {"a":', None),
    "no text": ("", None),
    "a web page": ("<html></html>", None),
}


@pytest.fixture
def no_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_csv_lines_are_not_shuffled_for_their_header(spark, no_automatic_broadcast):
    rows = [("s", f"f{f}", n, line) for f in range(3) for n, line in enumerate(["Nom;Prix (€)", "a;1", '"b;c";2'], 1)]
    lines = spark.createDataFrame(rows, "source string, file_name string, line_no int, line string").withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    parsed = parse_files(lines, "s")
    assert sorted(tuple(r.fields) for r in parsed.collect()) == [("a", "1")] * 3 + [("b;c", "2")] * 3
    assert "hashpartitioning" not in parsed._jdf.queryExecution().executedPlan().toString()


def reload(spark, folder, out, **tables):
    """Write the tables to ``folder`` and load them to ``out``; the stored rows by table."""
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    report = {(r.source, r.format): r for r in load_bronze_tables(spark, folder, out).collect()}
    json_rows = spark.read.parquet(f"{out}/json")
    csv_rows = {s: spark.read.parquet(f"{out}/csv/tables/{s}") for s, f in report if f == "csv"}
    return report, json_rows, csv_rows


def test_bronze_rows_keep_their_ids_when_loaded_again(spark, data_dir, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    pages, lines = (read(spark, f"{data_dir}/odd", t) for t in ("landing_pages", "csv_lines"))
    report, records, tables = reload(spark, folder, out, landing_pages=pages, csv_lines=lines)
    assert all(r.n_rows == r.n_ids > 0 for r in report.values())
    ids = {r.id: (r.source, r.record, r.created_at) for r in records.collect()}
    elus = {r.id: r for r in tables["elus"].collect()}
    fetched = {r.page_id: r.fetched_at for r in pages.collect()}
    assert all(created == fetched[int(i.split(":")[0])] for i, (_, _, created) in ids.items())

    # the same rows in another order and partitioning, and one source less
    again = lines.filter("source != 'menages'").repartition(5, "line").sortWithinPartitions("line")
    report, records, tables = reload(spark, folder, out, landing_pages=pages.repartition(3, "url"), csv_lines=again)
    assert ids == {r.id: (r.source, r.record, r.created_at) for r in records.collect()}
    assert elus == {r.id: r for r in tables["elus"].collect()}
    assert ("menages", "csv") not in report
    assert spark.read.parquet(f"{out}/csv/tables/menages").count() > 0


def test_csv_cells_stand_under_their_header(spark, tmp_path):
    files = {
        "f1": ("s", ["Nom;Prix (€);Nom;;1er", "a;1;x;y;z", '"b;""c""";;x']),
        "f2": ("s", ["Prix (€);Nom", "2;d"]),
        "f3": ("emploi_demandeur_regions", ["", "", "t", "Mois;Janvier 2022", "R 01;1 234", "end", "", "source"]),
        "f4": ("s", ["Nom"]),
    }
    rows = [(s, f, n, line) for f, (s, text) in files.items() for n, line in enumerate(text, 1)]
    lines = spark.createDataFrame(rows, "source string, file_name string, line_no int, line string").coalesce(1)
    lines = lines.select(F.monotonically_increasing_id().alias("line_id"), "*", F.lit("2024-01-01").cast("timestamp_ntz").alias("loaded_at"))
    lines.write.parquet(f"{tmp_path}/csv_lines.parquet")
    got = {(r.file_name, r.line_no, r.column, r.value) for r in load_csv_files(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert got == {
        ("f1", 2, "nom", "a"), ("f1", 2, "prix", "1"), ("f1", 2, "col_1er", "z"),
        ("f1", 3, "nom", 'b;"c"'), ("f1", 3, "prix", None), ("f1", 3, "col_1er", None),
        ("f2", 2, "prix", "2"), ("f2", 2, "nom", "d"),
        ("f3", 5, "mois", "R 01"), ("f3", 5, "janvier_2022", "1 234"),
    }


def test_cube_leaves_are_found_in_every_shape(spark):
    rows = [
        {"dimensions": {"GEO": "a", "N": 1}, "measures": {"M": {"value": 1.5}}},
        {"dimensions": {"GEO": "b", "N": 2}, "measures": {"M": {"value": 12345.75}}},
        {"dimensions": {"GEO": None, "N": "x"}, "measures": {"M": {"value": True, "deep": {"er": {"est": {"out": {"of": 1}}}}}}},
        {"dimensions": {"GEO": {}, "list": [1]}, "measures": 5, "other": 1},
    ]
    data = [(i, source, json.dumps(r)) for source in ("s", "t") for i, r in enumerate([*rows, *rows[:1]], 10 * (source == "t"))] + [(99, "s", "no JSON")]
    records = spark.createDataFrame(data, "id long, source string, data string")
    got = {r.path: (r.types, r.n_rows) for r in flatten_keys(records).filter("source = 's'").collect()}
    assert got == {
        "dimensions_GEO": (["null", "string"], 4),
        "dimensions_N": (["number", "string"], 4),
        "measures_M_value": (["boolean", "number"], 4),
    }


def test_cube_values_keep_their_text(spark):
    values = {"12345678.5": ("12345678.5", 12345678.5), "41": ("41", 41.0), '"1,5"': ("1,5", 1.5), '"NA"': ("NA", None), "null": (None, None), "-0.25": ("-0.25", -0.25)}
    data = [(i, "s", f'{{"dimensions": {{"GEO": "2025-COM-01001"}}, "measures": {{"OBS_VALUE_NIVEAU": {{"value": {v}}}}}}}') for i, v in enumerate(values)]
    records = spark.createDataFrame(data, "id long, source string, data string").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    assert [(r.value_text, r.value) for r in parse_cube_records(records).orderBy("id").collect()] == list(values.values())


def test_cube_text_is_parsed_once(spark):
    records = spark.createDataFrame([], "id long, source string, data string, created_at timestamp_ntz").repartition(2)
    plan = parse_cube_records(records)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
