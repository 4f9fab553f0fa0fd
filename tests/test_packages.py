"""Archives and workbooks made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

from territoria.plans.packages import list_archive_members, read_archive_members, read_workbooks
from territoria.sources import archives


def zipped(files: dict[str, bytes | str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in files.items():
            archive.writestr(name, content)
    return out.getvalue()


LANDED = dt.datetime(2024, 5, 2)
LONG_SOURCE = "a-source-whose-name-leaves-no-room-for-any-member-behind-it-at-all"
# A field with a separator, quotes and a line break; a record without its last field; an empty line.
TRICKY = '﻿Code;Nom du lieu;Surface (km²)\r\n01;"A ; dit ""B""\nC";3\r\n\r\n02;D\r\n'


def land(spark, folder, table, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")


def land_archives(spark, folder, contents):
    rows = [(i, "dom", source, f"{i}.zip", LANDED, content) for i, (source, content) in enumerate(contents)]
    land(spark, folder, "archives", rows, "archive_id long, domain string, source string, file_name string, landed_at timestamp_ntz, content binary")


def test_archives_give_members_and_records(spark, tmp_path):
    good = zipped({"dir/": "", "BASE-1.v2.CSV": TRICKY, "dir/notes.txt": "x", "empty.csv": "", "header.csv": "a;b\n"})
    land_archives(spark, tmp_path, [("s", good), (LONG_SOURCE, zipped({"m.csv": "x\n1\n"})), ("s", good[:-40]), ("s", None)])
    members = {(r.archive_id, r.member): r for r in list_archive_members(spark, str(tmp_path)).collect()}
    assert set(members) == {(0, "BASE-1.v2.CSV"), (0, "dir/notes.txt"), (0, "empty.csv"), (0, "header.csv"), (1, "m.csv"), (2, None), (3, None)}
    assert (members[0, "BASE-1.v2.CSV"].format, members[0, "BASE-1.v2.CSV"].table_name) == ("csv", "s_base_1")
    assert members[1, "m.csv"].table_name == "dom_m"
    assert {k for k, r in members.items() if r.reason} == {(2, None), (3, None)}

    got = read_archive_members(spark, str(tmp_path), f"{tmp_path}/out").orderBy("table_name", "record_no").collect()
    assert [(r.table_name, r.columns, r.cells) for r in got] == [
        ("dom_m", ["x"], ["1"]),
        ("s_base_1", ["code", "nom_du_lieu", "surface_km2"], ["01", 'A ; dit "B"\nC', "3"]),
        ("s_base_1", ["code", "nom_du_lieu", "surface_km2"], ["02", "D"]),
    ]
    table = spark.read.parquet(f"{tmp_path}/out/tables/s_base_1").orderBy("line_no").collect()
    assert [(r.code, r.surface_km2, r.created_at) for r in table] == [("01", "3", LANDED), ("02", None, LANDED)]


def test_long_members_come_in_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PIECE_CHARS", 100)
    records = [[str(n), "é\n" * (n % 7)] for n in range(500)]
    text = io.StringIO()
    csv.writer(text, delimiter=";").writerows([["n", "t"], *records])
    land_archives(spark, tmp_path, [("s", zipped({"m.csv": text.getvalue()}))])
    got = read_archive_members(spark, str(tmp_path), f"{tmp_path}/out").orderBy("record_no").collect()
    assert [r.cells for r in got] == records
    assert [r.record_no for r in got] == list(range(2, 502))


def workbook(sheets: dict[str, str], strings: list[str]) -> bytes:
    """A workbook from each sheet's rows as XML and the shared strings' inner XML."""
    ns = "http://schemas.openxmlformats.org"
    names = "".join(f'<sheet name="{escape(s)}" sheetId="{i}" r:id="rId{i}"/>' for i, s in enumerate(sheets, 1))
    links = "".join(f'<Relationship Id="rId{i}" Type="t" Target="{"/xl/" * (i % 2)}worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
    return zipped({
        "xl/workbook.xml": f'<?xml version="1.0"?><workbook xmlns="{ns}/m" xmlns:r="{ns}/r"><sheets>{names}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{ns}/p">{links}</Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{ns}/m">{"".join(f"<si>{s}</si>" if s else "<si/>" for s in strings)}</sst>',
        **{f"xl/worksheets/sheet{i}.xml": f'<worksheet xmlns="{ns}/m"><sheetData>{rows}</sheetData></worksheet>' for i, rows in enumerate(sheets.values(), 1)},
    })


SHARED = ["<t>Nom</t>", "", "<t xml:space=\"preserve\"> a &amp; b </t>", "<r><rPr><b/></rPr><t>ri</t></r><r><t>ch</t></r><rPh sb=\"0\" eb=\"1\"><t>no</t></rPh>"]
FIRST = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1"><v>2020</v></c></row><row r="2"/><row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><f>1+1</f><v>2.0</v></c></row>'
FIRST += '<row r="4"><c r="A4" t="s"><v>3</v></c><c r="AB4" t="inlineStr"><is><t>x</t></is></c><c r="AC4" t="s"><v>1</v></c></row>'
SECOND = '<row r="1"><c r="A1"><v>9</v></c></row><row r="3"><c r="A3" t="s"><v>0</v></c></row><row r="4"><c r="A4"><v>1</v></c></row><row r="5"><c r="A5"><v>2</v></c></row><row r="9"><c r="A9"/></row>'
FIRST_CELLS = [(3, "nom", " a & b "), (3, "unnamed_1", "2.0"), (4, "col_2020", "x"), (4, "nom", "rich")]


def test_workbooks_give_the_cells_of_their_sheets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "PIECE_CHARS", 50)
    book = workbook({"Un & deux": FIRST, "B": SECOND}, SHARED)
    rows = [
        (1, "s", "a.xlsx", LANDED, [], 0, 0, book),
        (2, "s", "b.xlsx", LANDED, ["B", "absent"], 2, 1, book),
        (3, "s", "c.zip", LANDED, [], 0, 0, zipped({"d/": "", "d/in.xlsx": book, "notes.txt": "x"})),
        (4, "s", "d.xlsx", LANDED, [], 0, 0, None),
        (5, "s", "e.zip", LANDED, [], 0, 0, b"no archive"),
        (6, "s", "f.xlsx", LANDED, ["absent"], 0, 0, book),
    ]
    land(spark, tmp_path, "workbooks", rows, "workbook_id long, source string, file_name string, landed_at timestamp_ntz, sheets array<string>, header int, skipfooter int, content binary")
    got = {}
    for r in read_workbooks(spark, str(tmp_path)).orderBy("row_no", "column").collect():
        got.setdefault((r.workbook_id, r.sheet), []).append(r.reason or (r.row_no, r.column, r.value))
    assert got.pop((5, None))[0].startswith("the archive cannot be read")
    assert got == {
        (1, "Un & deux"): FIRST_CELLS,
        (2, "B"): [(4, "nom", "1")],
        (3, "Un & deux"): FIRST_CELLS,
        (4, None): ["no content was landed"],
    }
