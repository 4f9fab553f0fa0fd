"""Landed XLSX workbooks as cells.

A workbook is a ZIP archive of XML files. Python only unpacks them, in pieces that end
between rows; the rows, cells and shared strings are read and joined by Spark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from territoria.functions.text import sanitize_name
from territoria.sources.archives import archive_members, elements, unpack, whole_file

KEY = ["workbook_id", "book"]
# Texts are plain (``t``) or in runs of one format each (``r``).
TEXT = "t: string, r: array<struct<t: string>>"
ROW = f"struct<_r: int, c: array<struct<_r: string, _t: string, v: string, `is`: struct<{TEXT}>>>>"
KEEP_SPACES = {"ignoreSurroundingSpaces": "false"}


def _text(element: Column) -> Column:
    return F.concat_ws("", element["t"], element["r"]["t"])


def _column_number(reference: Column) -> Column:
    """Number of a cell's column from its reference: 1 for ``A7``, 28 for ``AB7``."""
    letters = F.split(F.regexp_extract(reference, "^[A-Z]+", 0), "")
    return F.nullif(F.aggregate(letters, F.lit(0), lambda n, c: F.when(c == "", n).otherwise(n * 26 + F.ascii(c) - 64)), F.lit(0))


def _elements(members: DataFrame, tag: str, more: list[str], schema: str) -> DataFrame:
    """Each ``tag`` element of the members as ``element``, with its ``place`` from 0."""
    pieces = unpack(members, [*KEY, *more], elements(tag), "first long, piece string")
    cut = pieces.select(*KEY, *more, "first", F.posexplode(F.split("piece", f"</{tag}>")).alias("n", "text"))
    start = f"<{tag}"
    xml = F.concat(F.lit(start), F.substring_index("text", start, -1), F.lit(f"</{tag}>"))
    parsed = F.from_xml(xml, schema, KEEP_SPACES)
    return cut.filter(F.col("text").contains(start)).select(*KEY, *more, (F.col("first") + F.col("n")).alias("place"), parsed.alias("element"))


def _sheets(parts: DataFrame) -> DataFrame:
    """Each sheet's ``sheet`` name, its ``rank`` in the workbook and the ``member`` that holds it."""
    files = unpack(parts.filter(F.col("member").isin("xl/workbook.xml", "xl/_rels/workbook.xml.rels")), [*KEY, "member"], whole_file, "content binary")
    text = F.decode("content", "UTF-8")
    listed = F.from_xml(text, "struct<sheets: struct<sheet: array<struct<_name: string, `_r:id`: string>>>>")
    linked = F.from_xml(text, "struct<Relationship: array<struct<_Id: string, _Target: string>>>")
    names = files.filter("member = 'xl/workbook.xml'").select(*KEY, F.posexplode(listed["sheets"]["sheet"]).alias("rank", "s"))
    links = files.filter("member != 'xl/workbook.xml'").select(*KEY, F.explode(linked["Relationship"]).alias("l"))
    links = links.select(*KEY, F.col("l._Id").alias("id"), F.concat(F.lit("xl/"), F.regexp_replace("l._Target", "^(/xl/|\\./)", "")).alias("member"))
    return names.select(*KEY, "rank", F.col("s._name").alias("sheet"), F.col("s.`_r:id`").alias("id")).join(links, [*KEY, "id"]).drop("id")


def workbook_parts(workbooks: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The XML files in each workbook, found alone or inside archives (``book`` names it there).

    A workbook or archive that cannot be read is one row with a ``reason``.
    """
    zipped = F.lower("file_name").endswith(".zip")
    landed = workbooks.select("workbook_id", "file_name", "content")
    found = keep(archive_members(landed.filter(zipped), (".xlsx",)))
    inner = unpack(found.withColumnRenamed("member", "book"), KEY, whole_file, "content binary")
    books = landed.filter(~zipped).select("workbook_id", F.lit("").alias("book"), "content").union(inner)
    parts = archive_members(books, (".xml", ".rels"))
    failed = found.filter(F.col("reason").isNotNull()).select("workbook_id", F.lit("").alias("book"), "member", "size", "packed", "reason")
    return keep(parts.union(failed))


def workbook_cells(workbooks: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every filled data cell of the wanted sheets.

    Of each workbook, the ``sheets`` that exist are read, or the first if none is named.
    ``header`` counts the rows above the header row; ``skipfooter`` rows are left off the end, which is
    the last row with a filled cell. Returns ``workbook_id, source, file_name, book,
    sheet, row_no, column_no, column, value, reason``: rows and columns count from 1,
    ``column`` is the cleaned header (``unnamed_3`` where the fourth is empty) and numbers
    stay as written. A workbook that cannot be read is one row with its ``reason``.
    """
    parts = workbook_parts(workbooks, keep)
    asked = workbooks.select("workbook_id", "source", "file_name", "sheets", "header", "skipfooter")
    wanted = F.when(F.size("sheets") > 0, F.array_contains("sheets", F.col("sheet"))).otherwise(F.col("rank") == 0)
    sheets = keep(_sheets(parts).join(asked, "workbook_id").filter(wanted))

    rows = _elements(parts.join(sheets.select(*KEY, "sheet", "member"), [*KEY, "member"]), "row", ["sheet"], ROW)
    row_no = F.coalesce(F.col("element._r").cast("long"), F.col("place") + 1).alias("row_no")
    cells = rows.select(*KEY, "sheet", row_no, F.posexplode("element.c").alias("n", "c")).select(
        *KEY, "sheet", "row_no", F.coalesce(_column_number(F.col("c._r")), F.col("n") + 1).alias("column_no"),
        F.when(F.col("c._t") == "s", F.col("c.v").cast("long")).alias("place"),
        F.when(F.col("c._t") == "inlineStr", _text(F.col("c.is"))).otherwise(F.col("c.v")).alias("raw"),
    )
    strings = _elements(parts.filter("member = 'xl/sharedStrings.xml'"), "si", [], f"struct<{TEXT}>")
    strings = strings.select(*KEY, "place", _text(F.col("element")).alias("shared"))
    value = F.when(F.col("place").isNull(), F.col("raw")).otherwise(F.col("shared")).alias("value")
    cells = keep(cells.join(strings, [*KEY, "place"], "left").select(*KEY, "sheet", "row_no", "column_no", value).filter("value != ''"))

    placed = cells.join(sheets.drop("rank", "member", "sheets"), [*KEY, "sheet"])
    names = placed.filter("row_no = header + 1").select(*KEY, "sheet", "column_no", F.nullif(sanitize_name("value"), F.lit("")).alias("name"))
    ends = cells.groupBy(*KEY, "sheet").agg(F.max("row_no").alias("last"))
    data = placed.filter("row_no > header + 1").join(ends, [*KEY, "sheet"]).filter("row_no <= last - skipfooter")
    column = F.coalesce("name", F.concat(F.lit("unnamed_"), F.col("column_no") - 1))
    data = data.join(names, [*KEY, "sheet", "column_no"], "left").select(
        "workbook_id", "source", "file_name", "book", "sheet", "row_no", "column_no", column.alias("column"), "value", F.lit(None).cast("string").alias("reason")
    )
    failed = parts.filter(F.col("reason").isNotNull()).select("workbook_id", "book", "reason").join(asked, "workbook_id")
    return data.unionByName(failed.select("workbook_id", "source", "file_name", "book", "reason"), allowMissingColumns=True)
