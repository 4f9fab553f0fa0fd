"""Landed ZIP archives: an index of their members, and their contents in pieces.

Archives are opened twice. The first pass reads their lists of members and cuts out
each member still packed; the second unpacks the members, dealt out singly, so a long
member holds up neither its archive nor the others.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from territoria.sources.csv_text import clean_header

MEMBER_SCHEMA = "member string, size long, packed binary, reason string"
PIECE_CHARS = 4 << 20
# Longest name of a table, in characters.
TABLE_NAME_CHARS = 62


def _repack(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> bytes:
    """One member as an archive of its own."""
    out = io.BytesIO()
    with archive.open(member) as source, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as single:
        with single.open("member", "w", force_zip64=True) as target:
            while block := source.read(1 << 20):
                target.write(block)
    return out.getvalue()


def _members(content: bytes | None, wanted: tuple[str, ...]) -> Iterator[tuple]:
    """``MEMBER_SCHEMA`` of each file in an archive; one row with a reason if it cannot be read."""
    if content is None:
        yield None, None, None, "no content was landed"
        return
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in archive.infolist():
                if member.is_dir():
                    continue
                try:
                    packed = _repack(archive, member) if member.filename.lower().endswith(wanted) else None
                    yield member.filename, member.file_size, packed, None
                except (zipfile.BadZipFile, EOFError, NotImplementedError, RuntimeError, OSError, ValueError) as error:
                    yield member.filename, member.file_size, None, f"the member cannot be read: {error}"
    except (zipfile.BadZipFile, EOFError, OSError, ValueError) as error:
        yield None, None, None, f"the archive cannot be read: {error}"


def archive_members(archives: DataFrame, wanted: tuple[str, ...]) -> DataFrame:
    """One row for each file in the archives' ``content``, folders left out.

    ``content`` gives way to ``member`` (the path in the archive), ``size`` in bytes,
    ``packed`` (the file, packed, if its name ends like one of ``wanted``) and ``reason``,
    which says why an archive or a member could not be read; such an archive is one row.
    """
    kept = [name for name in archives.columns if name != "content"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = batch.select(kept)
            for i, content in enumerate(batch.column("content")):
                for row in _members(content.as_py(), wanted):
                    same = others.slice(i, 1)
                    values = [pa.array([v], t) for v, t in zip(row, (pa.string(), pa.int64(), pa.binary(), pa.string()))]
                    yield pa.RecordBatch.from_arrays([*same.columns, *values], [*same.schema.names, "member", "size", "packed", "reason"])

    schema = ", ".join([f"`{name}` {kind}" for name, kind in archives.dtypes if name != "content"] + [MEMBER_SCHEMA])
    return archives.mapInArrow(run, schema)


def unpack(members: DataFrame, key: list[str], parts: Callable[[io.BufferedIOBase], Iterator[dict]], schema: str) -> DataFrame:
    """Unpack members and cut each into the rows that ``parts`` makes of its bytes, beside ``key``.

    Members are dealt out by their key, so each is read in a task that has few others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.select(key)
            for i, packed in enumerate(batch.column("packed")):
                with zipfile.ZipFile(io.BytesIO(packed.as_py())) as single, single.open("member") as data:
                    for columns in parts(data):
                        n = len(next(iter(columns.values())))
                        same = [pa.repeat(names.column(k)[i], n) for k in key]
                        yield pa.RecordBatch.from_arrays([*same, *columns.values()], [*key, *columns])

    types = dict(members.dtypes)
    packed = members.filter(F.col("packed").isNotNull()).select(*key, "packed").repartition(*key)
    return packed.mapInArrow(run, ", ".join([f"`{k}` {types[k]}" for k in key] + [schema]))


def whole_file(data: io.BufferedIOBase) -> Iterator[dict]:
    """The whole file as ``content``."""
    yield {"content": pa.array([data.read()], pa.binary())}


def elements(tag: str) -> Callable[[io.BufferedIOBase], Iterator[dict]]:
    """Parts of an XML text that end with the end of a ``tag`` element, a few megabytes each,
    with the number of such elements before each (``first``). What follows the last is left out."""
    end = f"</{tag}>"

    def parts(data: io.BufferedIOBase) -> Iterator[dict]:
        text, first, rest = io.TextIOWrapper(data, "utf-8-sig", "replace", newline=""), 0, ""
        while block := text.read(PIECE_CHARS):
            whole, found, rest = (rest + block).rpartition(end)
            if found:
                whole = whole.replace(f"<{tag}/>", f"<{tag}>{end}") + end
                yield {"first": pa.array([first], pa.int64()), "piece": pa.array([whole])}
                first += whole.count(end)

    return parts


def csv_records(sep: str) -> Callable[[io.BufferedIOBase], Iterator[dict]]:
    """The records of a CSV text (``record_no`` from 0 and ``fields``); quoted fields may hold
    separators, quotes and line breaks. Empty lines are no records."""
    def parts(data: io.BufferedIOBase) -> Iterator[dict]:
        csv.field_size_limit(sys.maxsize)
        first, rows, chars = 0, [], 0

        def batch() -> dict:
            return {"record_no": pa.array(range(first, first + len(rows)), pa.int64()), "fields": pa.array(rows, pa.list_(pa.string()))}

        for row in csv.reader(io.TextIOWrapper(data, "utf-8-sig", "replace", newline=""), delimiter=sep):
            if row:
                rows.append(row)
                chars += sum(map(len, row)) + 8 * len(row)
            if chars > PIECE_CHARS:
                yield batch()
                first, rows, chars = first + len(rows), [], 0
        if rows:
            yield batch()

    return parts


def member_format() -> Column:
    """The text after the last dot of a member's name, in lower case."""
    return F.lower(F.substring_index("member", ".", -1))


def member_table() -> Column:
    """Name of a member's table: its source and the member's name up to the first dot, or its
    domain in place of a source that would make the name too long."""
    name = F.lower(F.substring_index(F.substring_index("member", "/", -1), ".", 1))
    full = F.concat_ws("_", "source", name)
    short = F.when(F.length(full) <= TABLE_NAME_CHARS, full).otherwise(F.concat_ws("_", "domain", name))
    return F.when(F.col("member").isNotNull(), F.translate(short, "-", "_"))


def member_rows(members: DataFrame, keep: Callable[[DataFrame], DataFrame], sep: str = ";") -> DataFrame:
    """Every data record of the CSV members, as data lines of the member's table.

    They have the form of :func:`territoria.sources.csv_text.data_lines`, with the table as
    ``source`` and archive and member as file name, so they are stored and read like landed files.
    """
    files = members.filter(member_format() == "csv")
    records = keep(unpack(files, ["archive_id", "member"], csv_records(sep), "record_no long, fields array<string>"))
    headers = records.filter("record_no = 0").select("archive_id", "member", clean_header(F.col("fields")).alias("header"))
    tables = files.select("archive_id", "member", member_table().alias("source"), F.col("landed_at").alias("loaded_at"))
    headers = keep(headers.join(tables, ["archive_id", "member"]))
    rows = records.filter("record_no > 0").join(headers, ["archive_id", "member"])
    return rows.select(
        "source",
        F.concat_ws("/", "archive_id", "member").alias("file_name"),
        "loaded_at",
        (F.col("record_no") + 1).cast("int").alias("line_no"),
        "header",
        "fields",
        F.concat_ws("/", "archive_id", "member", "record_no").alias("line_id"),
    )
