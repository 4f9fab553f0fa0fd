"""Landed CSV files held as text lines.

A landed file is the set of its lines ``(source, file_name, loaded_at, line_no,
line)``. Files are parsed without ever gathering a file in one task: each line is
split on its own, and the per-file facts it needs (the header names and, when a
footer is dropped, the line count) come from a small per-file table joined back.
That table has one row per file. It is broadcast once its size is checked, so the
lines are not shuffled for parsing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from territoria.functions.text import sanitize_name
from territoria.session import run_jobs
from territoria.sources.tables import row_id

# Candidate separators for profiling, in order of preference on ties.
SEPARATORS = [";", ",", "\t", "|"]
# Largest text of all header lines together that is broadcast.
HEADER_BYTES = 64 << 20


@dataclass(frozen=True)
class CsvLayout:
    """How a source's files are framed: separator, header line (from 1) and footer lines."""

    sep: str = ";"
    header_line: int = 1
    footer_lines: int = 0


def layout_for(source: str) -> CsvLayout:
    """Framing of the landed sources: job-seeker files carry 3 preamble and 3
    footer lines; the private-employment file is comma separated."""
    if source.startswith("emploi_demandeur_"):
        return CsvLayout(";", 4, 3)
    if source == "eff_prive":
        return CsvLayout(",", 1, 0)
    return CsvLayout(";", 1, 0)


def _quote_aware(sep: str) -> str:
    """Regex matching ``sep`` outside double quotes (possessive, no backtracking)."""
    s = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    return s + '(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def split_fields(line: Column, sep: str) -> Column:
    """Split a CSV line into fields; double quotes protect separators, a quoted
    field loses its quotes and ``""`` becomes ``"``. Empty fields stay ``''``.
    Lines without a quote take a plain split."""
    plain = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    raw = F.split(line, _quote_aware(sep), -1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(x)

    return F.when(line.contains('"'), F.transform(raw, unquote)).otherwise(F.split(line, plain, -1))


def clean_header(fields: Column) -> Column:
    """Sanitised header names aligned with field positions; a name that cleans to
    nothing, or repeats an earlier name, is NULL (its column is dropped).

    The names are folded left to right, so each cleaned name is computed once."""
    names = F.transform(fields, lambda x: sanitize_name(x))
    empty = F.array().cast("array<string>")
    return F.aggregate(
        names,
        empty,
        lambda acc, x: F.concat(
            acc,
            F.array(F.when((x == "") | F.coalesce(F.array_contains(acc, x), F.lit(False)), F.lit(None).cast("string")).otherwise(x)),
        ),
    )


def parse_files(lines: DataFrame, sources: list[str] | str, layout: CsvLayout | None = None, more: Sequence[str] = ()) -> DataFrame:
    """Data lines of the given sources with their file's header.

    Returns ``source, file_name, loaded_at, line_no, header, fields`` and the columns of ``more``, where
    ``header`` holds sanitised names aligned with ``fields`` (see
    :func:`clean_header`). Lines before and at the header, and footer lines, are
    left out. ``lines`` may also be stored data lines (see :func:`data_lines`), which
    are returned as they are.
    """
    srcs = [sources] if isinstance(sources, str) else list(sources)
    if "fields" in lines.columns:
        return lines.filter(F.col("source").isin(srcs))
    lay = layout or layout_for(srcs[0])
    sel = lines.filter(F.col("source").isin(srcs)).select("source", "file_name", "loaded_at", "line_no", "line", *more)
    first = sel.filter(F.col("line_no") == lay.header_line)
    files = first.select("file_name", clean_header(split_fields(F.col("line"), lay.sep)).alias("header"))
    data = sel.filter(F.col("line_no") > lay.header_line)
    if lay.footer_lines:
        files = files.join(sel.groupBy("file_name").agg(F.max("line_no").alias("_n_lines")), "file_name")
    if (first.agg(F.sum(F.octet_length("line") + F.octet_length("file_name"))).first()[0] or 0) <= HEADER_BYTES:
        files = F.broadcast(files)
    data = data.join(files, "file_name")
    if lay.footer_lines:
        data = data.filter(F.col("line_no") <= F.col("_n_lines") - lay.footer_lines)
    return data.select("source", "file_name", "loaded_at", "line_no", "header", split_fields(F.col("line"), lay.sep).alias("fields"), *more)


def by_layout(sources: list[str]) -> dict[CsvLayout, list[str]]:
    """The sources that share each layout."""
    groups: dict[CsvLayout, list[str]] = {}
    for source in sources:
        groups.setdefault(layout_for(source), []).append(source)
    return groups


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines of all files, parsed (see :func:`parse_files`), with their ``line_id``.

    Stored, they take the place of ``lines`` in every reader here, so that each line is
    parsed once however many tables are built from it.
    """
    sources = sorted(r[0] for r in lines.select("source").distinct().collect())
    parts = [parse_files(lines, group, layout, ["line_id"]) for layout, group in by_layout(sources).items()]
    return reduce(DataFrame.unionByName, parts) if parts else parse_files(lines, [], CsvLayout(), ["line_id"])


def field(name: str) -> Column:
    """The named cell of a parsed line (NULL if the file has no such column or the
    line is short); empty cells are NULL."""
    pos = F.array_position(F.col("header"), F.lit(name))
    v = F.get(F.col("fields"), (pos - 1).cast("int"))
    return F.nullif(v, F.lit(""))


def wide_fields(rows: DataFrame, names: dict[str, str], *keep: str | Column) -> DataFrame:
    """The columns of ``keep``, then many named cells of parsed lines (see :func:`field`).

    ``names`` maps a cell's name to its column's. All cells are looked up by one
    expression: with one for each, the generated code gets too long to be compiled well.
    """
    pos = lambda name: F.array_position(F.col("header"), name)
    cells = F.transform(F.array(*[F.lit(n) for n in names]), lambda n: F.nullif(F.get(F.col("fields"), (pos(n) - 1).cast("int")), F.lit("")))
    out = rows.select(*keep, cells.alias("_cells"))
    return out.select(*[c for c in out.columns if c != "_cells"], *[F.get("_cells", F.lit(i)).alias(c) for i, c in enumerate(names.values())])


def read_csv_source(lines: DataFrame, source: str | list[str], columns: list[str], layout: CsvLayout | None = None) -> DataFrame:
    """One all-text row per data line with the requested (sanitised) columns,
    beside ``source, file_name, loaded_at, line_no``."""
    parsed = parse_files(lines, source, layout)
    return parsed.select("source", "file_name", "loaded_at", "line_no", *[field(c).alias(c) for c in columns])


def file_columns(lines: DataFrame, source: str) -> list[str]:
    """Distinct sanitised header names of a source's files, in first-seen order."""
    return source_columns(lines, [source])[source]


def source_columns(lines: DataFrame, sources: list[str]) -> dict[str, list[str]]:
    """Distinct sanitised header names of each source's files, in first-seen order.

    One small job per file layout over header lines only, or one over stored data lines."""
    if "fields" in lines.columns:
        headers = [lines.filter(F.col("source").isin(sources)).select("source", "header").distinct()]
    else:
        headers = [
            lines.filter(F.col("source").isin(group) & (F.col("line_no") == lay.header_line)).select(
                "source", clean_header(split_fields(F.col("line"), lay.sep)).alias("header")
            )
            for lay, group in by_layout(sources).items()
        ]
    out: dict[str, list[str]] = {src: [] for src in sources}
    for header in headers:
        names = header.select("source", F.posexplode("header").alias("pos", "name")).filter(F.col("name").isNotNull())
        for r in names.groupBy("source", "name").agg(F.min("pos").alias("pos")).orderBy("source", "pos", "name").collect():
            out[r["source"]].append(r["name"])
    return out


def write_bronze_tables(rows: DataFrame, path: str) -> list[str]:
    """Write each source's stored data lines as one all-text table ``{path}/{source}``.

    Columns are ``id`` (the line's), ``file_name`` and ``line_no``, the sanitised header
    names found in the source's files (a file without a column gives NULLs there), and
    ``created_at``, the file's load time. Each table is replaced as a whole; those of
    other sources stay. Returns the sources written.
    """
    sources = sorted(r[0] for r in rows.select("source").distinct().collect())
    names = source_columns(rows, sources)

    def writer(source: str):
        own = {"id", "file_name", "line_no", "created_at"}
        cells = {c: f"col_{c}" if c in own else c for c in names[source]}
        keep = [row_id("line_id").alias("id"), "file_name", "line_no", F.col("loaded_at").alias("created_at")]
        table = wide_fields(rows.filter(F.col("source") == source), cells, *keep)
        table = table.select("id", "file_name", "line_no", *cells.values(), "created_at")
        return lambda: table.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{source}")

    run_jobs({source: writer(source) for source in sources})
    return sources


def cells(lines: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Every data cell of every landed file: ``source, file_name, line_no, column,
    value``, each source framed by :func:`layout_for`."""
    srcs = sources or [r[0] for r in lines.select("source").distinct().collect()]
    groups = {None: srcs} if "fields" in lines.columns else by_layout(srcs)
    frames = []
    for lay, group in groups.items():
        parsed = parse_files(lines, group, lay)
        z = parsed.select("source", "file_name", "line_no", F.inline(F.arrays_zip(F.col("header").alias("column"), F.col("fields").alias("value"))))
        frames.append(z.filter(F.col("column").isNotNull()).withColumn("value", F.nullif(F.col("value"), F.lit(""))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def keep_latest_file(rows: DataFrame, key: str | list[str]) -> DataFrame:
    """Rows of the latest file per key: where a key occurs in several files, only
    the file with the latest ``loaded_at``, then the greatest ``file_name``, counts.

    The winner per key is found by an aggregation (partial on the map side, so a
    hot key costs one row per task), then rows are kept by a semi-join on
    (key, file). The winner table has one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    win = rows.groupBy(*keys).agg(F.max(F.struct("loaded_at", "file_name")).alias("_w")).select(
        *[F.col(k).alias("_k_" + k) for k in keys], F.col("_w.file_name").alias("_wf")
    )
    cond = [rows[k].eqNullSafe(win["_k_" + k]) for k in keys] + [rows["file_name"] == win["_wf"]]
    return rows.join(win, cond, "left_semi")


def profile_files(lines: DataFrame, separators: list[str] = SEPARATORS) -> DataFrame:
    """Separator, field count and header of each landed file.

    For each candidate separator, its occurrences outside double quotes are
    counted on every line. Per candidate, the most common non-zero count (ties to
    the greater count) is found; the separator is the candidate whose most common
    count covers the most lines, ties to the earlier candidate. The header is the
    first line having that count. Work is per line plus aggregates per
    (file, candidate, count), which are pre-aggregated on the map side.
    """
    base = lines.select("file_name", "source", "line_no", "line")
    unquoted = F.regexp_replace(F.col("line"), r'"[^"]*"', "")
    per = base.select(
        "file_name",
        "line_no",
        F.posexplode(
            F.array(*[F.size(F.split(unquoted, "\\" + s if s in "|" else s, -1)) - 1 for s in separators])
        ).alias("cand", "cnt"),
    )
    counts = per.filter(F.col("cnt") > 0).groupBy("file_name", "cand", "cnt").agg(F.count(F.lit(1)).alias("n"))
    mode = counts.groupBy("file_name", "cand").agg(
        F.max(F.struct(F.col("n").alias("n"), F.col("cnt").alias("cnt"))).alias("m")
    )
    choice = mode.groupBy("file_name").agg(
        F.max(F.struct(F.col("m.n").alias("n"), (-F.col("cand")).alias("neg_cand"), F.col("m.cnt").alias("cnt"))).alias("c")
    ).select("file_name", (-F.col("c.neg_cand")).alias("cand"), F.col("c.cnt").alias("cnt"))
    first_line = per.join(choice, ["file_name", "cand", "cnt"]).groupBy("file_name").agg(F.min("line_no").alias("header_line"))
    n_lines = base.groupBy("file_name", "source").agg(F.count(F.lit(1)).cast("int").alias("n_lines"))
    prof = n_lines.join(choice, "file_name", "left").join(first_line, "file_name", "left")
    header_lines = base.select("file_name", F.col("line_no").alias("header_line"), "line")
    prof = prof.join(header_lines, ["file_name", "header_line"], "left")
    names = F.array(*[F.transform(split_fields(F.col("line"), s), lambda x: sanitize_name(x)) for s in separators])
    return prof.select(
        "file_name",
        "source",
        F.element_at(F.array(*[F.lit(s) for s in separators]), F.col("cand") + 1).alias("separator"),
        (F.coalesce(F.col("cnt"), F.lit(0)) + 1).cast("int").alias("n_fields"),
        F.col("header_line").cast("int").alias("header_line"),
        F.element_at(names, F.col("cand") + 1).alias("header"),
        "n_lines",
    )
