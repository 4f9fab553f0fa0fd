"""Jobs that open landed archives and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from territoria.plans.tables import read, run_folder
from territoria.scratch import batches_of, scratch_tables
from territoria.sources.archives import archive_members, member_format, member_rows, member_table
from territoria.sources.csv_text import write_bronze_tables
from territoria.sources.tables import materialize
from territoria.sources.workbooks import workbook_cells

BATCH_MB = 16


def list_archive_members(spark: SparkSession, base: str) -> DataFrame:
    """One row for each file in the landed archives, with its format and the table it belongs to;
    archives that cannot be read are rows with a reason."""
    with batches_of(spark, BATCH_MB):
        members = archive_members(read(spark, base, "archives"), ())
        members = members.drop("packed").withColumn("format", member_format()).withColumn("table_name", member_table())
        return materialize(members, "bronze", "archive_members", base=run_folder(spark, base, "tables"))


def read_archive_members(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every record of the CSV files inside landed archives, under its table's name.

    Each table is also written as an all-text bronze table of its own under ``path`` (by
    default the session's shared folder).
    """
    out = path or run_folder(spark, base, "bronze_archives")
    with batches_of(spark, BATCH_MB), scratch_tables(spark) as keep:
        members = keep(archive_members(read(spark, base, "archives"), (".csv",)))
        rows = materialize(member_rows(members, keep), "archives", "rows", base=out)
    write_bronze_tables(rows, f"{out}/tables")
    return rows.selectExpr("source AS table_name", "file_name AS member", "line_no AS record_no", "header AS columns", "fields AS cells")


def read_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Every filled cell of the wanted sheets of landed workbooks, alone or inside archives."""
    with batches_of(spark, BATCH_MB), scratch_tables(spark) as keep:
        cells = workbook_cells(read(spark, base, "workbooks"), keep)
        return materialize(cells, "bronze", "workbook_cells", base=run_folder(spark, base, "tables"))
