"""Bronze-layer jobs over the landed data: pages, records, CSV files and cube loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.operators.setops import stack_levels
from territoria.plans.tables import read, run_folder
from territoria.sources import csv_text, cube, json_pages, landing
from territoria.sources.tables import materialize


def land_raw_pages(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every successfully fetched raw page once (latest successful fetch wins),
    written as Parquet folders ``domain=/source=`` and read back from there.

    Only the (domain, source) folders present in this load are replaced, so a
    load of one source leaves the other sources' pages in place.
    """
    out = path or run_folder(spark, base, "landing")
    landing.write_landing(landing.raw_pages(read(spark, base, "landing_pages")), out)
    return spark.read.schema(landing.RAW_PAGE_SCHEMA).parquet(out).select(*landing.RAW_PAGE_COLUMNS)


def load_json_records(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Raw JSON pages as one row per record; pages that are not JSON give none.

    The records are written as one bronze table per source, ``source=`` folders under
    ``path`` (by default the session's shared folder), with a stable id and their page's
    fetch time, and read back from there. Tables of sources not in this load stay.
    """
    out = path or run_folder(spark, base, "bronze_json")
    bronze = json_pages.bronze_records(read(spark, base, "landing_pages"))
    bronze.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(out)
    return spark.read.schema(bronze.schema).parquet(out).select("page_id", "source", "run_id", "page", "record_index", "record")


def json_load_failures(spark: SparkSession, base: str) -> DataFrame:
    """Successful fetches whose content failed to parse as JSON."""
    return json_pages.failed_pages(read(spark, base, "landing_pages"))


def summarize_run(spark: SparkSession, base: str) -> DataFrame:
    """Per source and run: attempts, failures, pages, completion and failed pages, stored as the run log."""
    log = landing.summarize_runs(read(spark, base, "landing_pages"))
    return materialize(log, "bronze", "run_log", base=run_folder(spark, base, "tables"))


def store_csv_rows(spark: SparkSession, base: str, path: str) -> DataFrame:
    """The data lines of all landed CSV files, parsed once and stored in ``source=`` folders."""
    rows = csv_text.data_lines(read(spark, base, "csv_lines"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def load_csv_files(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every data cell of the landed CSV files under sanitised header names.

    Each source is also written as its own all-text bronze table (see
    :func:`territoria.sources.csv_text.write_bronze_tables`) under ``path`` (by default
    the session's shared folder).
    """
    out = path or run_folder(spark, base, "bronze_csv")
    rows = store_csv_rows(spark, base, f"{out}/rows")
    csv_text.write_bronze_tables(rows, f"{out}/tables")
    return csv_text.cells(rows)


def load_bronze_tables(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every landed page and CSV file in one bronze table per source; one report row per table.

    Writes ``json/source={source}``, ``csv/tables/{source}`` and ``failed_pages`` (pages
    that are not JSON) under ``path``. Each row has an ``id`` that another load of the
    same input gives it again, and its page's or file's load time. A source's table is
    replaced when the source is loaded again; the others stay.
    """
    out = path or run_folder(spark, base, "bronze")
    load_json_records(spark, base, f"{out}/json")
    json_load_failures(spark, base).write.mode("overwrite").parquet(f"{out}/failed_pages")
    csv_text.write_bronze_tables(store_csv_rows(spark, base, f"{out}/csv/rows"), f"{out}/csv/tables")
    return materialize(report_bronze_tables(spark, base, out), "bronze", "report", base=out)


def report_bronze_tables(spark: SparkSession, base: str, path: str) -> DataFrame:
    """Rows, distinct ids and load times of the bronze table of each source landed in ``base``."""
    def loaded(table: str) -> list[str]:
        return sorted(r[0] for r in read(spark, base, table).select("source").distinct().collect())

    pages = spark.read.schema("id string, source string, created_at timestamp_ntz").parquet(f"{path}/json")
    rows = pages.filter(F.col("source").isin(loaded("landing_pages"))).select("source", F.lit("json").alias("format"), "id", "created_at")
    for source in loaded("csv_lines"):
        table = spark.read.schema("id string, created_at timestamp_ntz").parquet(f"{path}/csv/tables/{source}")
        rows = rows.union(table.select(F.lit(source), F.lit("csv"), "id", "created_at"))
    return rows.groupBy("source", "format").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def profile_csv_files(spark: SparkSession, base: str) -> DataFrame:
    """Separator, field count, header line and header names of each landed file."""
    return csv_text.profile_files(read(spark, base, "csv_lines"))


def list_json_keys(spark: SparkSession, base: str) -> DataFrame:
    """Top-level keys of the loaded JSON records per source, with record counts."""
    return json_pages.record_keys(json_pages.load_records(read(spark, base, "landing_pages"), as_variant=True))


def flatten_cube_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every scalar leaf under dimensions and measures of each cube source, with its types."""
    return cube.flatten_keys(read(spark, base, "cube_records"))


def parse_cube_records(spark: SparkSession, base: str) -> DataFrame:
    """Every raw cube record typed: territory id split, dimensions, value."""
    return cube.parse_cube_records(read(spark, base, "cube_records")).drop("dimensions", "geo")


def upsert_cube_records(spark: SparkSession, base: str) -> DataFrame:
    """The current cube table: one row per record key, latest load winning."""
    cur = cube.current_records(cube.parse_cube_records(read(spark, base, "cube_records")))
    return cur.select("source", "geo", "time_period", "dims", "value", "id", "created_at")


def cube_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Published statistics whose value a later load changed, with the first and the latest value."""
    return cube.revisions(cube.parse_cube_records(read(spark, base, "cube_records")))


DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


def build_all_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Whole run into a folder under the session's shared folder: bronze loads,
    every indicator table, then the checks; one summary row per table and check."""
    from territoria.plans.build import build_all

    return build_all(spark, base, run_folder(spark, base, "build"))


def build_source_freshness(pages: DataFrame, lines: DataFrame, records: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, max_age_days: int = 365) -> DataFrame:
    """Sources whose latest load is older than ``as_of`` minus ``max_age_days``."""
    loads = stack_levels(
        [
            pages.filter(F.col("success")).select(F.lit("landing_pages").alias("origin"), "source", F.col("fetched_at").alias("t")),
            lines.select(F.lit("csv_lines").alias("origin"), "source", F.col("loaded_at").alias("t")),
            records.select(F.lit("cube_records").alias("origin"), "source", F.col("created_at").alias("t")),
        ]
    )
    last = loads.groupBy("origin", "source").agg(F.max("t").alias("last_loaded"))
    limit = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(max_age_days)} DAYS")
    return last.filter(F.col("last_loaded") < limit)


def check_source_freshness(spark: SparkSession, base: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sources whose latest load is more than a year older than ``as_of``."""
    return build_source_freshness(read(spark, base, "landing_pages"), read(spark, base, "csv_lines"), read(spark, base, "cube_records"), as_of)
