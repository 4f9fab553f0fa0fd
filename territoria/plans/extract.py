"""Extraction jobs: the catalogue of source requests replayed against recorded responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.plans.tables import read, run_folder
from territoria.scratch import scratch_tables
from territoria.sources import extraction
from territoria.sources.landing import write_landing
from territoria.sources.tables import materialize


def _requests(spark: SparkSession, base: str, kind: str) -> DataFrame:
    return read(spark, base, "source_requests").filter(F.col("kind") == kind)


def fetch_source_pages(spark: SparkSession, base: str) -> DataFrame:
    """One raw page for each catalogued request, tried up to three times; failures stay as rows."""
    return extraction.file_pages(read(spark, base, "source_requests"), read(spark, base, "recorded_responses"))


def follow_linked_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page of the linked requests, how each chain stopped, and when each page may be asked for."""
    with scratch_tables(spark) as keep:
        pages = extraction.linked_pages(_requests(spark, base, "linked"), read(spark, base, "recorded_responses"), keep)
        return materialize(pages, "extraction", "linked_pages", base=run_folder(spark, base, "tables"))


def read_offset_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every record range of the offset requests up to the announced total; gaps are failure rows."""
    with scratch_tables(spark) as keep:
        pages = extraction.offset_pages(_requests(spark, base, "offset"), read(spark, base, "recorded_responses"), keep)
        return materialize(pages, "extraction", "offset_pages", base=run_folder(spark, base, "tables"))


def extract_all_sources(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The whole extraction: every request fetched by its kind, its pages landed, and one log row for it.

    Successful pages go to folders ``domain=/source=`` under ``path`` (by default in the
    session's shared folder), replacing those of the sources fetched; the log is a table.
    """
    requests, responses = read(spark, base, "source_requests"), read(spark, base, "recorded_responses")
    with scratch_tables(spark) as keep:
        files = extraction.file_pages(_requests(spark, base, "file"), responses)
        linked = extraction.linked_pages(_requests(spark, base, "linked"), responses, keep)
        offset = extraction.offset_pages(_requests(spark, base, "offset"), responses, keep)
        columns = extraction.PAGE_COLUMNS
        pages = linked.select(*columns, "stopped")
        for other in (files, offset):
            pages = pages.unionByName(other.select(*columns), allowMissingColumns=True)
        pages = keep(pages)
        write_landing(pages.filter("success").drop("success", "reason", "stopped"), path or run_folder(spark, base, "extracted"))
        log = extraction.extraction_log(requests, pages)
        return materialize(log, "extraction", "log", base=run_folder(spark, base, "tables"))
