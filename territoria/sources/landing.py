"""Landing zone of fetched pages: replayable raw copies and run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from territoria.operators.windows import best_per_key


# Columns of a landed raw page, in order, and their types when read back from
# the partitioned folders (partition values are read as text, never inferred).
RAW_PAGE_COLUMNS = ["domain", "source", "run_id", "page", "page_id", "fetched_at", "content"]
RAW_PAGE_SCHEMA = "run_id bigint, page int, page_id bigint, fetched_at timestamp_ntz, content string, domain string, source string"


def raw_pages(pages: DataFrame) -> DataFrame:
    """One row per (source, run, page) fetched successfully with content.

    When a page was fetched successfully more than once, the latest fetch wins
    (then the greatest ``page_id``). Content is kept byte for byte.
    """
    ok = pages.filter(F.col("success") & F.col("content").isNotNull())
    best = best_per_key(ok, ["source", "run_id", "page"], [F.col("fetched_at").desc_nulls_last(), F.col("page_id").desc()])
    return best.select("domain", "source", "run_id", "page", "page_id", "fetched_at", "content")


def write_landing(pages: DataFrame, path: str) -> None:
    """Write pages as Parquet folders ``domain=/source=``.

    Rows are dealt out by domain and source, and adaptive execution splits what is
    large, so a source holding most pages is written by as many tasks as its size asks
    for. Dynamic partition overwrite replaces only the (domain, source) folders present
    in ``pages``; other sources' folders stay as they are.
    """
    (
        pages.hint("rebalance", "domain", "source")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("domain", "source")
        .parquet(path)
    )


def summarize_runs(pages: DataFrame) -> DataFrame:
    """Per (source, run): attempts, failures, pages, last page, completion,
    failed pages and fetch window.

    ``complete`` is true when some successful attempt carries the last-page
    flag, even if other pages failed. A page failed when none of its attempts
    succeeded; each page's status stands on its own.
    """
    per_page = pages.groupBy("source", "run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("success")).alias("failures"),
        F.max(F.col("success").cast("int")).alias("ok"),
        F.max((F.col("success") & F.col("is_last")).cast("int")).alias("last_ok"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return per_page.groupBy("source", "run_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.count(F.lit(1)).alias("pages"),
        F.max("page").alias("last_page"),
        (F.max("last_ok") == 1).alias("complete"),
        F.array_sort(F.collect_list(F.when(F.col("ok") == 0, F.col("page")))).alias("failed_pages"),
        F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"),
    )
