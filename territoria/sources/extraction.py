"""Fetching catalogued sources from a table of recorded responses.

A request names an address and how its pages hang together: ``file`` (one page),
``linked`` (each page names the next) or ``offset`` (ranges of records up to a
total). Recorded responses say what every attempt at an address received, so an
extraction can be replayed, checked and scaled without the servers.

All three readers return pages in the same form (``PAGE_COLUMNS``). Failures are rows
too: a page that could not be fetched has ``success`` false and a ``reason``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from territoria.sources.json_pages import parse_whole

MAX_ATTEMPTS = 3
PAGE_COLUMNS = ["request_id", "domain", "source", "page", "url", "attempts", "success", "http_status", "reason", "content"]
# The parts of a JSON page that say how its source goes on.
PAGE_SHAPE = "struct<paging: struct<next: string, isLast: string>, total_count: bigint, results: array<string>>"


def _with_parameters(params: Column) -> Column:
    """The request's address with ``name=value`` texts added to its query string."""
    joint = F.when(F.size(params) == 0, "").when(F.col("url").contains("?"), "&").otherwise("?")
    return F.concat(F.col("url"), joint, F.array_join(params, "&"))


def _range_address(offset: Column) -> Column:
    """Address of the records from ``offset`` on, one page long."""
    limits = F.array(F.concat(F.lit("limit="), F.col("page_size")), F.concat(F.lit("offset="), offset))
    return _with_parameters(F.concat(F.col("params"), limits))


def first_address() -> Column:
    """The first address of a request.

    Linked sources take the catalogue's parameters only if their address has no query
    string, and ``page=1`` with them, without which they answer without links.
    """
    paged = F.exists("params", lambda p: p.startswith("page="))
    linked = F.when(F.col("url").contains("?"), F.col("url")).otherwise(
        _with_parameters(F.when(paged, F.col("params")).otherwise(F.concat(F.col("params"), F.array(F.lit("page=1")))))
    )
    return (
        F.when(F.col("kind") == "linked", linked)
        .when(F.col("kind") == "offset", _range_address(F.lit(0)))
        .otherwise(_with_parameters(F.col("params")))
    )


def fetch(responses: DataFrame) -> DataFrame:
    """What fetching each recorded address gives: ``url, attempts, success, http_status, content``.

    Attempts are made in order until one succeeds, ``MAX_ATTEMPTS`` at most. The status
    is that of the last attempt made; a failed address has no content.
    """
    order = F.struct("attempt", "response_id")
    succeeded = F.when(F.col("http_status").between(200, 399), order)
    tried = responses.filter(F.col("attempt") <= MAX_ATTEMPTS).groupBy("url").agg(
        F.min(succeeded).alias("first"),
        F.max("attempt").alias("tries"),
        F.min_by(F.struct("http_status", "content"), succeeded).alias("page"),
        F.max_by("http_status", order).alias("failed_status"),
    )
    success = F.col("first").isNotNull()
    return tried.select(
        "url",
        F.when(success, F.col("first.attempt")).otherwise(F.col("tries")).alias("attempts"),
        success.alias("success"),
        F.when(success, F.col("page.http_status")).otherwise(F.col("failed_status")).alias("http_status"),
        "page.content",
    )


def fetch_json(responses: DataFrame) -> DataFrame:
    """:func:`fetch` for JSON pages, with ``paging`` (next link, last flag), ``total_count`` and ``n_results``.

    A page that is no JSON object or array has failed; another attempt would not mend it.
    """
    objects = parse_whole(F.col("content"), PAGE_SHAPE, lambda page: page)
    arrays = parse_whole(F.col("content"), "array<string>", lambda page: F.struct(F.lit(None), F.lit(None), page).cast(PAGE_SHAPE))
    shape = F.when(F.col("content").rlike(r"^\s*\["), arrays).otherwise(objects)
    pages = fetch(responses).withColumn("shape", F.when(F.col("success"), shape))
    return pages.select(
        "url",
        "attempts",
        F.col("shape").isNotNull().alias("success"),
        "http_status",
        "content",
        "shape.paging",
        "shape.total_count",
        F.size("shape.results").alias("n_results"),
    )


def _pages(wanted: DataFrame, fetched: DataFrame, *more: str) -> DataFrame:
    """``wanted`` addresses with what fetching them gave, in the form of ``PAGE_COLUMNS``."""
    found = wanted.join(fetched, "url", "left")
    success = F.coalesce("success", F.lit(False))
    reason = (
        F.when(success, None)
        .when(F.col("attempts").isNull(), "no response was recorded")
        .when(F.col("http_status").isNull(), "the connection failed")
        .when(F.col("http_status").between(200, 399), "the content is not JSON")
        .otherwise(F.concat(F.lit("the server answered "), F.col("http_status")))
    )
    return found.select(
        "request_id", "domain", "source", F.col("page").cast("long").alias("page"), "url",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), success.alias("success"), "http_status",
        reason.alias("reason"), "content", *more,
    )


def file_pages(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The first page of every request as raw text: one row for each, fetched or not."""
    return _pages(requests.withColumn("url", first_address()).withColumn("page", F.lit(1)), fetch(responses))


def linked_pages(requests: DataFrame, responses: DataFrame, keep: Callable[[DataFrame], DataFrame], per_minute: int = 60) -> DataFrame:
    """Every page of each request, found by following next links, however many there are.

    A page with its last flag set ends its chain, as do a page without a link, a failed
    page, and a link back to a page already read. ``stopped`` tells which: ``last``,
    ``no link``, ``failure`` or ``loop``. ``start_after_s`` is the earliest second of the
    chain at which the page may be asked for, at ``per_minute`` requests a minute.

    Chains are followed in leaps that double: with the page 1, 2, 4... links ahead of
    every page known, the pages found double with each join, so a chain of a million
    pages takes 20 joins. ``keep`` stores a DataFrame and reads it back; requests with the
    same first address share one chain.
    """
    fetched = keep(fetch_json(responses))
    last = F.lower("paging.isLast") == "true"
    stop = F.when(~F.col("success"), "failure").when(last, "last").when(F.coalesce("paging.next", F.lit("")) == "", "no link")
    known = fetched.select("url", stop.alias("stop"), F.when(stop.isNull(), F.col("paging.next")).alias("next"))
    leaps = keep(known.filter("next IS NOT NULL").select("url", "next"))

    chains = requests.withColumn("start", first_address())
    reached = keep(chains.select("start", F.col("start").alias("url"), F.lit(0).cast("long").alias("place")).distinct())
    length, found, before = 1, reached.count(), 0
    while found > before:
        ahead = reached.join(leaps, "url").select("start", F.col("next").alias("url"), (F.col("place") + length).alias("place"))
        reached = keep(reached.union(ahead).groupBy("start", "url").agg(F.min("place").alias("place")))
        leaps = keep(leaps.join(leaps.select(F.col("url").alias("next"), F.col("next").alias("far")), "next").select("url", F.col("far").alias("next")))
        length, found, before = 2 * length, reached.count(), found

    # the chain's final page can only have a link on if that leads back into the chain
    stopped = F.when(F.col("next").isNotNull(), "loop").otherwise(F.coalesce("stop", F.lit("failure")))
    ends = reached.join(known, "url", "left").groupBy("start").agg(F.max_by(stopped, "place").alias("stopped"))
    wanted = chains.drop("url").join(reached, "start").join(ends, "start")
    wanted = wanted.withColumn("page", F.col("place") + 1).withColumn("start_after_s", F.col("place") * (60.0 / per_minute))
    return _pages(wanted, fetched, "stopped", "start_after_s")


def offset_pages(requests: DataFrame, responses: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The record ranges of each request, from 0 up to the total that its first page announces.

    Every range is one row with its first ``record`` and the number of records received
    (``n_records``), so ranges that failed or were never recorded show as gaps. Without a
    first page the total is unknown, and that page's failure is the only row.
    """
    fetched = keep(fetch_json(responses))
    total = F.when(F.col("page_size") > 0, F.greatest(F.coalesce("total_count", F.lit(1)), F.lit(1))).otherwise(1)
    planned = (
        requests.withColumn("first", first_address())
        .join(fetched.select(F.col("url").alias("first"), "total_count"), "first", "left")
        .withColumn("record", F.explode(F.sequence(F.lit(0).cast("long"), total - 1, F.greatest("page_size", F.lit(1)).cast("long"))))
    )
    wanted = planned.withColumn("page", F.floor(F.col("record") / F.greatest("page_size", F.lit(1))) + 1)
    wanted = wanted.withColumn("url", _range_address(F.col("record"))).drop("total_count")
    return _pages(wanted, fetched, "record", F.when(F.col("success"), F.greatest("n_results", F.lit(0))).otherwise(0).alias("n_records"))


def extraction_log(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """How each request ended: pages, failures, attempts, and whether it is complete.

    ``pages`` are those of all requests, with ``stopped`` null except for linked ones.
    """
    whole = F.coalesce(F.max("stopped").isin("last", "no link"), F.lit(True))
    counts = pages.groupBy("request_id").agg(
        F.count("*").alias("pages"),
        F.count_if(~F.col("success")).alias("failures"),
        F.sum("attempts").alias("attempts"),
        ((F.count_if(~F.col("success")) == 0) & whole).alias("complete"),
    )
    return requests.select("request_id", "domain", "source", "kind").join(counts, "request_id")
