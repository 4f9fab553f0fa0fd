"""Fetching sources from recorded responses made up for the tests."""

from __future__ import annotations

import json

import pytest

from territoria.scratch import scratch_tables
from territoria.sources.extraction import extraction_log, file_pages, linked_pages, offset_pages

REQUESTS = "request_id long, domain string, source string, kind string, url string, params array<string>, page_size int"
RESPONSES = "response_id long, url string, attempt int, http_status int, content string"


def requests(spark, kind, *rows):
    return spark.createDataFrame([(i, "d", "s", kind, url, params, size) for i, url, params, size in rows], REQUESTS)


def responses(spark, *rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], RESPONSES)


def page(next_url=None, last=None):
    return json.dumps({"observations": [{}], "paging": {"next": next_url, "isLast": last}})


def test_an_address_is_tried_three_times(spark):
    found = responses(
        spark,
        ("a?x=1", 2, 200, "second"), ("a?x=1", 1, 500, "error"),
        ("b?k=v&x=1", 1, 503, None), ("b?k=v&x=1", 2, None, None), ("b?k=v&x=1", 3, 404, "gone"), ("b?k=v&x=1", 4, 200, "too late"),
    )
    wanted = requests(spark, "file", (1, "a", ["x=1"], 0), (2, "b?k=v", ["x=1"], 0), (3, "never", [], 0), (4, "a", ["x=1"], 0))
    got = {r.request_id: (r.attempts, r.success, r.content, r.reason) for r in file_pages(wanted, found).collect()}
    assert got == {
        1: (2, True, "second", None),
        2: (3, False, None, "the server answered 404"),
        3: (0, False, None, "no response was recorded"),
        4: (2, True, "second", None),
    }


# Each chain's links, then the pages found and how the chain stops.
CHAINS = {
    "last flag": ({"p1": page("p2", False), "p2": page(None, True)}, 2, "last"),
    "last flag beside a link": ({"p1": page("p2", True), "p2": page()}, 1, "last"),
    "no link": ({"p1": page("p2"), "p2": page("p3"), "p3": page()}, 3, "no link"),
    "loop": ({"p1": page("p2"), "p2": page("p3"), "p3": page("p2")}, 3, "loop"),
    "link to itself": ({"p1": page("p1")}, 1, "loop"),
    "prose": ({"p1": page("p2"), "p2": "Service down"}, 2, "failure"),
    "unrecorded link": ({"p1": page("p2")}, 2, "failure"),
    "unrecorded start": ({}, 1, "failure"),
    "long": ({f"p{i}": page(f"p{i + 1}") for i in range(1, 70)} | {"p70": page()}, 70, "no link"),
}


def test_links_are_followed_to_the_end(spark):
    def address(name, p):
        return f"{name}?p1" if p == "p1" else f"{name}/{p}"

    found = []
    for name, (pages, _, _) in CHAINS.items():
        for p, content in pages.items():
            for q in pages.keys() | {"p2"}:
                content = content.replace(f'"{q}"', f'"{address(name, q)}"')
            found.append((address(name, p), 1, 200, content))
    wanted = requests(spark, "linked", *[(i, f"{name}?p1", ["ignored=1"], 10) for i, name in enumerate(CHAINS)])
    with scratch_tables(spark) as keep:
        pages = linked_pages(wanted, responses(spark, *found), keep, per_minute=30)
        got = pages.orderBy("request_id", "page").collect()
        log = {r.request_id: r for r in extraction_log(wanted, pages).collect()}
    for i, (name, (_, n, stopped)) in enumerate(CHAINS.items()):
        mine = [r for r in got if r.request_id == i]
        assert [r.page for r in mine] == list(range(1, n + 1)), name
        assert {r.stopped for r in mine} == {stopped}, name
        assert [r.start_after_s for r in mine] == [2.0 * k for k in range(n)]
        assert (log[i].pages, log[i].complete) == (n, stopped in ("last", "no link")), name


def test_linked_sources_are_asked_for_their_first_page(spark):
    wanted = requests(spark, "linked", (1, "a", ["x=1"], 10), (2, "a", ["page=1"], 10))
    found = responses(spark, ("a?x=1&page=1", 1, 200, page()), ("a?page=1", 1, 200, "[1, 2]"))
    with scratch_tables(spark) as keep:
        assert [(r.success, r.stopped) for r in linked_pages(wanted, found, keep).collect()] == [(True, "no link")] * 2


@pytest.mark.parametrize(
    "total, recorded, expected",
    [
        (5, [0, 2, 4], [(0, True, 2), (2, True, 2), (4, True, 1)]),
        (4, [0], [(0, True, 2), (2, False, 0)]),
        (0, [0], [(0, True, 0)]),
        (9, [2], [(0, False, 0)]),
    ],
)
def test_ranges_cover_the_total_once(spark, total, recorded, expected):
    def content(first):
        return json.dumps({"total_count": total, "results": [{"n": n} for n in range(first, min(first + 2, total))]})

    found = responses(spark, *[(f"a?limit=2&offset={first}", 1, 200, content(first)) for first in recorded])
    with scratch_tables(spark) as keep:
        pages = offset_pages(requests(spark, "offset", (1, "a", [], 2)), found, keep).orderBy("record").collect()
    assert [(r.record, r.success, r.n_records) for r in pages] == expected
