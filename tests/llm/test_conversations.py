"""Repairs against a search of all edits, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from territoria.llm import conversations
from territoria.llm.conversations import FINAL, _plan, block_prices, repair_conversations, report_repairs
from territoria.scratch import scratch_tables

FORM = re.compile("(s?(ua)+)?")
PREFIX = re.compile("s?(ua)*u?")


def brute_edits(turns):
    """Cheapest edits, least in letter order, and the new roles, by trying edits in order of cost."""
    heap = [(0, "", 0, ())]
    while heap:
        cost, letters, place, roles = heapq.heappop(heap)
        initials = "".join(r[:1] for r in roles)
        if place == len(turns) and FORM.fullmatch(initials):
            return cost, letters, roles
        tries = [(5, "I", place, r) for r in ("user", "assistant")]
        if place < len(turns):
            role, fault = turns[place]
            tries.append((2, "D", place + 1, None))
            if fault not in ("b", "d"):
                more = 5 * (fault == "t")
                tries += [(more, "K", place + 1, role), *[(1 + more, "R", place + 1, r) for r in ("user", "assistant")]]
        for price, letter, then, role in tries:
            new = roles if role is None else (*roles, role)
            if PREFIX.fullmatch("".join(r[:1] for r in new)):
                heapq.heappush(heap, (cost + price, letters + letter, then, new))


def brute_report(rows):
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    seen, turns = set(), []
    for _, role, text in rows:
        visible = text.rstrip("\t\n\x0b\x0c\r ")
        turns.append((role, "b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else " "))
        seen.add((role, text))
    cost, letters, roles = brute_edits(turns)
    texts, kept, roles = iter(rows), [], iter(roles)
    for letter in letters:
        text = "" if letter == "I" else next(texts)[2]
        if letter != "D":
            kept.append(f"{next(roles)}:{text}")
    known = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    return (gaps, *[sum(f == k for _, f in turns) for k in "bdt"], illegal, cost, letters, hashlib.sha256("\n".join(kept).encode()).hexdigest())


def random_conversations(count):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why? \n", "cut off", "", " \t\x0b", None, "é.", "one "]
    found = {}
    for conv in range(count):
        turns = sorted(rng.sample(range(12), rng.randrange(1, 8)))
        found[conv] = [(t, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(texts)) for t in turns]
        if conv % 5 == 0:
            found[conv].append(found[conv][-1])
        if conv % 7 == 0:
            found[conv].insert(0, (None, "user", "Lost."))
    return found


@pytest.mark.parametrize("bits", [17, 1])
def test_reports_equal_a_search_of_all_edits(spark, monkeypatch, bits):
    # with blocks of two turns, most conversations are cut into several
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    found = random_conversations(120)
    rows = [(conv, *row, "x", 1) for conv, turns in found.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, key string, block int")
    with scratch_tables(spark) as keep:
        got = {r.conv_id: tuple(r)[1:] for r in report_repairs(turns, keep).collect()}
        repaired = repair_conversations(turns, keep).collect()
    expected = {conv: brute_report(turns) for conv, turns in found.items()}
    assert got == expected
    forms = {conv: "".join(r.role[:1] for r in repaired if r.conv_id == conv and r.edit != "D") for conv in found}
    assert all(FORM.fullmatch(form) for form in forms.values())


def test_long_conversations_are_priced_in_time():
    rng = random.Random(2)
    turns = [(rng.choice("suat"), rng.choice("   tbd")) for _ in range(20_000)]
    prices = block_prices(turns, FINAL)
    letters, _ = _plan(turns, FINAL)
    assert prices[0][0] > 10_000 and len(letters[0]) >= len(turns)


def test_no_turns(spark):
    with scratch_tables(spark) as keep:
        assert report_repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), keep).isEmpty()
