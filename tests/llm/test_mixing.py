"""Mixes of documents made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from territoria.llm.mixing import BLOCK_WORDS, document_mix, draw_counts, mix_sources, permuted, target_sizes
from territoria.scratch import scratch_tables

SCHEMA = "doc_id long, text string, source string, size int, part string, blocks int, number int"


def documents(spark, *rows):
    """Documents with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, text, source, -1, "x", -1, -1) for i, text, source in rows], SCHEMA)


def test_targets_stop_at_twice_the_size():
    assert target_sizes([100, 100, 100], [5, 2, 1], 450).tolist() == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert target_sizes([10, 0, 1000], [5, 2, 1], 1515).tolist() == [20, 0, 1495]
    assert target_sizes([], [], 0).tolist() == []


def test_shards_share_all_slots():
    slots = [5, 0, 1000, 77]
    counts = draw_counts(slots, 16, 3)
    assert counts.sum(axis=0).tolist() == slots and (counts >= 0).all()
    assert (counts == draw_counts(slots, 16, 3)).all()


def test_permutations_reach_every_place():
    for size in (1, 2, 3, 16, 17, 1000):
        place = np.arange(size)
        orders = [permuted(place, np.full(size, size), np.full(size, seed)).tolist() for seed in (0, 1)]
        assert all(sorted(order) == place.tolist() for order in orders)
    assert orders[0] != orders[1] != place.tolist()


def test_spans_are_whole_blocks_of_each_source(spark):
    rows = [(i, " ".join(["w"] * (i % 90)), ("a", "b", None)[i % 3]) for i in range(300)]
    rows += [(1000, "long " * 5000, "a"), (1001, None, "a"), (1002, " \n", "b"), (1, "w", "b"), (1, "w", "b")]
    with scratch_tables(spark) as keep:
        docs, spans = mix_sources(documents(spark, *rows), keep)
        docs, spans = docs.collect(), spans.collect()
    assert Counter((r.doc_id, r.size) for r in docs) == Counter((i, len((text or "").split())) for i, text, _ in rows)

    # in each source the documents stand one behind the other
    for source in ("a", "b", None):
        end = 0
        for r in sorted((r for r in docs if r.source == source and r["size"]), key=lambda r: r["first"]):
            assert r["first"] == end
            end += r["size"]
        assert {r.source_size for r in docs if r.source == source} == {end}

    sizes = {(r.source, r["first"]): r["size"] for r in docs if r["size"]}
    blocks, taken, words = defaultdict(int), Counter(), Counter()
    for r in spans:
        assert 0 <= r.start < r.start + r["length"] <= sizes[r.source, r["first"]]
        blocks[r.source, r.slot] += r["length"]
        taken[r.source] += r["length"]
        words.update((r.source, r["first"] + w) for w in range(r.start, r.start + r["length"]))
    assert max(words.values()) <= 2
    assert max(blocks.values()) == BLOCK_WORDS
    for source, target in {(r.source, r.target) for r in docs}:
        assert abs(taken[source] - target) <= BLOCK_WORDS


def test_mix_of_a_folder_agrees_with_itself(spark, data_dir):
    first, again = (sorted(map(tuple, document_mix(spark, f"{data_dir}/odd").collect())) for _ in range(2))
    assert first == again
    assert all(taken <= 2 * size for _, size, _, _, taken in first)


def test_no_documents(spark):
    with scratch_tables(spark) as keep:
        docs, spans = mix_sources(documents(spark), keep)
        assert docs.isEmpty() and spans.isEmpty()
