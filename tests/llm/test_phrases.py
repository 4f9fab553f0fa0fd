"""Phrase counts and scores against a brute-force count, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from territoria.llm import phrases
from territoria.llm.phrases import collocations, count_phrases
from territoria.scratch import scratch_tables


def brute_counts(rows):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 4, len(words)) + 1):
                    counts[lang or "und"][tuple(words[i:j])] += 1
    return counts, sizes


def brute_collocations(rows, least, top):
    counts, sizes = brute_counts(rows)
    found = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = any(
                len(q) > len(p) and 100 * b >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()
            )
            if not inside:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return found


def corpus():
    rng = random.Random(1)
    words = ["the", "THE", "of", "É", "é", "a b", "x\x00", "cat", "퟿", "𝄞", "naïve"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None, "und"])) for _ in range(150)]
    return [*rows, (None, "en"), ("", "en"), ("one two three four five. " * 3000, "en"), ("of the cat of the cat", "fr"), *rows[:9]]


@pytest.mark.parametrize("group", [4_000_000, 200])
def test_phrases_equal_a_brute_force_count(spark, monkeypatch, group):
    # with small groups, frequent words are split over several
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(phrases, "FLUSH_BYTES", 5000)
    rows = corpus()
    docs = spark.createDataFrame([(t, lang, 7, "x") for t, lang in rows], "text string, lang string, n int, phrase string").repartition(3)
    with scratch_tables(spark) as keep:
        counts, sizes = count_phrases(docs, keep, 1)
        expected, n = brute_counts(rows)
        assert {(r.lang, r.phrase): r.f for r in counts.collect()} == {(lang, " ".join(p)): f for lang, c in expected.items() for p, f in c.items()}
        assert {r.lang: r.n for r in sizes.collect()} == {lang: size for lang, size in n.items() if size}
        got = collocations(docs, keep, min_count=5, top=40).collect()
    assert {tuple(r) for r in got} == brute_collocations(rows, 5, 40)


def test_no_documents(spark):
    with scratch_tables(spark) as keep:
        assert collocations(spark.createDataFrame([], "text string, lang string"), keep).isEmpty()
