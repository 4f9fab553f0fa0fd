import random
import re

import numpy as np

from territoria.llm import near_copies
from territoria.llm.components import connected_components
from territoria.llm.near_copies import drop_near_copies, link_near_copies

SCHEMA = "doc_id long, text string, component string, ngrams string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def expected(texts):
    """Compare all pairs and follow their links."""
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {(i, len(s), top(i)) for i, s in enumerate(sets)}


def made_texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "Short text", "short TEXT", "short text more", "Éa b c d e", "éa b c d e"]
    for _ in range(12):
        text = rng.choices(words, k=rng.randrange(5, 120))
        for _ in range(rng.randrange(1, 14)):
            texts.append(" ".join(text))
            text = text[:]
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(words)
    shared = " ".join(words[:30])
    return texts + [f"{shared} {' '.join(rng.choices(words, k=k))}" for k in range(2, 40)]


def test_components_equal_those_of_all_pairs(spark, monkeypatch):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(6)
    assert {tuple(r) for r in link_near_copies(docs).collect()} == expected(texts)
    # small blocks, so that groups are cut into several; joins in place of broadcasts
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 5)
    assert {tuple(r) for r in link_near_copies(docs, broadcast_rows=0).collect()} == expected(texts)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _, c in expected(texts) if i == c}


def test_repeated_missing_and_no_rows(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(4, text, None, None), (4, text, None, None), (2, text, None, None), (None, text, None, None), (None, "alone", None, None)], SCHEMA)
    assert sorted((str(r[0]), r[1], r[2]) for r in link_near_copies(docs).collect() if r[1] == 2) == [("2", 2, 2), ("4", 2, 2), ("4", 2, 2), ("None", 2, 2)]
    assert link_near_copies(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    one, two = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(1, one), (7, two), (7, one + " more"), (9, two + " more"), (7, "alone here"), (None, two + " less"), (5, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).withColumnRenamed("component", "key")
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == sorted([("1", one), ("7", two), ("7", "alone here"), ("5", "None"), ("5", "")])


def test_components_of_a_long_chain(spark):
    order = np.random.default_rng(1).permutation(200).tolist()
    links = list(zip(order, order[1:], strict=False)) + [(500, 501), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}
