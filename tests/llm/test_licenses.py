import random
import re

from territoria.llm.licenses import NOTICES, PHRASES, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text, threshold=0.9):
    """Compare every block with every wording."""
    words = WORD.findall((text or "").lower())
    step = max(len(p.split()) for p in [*PHRASES, *NOTICES])
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(p)] == p]
        places += found
        if found:
            base.add(label)
            score = 1.0
    for notice, label in NOTICES.items():
        wanted = set(notice.split())
        for start in range(0, len(words), step):
            share = len(wanted & set(words[start : start + 2 * step])) / len(wanted)
            if share >= threshold:
                labels.add(label)
                score = max(score, share)
    joined = lambda s: ",".join(sorted(s))
    return len(words), len(places), min(places, default=None), max(places, default=None), joined(base), joined(base | labels), round(score, 9)


def test_blocks_found_equal_a_comparison_of_all(spark):
    rng = random.Random(4)
    wordings = [*PHRASES, *NOTICES]
    vocabulary = sorted({w for p in wordings for w in p.split()}) + ["é1", "river", "stone"]
    texts = [None, "", "...", "MIT License", "mit-license mit license", "mit licenses", "general public", "Apache\nLICENSE " * 40]
    for _ in range(120):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(3)]
        notice = rng.choice(wordings).split()
        if rng.random() < 0.5:
            notice[rng.randrange(len(notice))] = "other"
        texts.append(" ".join([parts[0], *notice, parts[1], rng.choice(wordings), parts[2]]))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, words string, token int")
    found = {r[0]: (*r[1:7], round(r[7], 9)) for r in scan_licenses(docs).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_no_rows_and_repeated_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(docs).count() == 0
    docs = spark.createDataFrame([(1, "mit license"), (1, "apache license here"), (None, None)], docs.schema)
    rows = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert (rows[1]["n_words"], rows[1]["n_base"], rows[1]["base_labels"]) == (3, 2, "apache,mit")
    assert (rows[None]["n_words"], rows[None]["labels"]) == (0, "")
