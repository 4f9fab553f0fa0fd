import hashlib
import random

from territoria.llm.fingerprints import NEAR_COPY_BITS, count_similar, edited_fingerprints, find_similar, similar_members

SCHEMA = "doc_id long, text string, fingerprint string, next string"


def test_edits_follow_the_order_of_ids(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(200)]
    texts = [None, "", "é🙂ab", "!!", "same text here", "same text here", *[" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(60)]]
    ids = rng.sample(range(10**12), len(texts))
    rows = sorted(zip(ids, [t or "" for t in texts], strict=True))
    found = {r["doc_id"]: r for r in edited_fingerprints(spark.createDataFrame([(i, t, "x", "y") for i, t in zip(ids, texts, strict=True)], SCHEMA)).collect()}
    for (i, text), (following, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        n = len(text) // 4
        edited = text[: len(text) - n] + after[:n]
        assert found[i]["n_chars"] == len(text)
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["next"] == found[following]["fingerprint"]
    assert found[ids[4]]["fingerprint"] == found[ids[5]]["fingerprint"] != 0


def test_few_repeated_missing_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "only", None, None)], SCHEMA)
    assert edited_fingerprints(docs).first()["edited_sha256"] == hashlib.sha256(b"onlo").hexdigest()
    assert edited_fingerprints(docs.limit(0)).count() == 0
    docs = spark.createDataFrame([(1, "a", None, None), (1, "a", None, None), (None, "b", None, None)], SCHEMA)
    assert edited_fingerprints(docs).count() == 3


def test_search_finds_what_comparing_all_finds(spark):
    rng = random.Random(10)
    prints = [rng.getrandbits(64) - (1 << 63) for _ in range(40)]
    for value in prints[:20]:
        for k in range(6):
            for bit in rng.sample(range(63), k):
                value ^= 1 << bit
            prints.append(value)
    differ = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = {r["fingerprint"]: r["similar"] for r in count_similar(table, table.limit(200)).collect()}
    assert found == {a: sum(differ(a, b) <= 3 for b in prints) for a in set(prints)}


def test_search_names_the_documents_of_near_copies(spark):
    rng = random.Random(11)
    prints = [rng.getrandbits(64) - (1 << 63) for _ in range(30)]
    for value in prints[:30]:
        for k in (0, 3, 5, 7, 8, 9, 10):
            prints.append(value ^ sum(1 << bit for bit in rng.sample(range(63), k)))
    differ = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    table = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    matches = find_similar(table, table.filter("doc_id < 30"), NEAR_COPY_BITS)
    rows = matches.join(similar_members(matches, table), "found").select("fingerprint", "doc_id", "bits").collect()
    assert sorted(map(tuple, rows)) == sorted((a, i, differ(a, b)) for a in prints[:30] for i, b in enumerate(prints) if differ(a, b) <= 8)
