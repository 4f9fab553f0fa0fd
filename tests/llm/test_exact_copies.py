import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import zstandard

from territoria.llm.exact_copies import compare_chains, drop_exact_copies, exact_groups, split_buckets

SCHEMA = "doc_id long, text string, _text string, bucket int"


def test_groups_equal_a_dictionary_of_texts(spark):
    rng = random.Random(1)
    texts = ["", None, "a", "A", "a ", "é", "é", "long " * 50_000]
    rows = [(i, rng.choice(texts), "kept", 1) for i in range(300)]
    ids = defaultdict(list)
    for i, text, *_ in rows:
        ids[text or ""].append(i)
    expected = {(i, max(ids[t or ""]), len(ids[t or ""]), i == max(ids[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert {tuple(r)[:5] for r in exact_groups(docs).collect()} == expected
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(max(v) for v in ids.values())
    assert {r["_text"] for r in kept.collect()} == {"kept"}


def test_repeated_and_missing_ids(spark):
    rows = [(7, "x", None, None), (7, "x", None, None), (None, "x", None, None), (None, "y", None, None), (None, "y", None, None), (7, "z", None, None)]
    kept = drop_exact_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == [("7", "x"), ("7", "z"), ("None", "y")]
    assert drop_exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_with_one_hash_are_told_apart_by_their_bytes():
    pack = zstandard.ZstdCompressor().compress
    rows = [(5, "s1", 1, 1, 1, pack(b"one")), (5, "s2", 9, 1, 1, pack(b"two")), (5, "s1", 3, 1, 2, zstandard.ZstdCompressor(level=9).compress(b"one")), (6, "s3", 2, 1, 1, pack(b"one"))]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["key", "text_sha256", "keep_id", "keep_rows", "group_size", "packed"])
    found = [tuple(r.values()) for b in compare_chains(iter([batch])) for r in b.to_pylist()]
    assert sorted(found) == [("s1", 3, 1, 3), ("s2", 9, 1, 1), ("s3", 2, 1, 1)]


def test_only_full_buckets_are_split():
    directory = split_buckets({0: 8, 1: 8, 2: 1, 7: 2}, 3, 8)
    assert len(directory) == 8
    assert len({directory[0], directory[1], directory[2]}) == 3
    assert len(set(directory[4:])) == 1
