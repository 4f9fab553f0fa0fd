"""Packing and BPE coding against the tokenizers library."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from territoria.llm.bpe import encode_documents
from territoria.llm.packing import Windows, pack_documents, packed_documents

SCHEMA = "doc_id long, text string, ids string, length int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = "aàeèéinost' ’l\n\t\r.,!?0123456789-_XYZß東京🙂  \x1c\x85<|>"
    made = ["".join(rng.choices(letters, k=rng.randrange(1, 200))) for _ in range(300)]
    words = ["antidisestablishmentarianism", "THE", "river's", "aaaaaaaaaaaaaaa", "<|endoftext|>", "don't", "x" * 300, "3.14", "İstanbul", "été"]
    made += [rng.choice([" ", "  ", "\n", ""]).join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(100)]
    return [None, "", " ", "\n\n", "the cat " * 20_000, *made]


def test_coding_equals_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in encode_documents(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == " ".join(map(str, ids)), repr(text)[:200]
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_pieces_give_back_every_token_once(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(2)
    pieces = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids)), repr(text)[:200]
            assert p["ids"] == ids[at : at + p["length"]].tobytes()
            at += p["length"]
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 1024
        assert at & (at - 1) == 0  # full, or a power of two
    assert pack_documents(docs.limit(0), os.path.join(folder, "byte_bpe_50k.tiktoken")).count() == 0


def test_digests_are_those_of_the_ids(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).collect()
    digests = {(r["sequence_id"], r["offset"]): r["ids_crc32"] for r in packed_documents(spark, folder).collect()}
    assert digests == {(p["sequence_id"], p["offset"]): zlib.crc32(p["ids"]) for p in pieces}


def test_each_placement_keeps_the_sum_of_squares_smallest():
    rng = random.Random(6)
    windows = Windows(16)
    for _ in range(500):
        length, before = rng.randrange(1, 16), windows.count.copy()
        options = []
        for level in [0, *[k for k in range(1, 17 - length) if before[k]]]:
            count = before.copy()
            count[level] -= level > 0
            count[level + length] += level + length < 16
            options.append(int((count**2).sum()))
        windows.place((0, 0, length, b"", length))
        assert int((windows.count**2).sum()) == min(options)
