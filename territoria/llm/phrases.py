"""Phrase collocation mining: which neighbouring words stand together more than apart.

Phrases are counted from suffixes: the words from each place on, cut off after
``MAX_WORDS``. The suffixes are divided by the words they begin with, into groups that fit
the memory of one task, and each group is sorted into a subtree of its own, whose leaf
totals add up to the count of every phrase in it. Nothing is sampled or cut short.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from territoria.llm.common import map_texts, read, store, whole_text
from territoria.scratch import scratch_tables

MAX_WORDS = 4
MIN_COUNT = 30
TOP = 2000
# Suffixes that one task holds and sorts, and bytes of text that a task cuts up at once.
GROUP_SUFFIXES = 4_000_000
FLUSH_BYTES = 16 << 20
# Pieces end at these characters, words at spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
CUTS = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")


def word_ids(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a text, A to Z in lower case, and the text as their numbers from 1; 0 ends a piece."""
    marked = text.lower().translate(CUTS).replace(b"\n", b" \n ")
    coded = pc.split_pattern(pa.array([marked], pa.large_binary()), b" ").values.dictionary_encode()
    words, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64) + 1
    number = np.arange(len(words) + 1)
    for i in (pc.index(words, pa.scalar(b"\n", pa.large_binary())).as_py(), pc.index(words, pa.scalar(b"", pa.large_binary())).as_py()):
        number[i + 1] = 0 if i >= 0 and words[i].as_py() == b"\n" else -1 if i >= 0 else number[i + 1]
    ids = number[ids]
    return words, ids[ids >= 0]


def suffixes(ids: np.ndarray) -> np.ndarray:
    """The words from each place on, one column for each place; 0 where the piece has ended.
    Places with no further word are left out, since they begin no phrase."""
    padded = np.concatenate([ids, np.zeros(MAX_WORDS, np.int64)])
    rows = [padded[k : k + len(ids)] for k in range(MAX_WORDS)]
    for k in range(1, MAX_WORDS):
        rows[k] = np.where(rows[k - 1] > 0, rows[k], 0)
    return np.array(rows)[:, rows[1] > 0]


def counted(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct columns of ``rows``, with the sum of their ``counts``."""
    if not rows.shape[1]:
        return rows, counts
    pairs = rows[0::2] << 32 | rows[1::2]  # word numbers fit in 32 bits, so two are compared at once
    order = np.lexsort(pairs[::-1])
    rows, counts = rows[:, order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)]))
    return rows[:, first], np.add.reduceat(counts, first)


def pack(words: pa.Array, rows: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Suffixes with only the words they use, compressed."""
    used, ids = np.unique(rows, return_inverse=True)
    names = b" ".join(words.take(pa.array(used[used > 0] - 1)).to_pylist())
    numbers = np.concatenate([ids.reshape(-1) + (used[0] > 0), counts]).astype("<u4")
    planes = numbers.view(np.uint8).reshape(-1, 4).T.tobytes()  # equal bytes side by side compress better
    return zlib.compress(names, 1), zlib.compress(planes, 1)


def unpack(names: bytes, planes: bytes) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """What :func:`pack` was given: the words, the suffixes by their numbers in it, and the counts."""
    numbers = np.frombuffer(zlib.decompress(planes), np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(MAX_WORDS + 1, -1)
    return zlib.decompress(names).split(b" "), numbers[:MAX_WORDS].astype(np.int64), numbers[MAX_WORDS].astype(np.int64)


def texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, joined up to ``FLUSH_BYTES`` with a piece's end between them."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
        if size > FLUSH_BYTES:
            yield from ((lang, b"\n".join(texts)) for lang, texts in waiting.items())
            waiting, size = {}, 0
    yield from ((lang, b"\n".join(texts)) for lang, texts in waiting.items())


def phrase_batch(lang: str, words: pa.Array, rows: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """``lang, phrase, n`` of phrases given by their words' numbers."""
    texts = [words.take(pa.array(row - 1)).cast(pa.binary()) for row in rows]
    phrases = pc.binary_join_element_wise(*texts, b" ").cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """``lang, phrase, n``: how often each word occurs. ``texts`` has ``lang`` and ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in texts_by_language(batches):
            words, ids = word_ids(text)
            counts = np.bincount(ids, minlength=len(words) + 1)
            seen = np.flatnonzero(counts[1:]) + 1
            yield phrase_batch(lang, words, seen[None], counts[seen])

    return map_texts(texts, run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_chains(texts: DataFrame, frequent: dict[str, list[str]]) -> DataFrame:
    """``lang, phrase, n`` of the phrases of two and more words, but fewer than ``MAX_WORDS``,
    that are made of ``frequent`` words alone. No other phrase can be as frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in texts_by_language(batches):
            words, ids = word_ids(text)
            known = np.concatenate([[False], pc.is_in(words, pa.array([w.encode() for w in frequent.get(lang, [])], words.type)).to_numpy(False)])
            rows = suffixes(np.where(known[ids], ids, 0))
            for length in range(2, MAX_WORDS):
                chains = np.where(np.arange(MAX_WORDS)[:, None] < length, rows[:, rows[length - 1] > 0], 0)
                chains, counts = counted(chains, np.ones(chains.shape[1], np.int64))
                yield phrase_batch(lang, words, chains[:length], counts)

    return map_texts(texts, run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def prefix_lengths(rows: np.ndarray, words: pa.Array, frequent: list[str]) -> np.ndarray:
    """How many of its first words say where each suffix goes: one more than the longest
    ``frequent`` phrase it begins with."""
    lengths, node = np.ones(rows.shape[1], np.int64), np.zeros(rows.shape[1], np.int64)
    open_, nodes = np.ones(rows.shape[1], bool), {(): 0}
    phrases = [tuple(p.encode().split(b" ")) for p in frequent]
    names = sorted({w for p in phrases for w in p})
    number = {w: i + 1 for w, i in zip(names, pc.index_in(pa.array(names, words.type), words).to_pylist()) if i is not None}
    for k in range(MAX_WORDS - 1):
        here = sorted((nodes[p[:k]] << 32 | number[p[k]], p) for p in phrases if len(p) == k + 1 and p[:k] in nodes and p[k] in number)
        if not here:
            break
        nodes = {p: i for i, (_, p) in enumerate(here)}
        keys, key = np.array([key for key, _ in here]), node << 32 | rows[k]
        node = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        open_ &= keys[node] == key
        lengths += open_
    return lengths


def deal_suffixes(texts: DataFrame, groups: dict[str, int], frequent: dict[str, list[str]]) -> DataFrame:
    """The suffixes of all texts in packed form, by ``lang`` and ``part``.

    Suffixes that begin with the same word go to the same one of the language's
    ``groups``. Where a beginning is ``frequent``, too much for one task, one more word decides.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in texts_by_language(batches):
            words, ids = word_ids(text)
            rows = suffixes(ids)
            rows, counts = counted(rows, np.ones(rows.shape[1], np.int64))
            codes = np.array([0, *map(zlib.crc32, words.to_pylist())], np.uint64)
            lengths, mixed = prefix_lengths(rows, words, frequent.get(lang, [])), codes[rows[0]]
            for k in range(1, MAX_WORDS):
                mixed = np.where(lengths > k, mixed * np.uint64(0x9E3779B97F4A7C15) + codes[rows[k]], mixed)
            part = ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(groups[lang])).astype(np.int64)
            order = np.argsort(part, kind="stable")
            rows, counts, part = rows[:, order], counts[order], part[order]
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else []
            for start, end in zip(starts, [*starts[1:], len(part)]):
                names, planes = pack(words, rows[:, start:end], counts[start:end])
                yield pa.RecordBatch.from_pydict({"lang": [lang], "part": [int(part[start])], "names": [names], "planes": [planes]})

    return map_texts(texts, run, "lang string, part long, names binary, planes binary")


def count_group(table: pa.Table, frequent: dict[str, list[str]], min_count: int) -> pa.Table:
    """Counts of the phrases of two words and more in one group's suffixes.

    The suffixes are sorted into one subtree; a phrase's count is the total of the leaves
    below it. Left out are phrases under ``min_count`` and the ``frequent`` ones, whose
    suffixes lie in several groups.
    """
    lang = table.column("lang")[0].as_py()
    parts = [unpack(n.as_py(), p.as_py()) for n, p in zip(table.column("names"), table.column("planes"))]
    coded = pa.array([w for words, _, _ in parts for w in words], pa.binary()).dictionary_encode()
    ids, start, rows = coded.indices.to_numpy().astype(np.int64) + 1, 0, []
    for words, suffix, _ in parts:
        rows.append(np.concatenate([[0], ids[start : start + len(words)]])[suffix])
        start += len(words)
    rows, counts = counted(np.concatenate(rows, axis=1), np.concatenate([c for _, _, c in parts]))
    batches = []
    for length in range(2, MAX_WORDS + 1):
        first = np.flatnonzero(np.concatenate([[True], (rows[:length, 1:] != rows[:length, :-1]).any(axis=0)]))
        totals, nodes = np.add.reduceat(counts, first), rows[:length, first]
        kept = (nodes[-1] > 0) & (totals >= min_count)
        batches.append(phrase_batch(lang, coded.dictionary, nodes[:, kept], totals[kept]))
    found = pa.Table.from_batches(batches)
    return found.filter(pc.invert(pc.is_in(found.column("phrase"), pa.array(frequent.get(lang, []), pa.string()))))


def count_phrases(docs: DataFrame, keep: Callable[[DataFrame], DataFrame], min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """How often each phrase of up to ``MAX_WORDS`` words occurs in each language.

    Returns ``lang, phrase, f`` of all phrases found at least ``min_count`` times, and
    ``lang, n``, the number of words of each language. Words have A to Z in lower case; no
    phrase crosses a punctuation mark or a line's end. Null texts are empty, null languages ``und``.

    The driver holds one row for each language, and the phrases too frequent for one task: with
    ``n`` words in all, fewer than ``2 n / GROUP_SUFFIXES`` of each length.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().alias("text"))
    words = keep(count_words(texts))
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    groups = {r.lang: 1 + 2 * r.n // GROUP_SUFFIXES for r in sizes.collect()}

    too_many = F.col("n") > GROUP_SUFFIXES // 2
    frequent: dict[str, list[str]] = {}
    for r in words.filter(too_many).collect():
        frequent.setdefault(r.lang, []).append(r.phrase)
    counts = words
    if frequent:
        chains = keep(count_chains(texts, frequent).filter(too_many))
        counts = words.union(chains)
        for r in chains.collect():
            frequent[r.lang].append(r.phrase)

    dealt = deal_suffixes(texts, groups, frequent).groupBy("lang", "part")
    longer = dealt.applyInArrow(lambda table: count_group(table, frequent, min_count), "lang string, phrase string, n long")
    return keep(counts.union(longer).filter(F.col("n") >= min_count).withColumnRenamed("n", "f")), sizes


def _joined(words: str, start: int | str, length: int | str) -> str:
    return f"array_join(slice({words}, {start}, {length}), ' ')"


def collocations(docs: DataFrame, keep: Callable[[DataFrame], DataFrame], min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts keep together.

    A phrase found ``a`` times is cut in two; with ``l`` and ``r`` the counts of the parts,
    the cut scores ``2000000 * a / (l + r)``, rounded down. The lowest score counts, at the
    earliest cut that has it. Phrases that stand, four times in five or more, inside one
    longer phrase are left out. Ties go to the more frequent phrase, then the lesser in
    byte order. Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    counts, sizes = count_phrases(docs, keep, min_count)
    phrases = counts.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w")).filter("size(w) > 1")

    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr(_joined("w", 1, "k")).alias("left"), F.expr(_joined("w", "k + 1", "size(w) - k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(19, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr(f"flatten(transform(sequence(2, size(w) - 1), m -> transform(sequence(1, size(w) - m + 1), i -> {_joined('w', 'i', 'm')})))")
    inside = phrases.filter("size(w) > 2").select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").filter("longer IS NULL OR 100 * longer < 80 * a")
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # the best of each part of a language first, so that no task orders a whole language
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = kept.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    best = best.filter(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return best.filter(F.col("rank") <= top).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that keep together most, over all documents."""
    with scratch_tables(spark) as keep:
        return store(collocations(read(spark, folder, "documents"), keep))
