"""Link documents whose sets of word n-grams are alike (Jaccard similarity).

Overlaps are entries of the product of the document by n-gram incidence matrix
with its transpose. The product is taken in blocks and only where it can matter:

1. an n-gram that one document alone holds adds to no overlap. From a fixed share
   of all n-grams, chosen by hash, it follows which documents have too few shared
   ones to reach the threshold with any other; these leave at once;
2. documents with equal sets are one row of the matrix;
3. a linked pair must share one of its rarest shared n-grams (prefix filter), so
   rows fall into groups that can only link within themselves;
4. each group's rows are multiplied block by block in numpy. Overlap counts add up
   over blocks of columns; pairs whose sizes rule a link out are discarded.

Each block returns links that connect the same rows as all its links do, one for each
row at most, so a group of thousands of near copies never becomes all its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.common import BROADCAST_ROWS, free_name, map_texts, read, store, whole_text, with_mark, without
from territoria.llm.components import connected_components
from territoria.llm.ngrams import ngram_sets

SAMPLED = 3  # of 8 n-grams, for finding shared ones
BLOCK_ROWS = 1000
BLOCK_ENTRIES = 1_000_000  # n-grams of all rows of a block
COLUMNS = 4096
ROWS = 500  # texts handled at once


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Arrays of longs as an Arrow column."""
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays), pa.int64()))


def text_sets(docs: DataFrame, size: int) -> DataFrame:
    """``id`` and ``key`` of each text and its distinct ``size``-word ``ngrams`` as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for incoming in batches:
            for at in range(0, incoming.num_rows, ROWS):
                part = incoming.slice(at, ROWS)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists(ngram_sets(part.column(2).to_pylist(), size))], ["id", "key", "ngrams"])

    return map_texts(docs.select("id", "key", "text"), run, "id long, key long, ngrams array<long>")


def text_key() -> Column:
    """Hash that tells the texts of rows with one ``doc_id`` apart."""
    return F.xxhash64(whole_text())


def sampled_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id`` and the text's ``key``, the size ``n`` and a ``signature`` of its set of n-grams, and those ``sampled``.

    Where the sample is too small to hold one n-gram of every set that may link,
    the whole set takes its place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for incoming in batches:
            for at in range(0, incoming.num_rows, ROWS):
                part = incoming.slice(at, ROWS)
                sets = ngram_sets(part.column(1).to_pylist(), size)
                some = [s[(s & 7) < SAMPLED] for s in sets]
                some = [few if len(few) > len(s) * (100 - percent) // 100 else s for few, s in zip(some, sets, strict=True)]
                marks = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([len(s) for s in sets], pa.int32()), pa.array(marks, pa.binary()), lists(some)],
                    ["doc_id", "key", "n", "signature", "sampled"],
                )

    return map_texts(docs.select(F.col("doc_id").cast("long"), whole_text(), text_key()), run, "doc_id long, key long, n int, signature binary, sampled array<long>")


def link_rows(sets: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all rows with a similarity of ``percent`` or more.

    ``side`` is all 0 to compare every pair, else 0 and 1 for rows to compare
    across. Returns at most one link for each row.
    """
    kinds, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(kinds)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - low)), np.float32)
        block[row[a:b], column[a:b] - low] = 1
        overlap += block @ block.T
    fits = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
    linked = fits & (100 * overlap >= percent * (np.add.outer(sizes, sizes) - overlap))
    if side.any():
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, False)
    # Walk from row to row: each row is reached by one link.
    out, left = [], np.ones(len(sets), bool)
    for start in range(len(sets)):
        if left[start]:
            left[start] = False
            queue = [start]
            while queue:
                at = queue.pop()
                new = np.flatnonzero(linked[at] & left)
                left[new] = False
                out += [(at, int(j)) for j in new]
                queue += new.tolist()
    return out


def candidate_rows(ngrams: DataFrame, percent: int) -> DataFrame:
    """Distinct sets that may link: ``doc_id`` (smallest), ``signature`` and their rarest shared n-grams.

    ``ngrams`` has ``doc_id``, ``n``, ``signature`` and ``sampled``. A linked set lacks at
    most ``(100 - percent)%`` of its n-grams in the other one. If more than that are
    sampled, one of them is common; otherwise ``sampled`` holds the whole set.
    """
    entries = ngrams.select("doc_id", F.explode("sampled").alias("ngram"))
    held = entries.groupBy("ngram").agg(F.count("*").alias("docs")).filter("docs > 1")
    shared = entries.join(held, "ngram").groupBy("doc_id").agg(F.collect_list(F.struct("docs", "ngram")).alias("shared"))
    lacks = F.floor(F.col("n") * (100 - percent) / 100).cast("int")
    need = F.greatest(F.size("sampled") - lacks, F.lit(1))
    need = F.when(F.size("sampled") == F.col("n"), F.lit(1)).otherwise(need)
    rows = ngrams.select("doc_id", "n", "signature", need.alias("need")).join(shared, "doc_id").filter(F.size("shared") >= F.col("need"))
    rarest = F.slice(F.array_sort("shared"), F.lit(1), F.size("shared") - F.col("need") + 1)["ngram"]
    rows = rows.select("doc_id", "n", "signature", rarest.alias("rarest"))
    return rows.groupBy("signature").agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.first("rarest").alias("rarest"))


def link_blocks(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` within each group, from products of its blocks.

    ``groups`` has ``doc_id``, ``n``, ``group`` and the ``id`` and ``key`` under which
    ``sets`` has the row's ``ngrams``. A group too large for one block is cut into several and every pair
    of them is a task of its own; small groups share a task.
    """
    size = groups.groupBy("group").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n") / BLOCK_ENTRIES)).cast("int").alias("blocks"), F.sum("n").alias("entries"))
    tasks = max(1, (size.agg(F.sum("entries")).first()[0] or 0) // BLOCK_ENTRIES * 2)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(F.least(i, own).alias("low"), F.greatest(i, own).alias("high")))
    rows = groups.join(size, "group").withColumn("own", own).withColumn("pair", F.explode(pairs))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.xxhash64("group", "pair"))
    rows = rows.select("doc_id", "group", (F.col("own") != F.col("pair.low")).cast("int").alias("side"), task.alias("task"), F.col("id").alias("_id"), F.col("key").alias("_key"))
    rows = rows.join(sets, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))).select("doc_id", "group", "side", "task", "ngrams")

    def multiply(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["group", "doc_id"], kind="stable")
        ids, group, side, sets = (rows[c].to_numpy() for c in ("doc_id", "group", "side", "ngrams"))
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        out = []
        for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
            own = [np.asarray(s, np.int64) for s in sets[a:b]]
            out += [(ids[a + i], ids[a + j]) for i, j in link_rows(own, np.array([len(s) for s in own]), side[a:b], percent)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return rows.groupBy("task").applyInPandas(multiply, "a long, b long")


def find_components(docs: DataFrame, size: int, percent: int, broadcast_rows: int) -> DataFrame:
    """``doc_id, key, n`` of every row and the ``doc_id`` and ``key`` that come first in its component, as ``first``.

    Links join rows by numbers of their own, so texts that share an id stay apart.
    ``first`` is null for rows without n-grams; ids come before missing ones.
    """
    known = store(sampled_sets(docs, size, percent).withColumn("row", F.monotonically_increasing_id()))
    rows = store(candidate_rows(known.select(F.col("row").alias("doc_id"), "n", "signature", "sampled"), percent))

    entries = rows.select("doc_id", F.explode("rarest").alias("ngram"))
    hubs = entries.groupBy("ngram").agg(F.min("doc_id").alias("hub"), F.count("*").alias("rows")).filter("rows > 1")
    near = entries.join(hubs, "ngram").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(near).withColumnsRenamed({"node": "doc_id", "component": "group"})
    names = known.select(F.col("row").alias("doc_id"), F.col("doc_id").alias("id"), "key")
    groups = store(rows.select("doc_id", "n").join(groups, "doc_id").join(names, "doc_id"))

    # Other texts are left out before their n-grams are taken again.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_key().alias("key"), whole_text().alias("text"))
    if groups.count() <= broadcast_rows:
        wanted = F.broadcast(groups.select(F.col("id").alias("_id"), F.col("key").alias("_key")))
        texts = texts.join(wanted, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left_semi")
    else:
        texts = with_mark(texts, groups, {"id": "id", "key": "key"}, "wanted").filter("wanted")
    linked = connected_components(link_blocks(groups, text_sets(texts, size), percent))

    component = rows.select("signature", F.col("doc_id").alias("node")).join(linked, "node", "left").select("signature", F.coalesce("component", "node").alias("component"))
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "key")
    placed = store(known.select("signature", "doc_id", "key", "n", "row").join(component, "signature", "left").select("doc_id", "key", "n", F.coalesce("component", "row").alias("component")))
    firsts = placed.filter("n > 0").groupBy("component").agg(F.min(order).alias("first"), F.count("*").alias("rows"))
    # a row alone comes first itself, and only the others are looked up
    firsts = firsts.filter("rows > 1").drop("rows")
    return placed.join(firsts, "component", "left").select("doc_id", "key", "n", F.when(F.col("n") > 0, F.coalesce("first", order)).alias("first"))


def link_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """One row per document with the component of near copies it belongs to.

    ``docs`` needs ``doc_id`` and ``text``. Two documents link when their sets of
    ``size``-word n-grams have at least ``percent`` hundredths of their union in common.
    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id`` (the
    smallest id that links lead to, its own included). Texts without words, or null,
    have no n-grams and link with nothing. Rows that repeat an id each follow their own
    text; rows without an id get the component of their near copies, or null.
    """
    found = find_components(docs, size, percent, broadcast_rows)
    return found.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The documents with one text, that of the smallest ``doc_id``, for each component of near copies.

    Null and empty texts stay, as do repeats of a row that stays; different texts under one id are
    different documents. Rows without an id give way to those with one. Columns stay as they are.
    """
    found = find_components(docs, size, percent, broadcast_rows)
    dropped = found.filter(~F.struct("doc_id", "key").eqNullSafe(F.struct("first.doc_id", "first.key")) & F.col("first").isNotNull())
    key = free_name(docs, "key")
    return without(docs.withColumn(key, text_key()), dropped.select("doc_id", F.col("key").alias(key)), ["doc_id", key]).select(*docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near copies."""
    return link_near_copies(read(spark, folder, "documents"))
