"""Mixing sources to target weights.

Each source is one long stream of words, its documents in a pseudorandom order, cut into
blocks of a fixed number of words. Every output shard draws how many blocks it takes from
each source; a pseudorandom permutation of the source's block numbers says which. The mix
is a table of spans: which words of which document stand where.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from territoria.llm.common import read, store, whole_text, words_between
from territoria.scratch import scratch_tables

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # size of the mix, as a multiple of all sources
MOST_REPEATS = 2
BLOCK_WORDS = 32
SHARDS = 256
SPACES = r"[\x20\x09-\x0D]+"
# Parts that a source's documents are dealt to, so that no task adds up a whole source.
PARTS = 4096
SLOTS_AT_ONCE = 100_000
SLOTS_PER_TASK = 1_000_000


def target_sizes(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MOST_REPEATS) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most`` times its source's size; what such
    sources cannot take is shared again among the others by weight."""
    caps, weights = most * np.asarray(sizes, float), np.asarray(weights, float)
    targets, free = np.zeros(len(caps)), caps > 0
    while free.any():
        share = (total - targets[~free].sum()) / weights[free].sum()
        above = free & (weights * share > caps)
        if not above.any():
            targets[free] = weights[free] * share
            break
        targets[above] = caps[above]
        free &= ~above
    return targets


def draw_counts(slots: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard (row) takes from each source (column), drawn from a multinomial
    distribution over what the earlier shards left. The last takes the rest, so columns sum to ``slots``."""
    rng, left, counts = np.random.default_rng(seed), np.array(slots, np.int64), []
    for shard in range(shards - 1):
        if left.any():
            drawn = np.minimum(rng.multinomial(left.sum() // (shards - shard), left / left.sum()), left)
        else:
            drawn = np.zeros_like(left)
        counts.append(drawn)
        left = left - drawn
    return np.array([*counts, left])


def permuted(place: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size - 1`` sends each place.

    A Feistel network permutes the numbers of an even number of bits; numbers that land
    beyond ``size`` are sent on until they land within. Every row has its own size and seed.
    """
    x, size, seed = (np.asarray(v).astype(np.uint64) for v in (place, size, seed))
    half = np.maximum(1, np.ceil(np.log2(size.astype(float) + 1) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.ones(len(x), bool)
    while todo.any():
        left, right, h, m, s = x[todo] >> half[todo], x[todo] & mask[todo], half[todo], mask[todo], seed[todo]
        for step in range(4):
            mixed = (right + s * np.uint64(4) + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(31)) & m)
        x[todo] = (left << h) | right
        todo = x >= size
    return x.astype(np.int64)


@F.pandas_udf(LongType())
def _permuted(place: pd.Series, size: pd.Series, seed: pd.Series) -> pd.Series:
    return pd.Series(permuted(place.to_numpy(), size.to_numpy(), seed.to_numpy()))


def source_streams(docs: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id, source, size`` in words, and ``first``: the document's first word in its source's stream."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    sizes = keep(docs.select("doc_id", "source", F.size(words_between(whole_text(), SPACES)).cast("long").alias("size"), part.alias("part")))
    totals = sizes.groupBy("source", "part").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.partitionBy("source").orderBy("part")) - F.col("total")
    totals = totals.select(F.col("source").alias("_source"), F.col("part").alias("_part"), before.alias("before"))
    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1))
    placed = sizes.withColumn("within", F.coalesce(within, F.lit(0)))
    same = placed["source"].eqNullSafe(totals["_source"]) & (placed["part"] == totals["_part"])
    return placed.join(totals, same).select("doc_id", "source", "size", (F.col("before") + F.col("within")).alias("first"))


def mix_sources(
    docs: DataFrame, keep: Callable[[DataFrame], DataFrame], weights: Sequence[float] = WEIGHTS, share: float = SHARE, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """A mix of the documents' words in which each source has its weight.

    Sources in code point order, null last, take the ``weights`` in turn. The mix has
    ``share`` times as many words as all documents; no source gives more than twice its
    size (see :func:`target_sizes`), and no word stands in it more than twice. Returns:

    - the documents: ``doc_id, source, size, first, source_size, target``;
    - the spans of the mix: ``shard, slot, source, first, start, length``. A shard's blocks stand
      in order of ``slot``; each has ``length`` words, from word ``start`` on, of the
      document whose words begin at ``first`` in its source.

    Null texts and texts without words take no part but keep their row; repeated rows are
    documents of their own. The driver holds one row for each source. ``keep`` stores a
    DataFrame and reads it back.
    """
    spark = docs.sparkSession
    streams = keep(source_streams(docs, keep))
    found = streams.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sources = sorted(found, key=lambda r: (r.source is None, r.source or ""))
    sizes = np.array([r["size"] for r in sources], np.int64)
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sizes.sum())
    blocks = -(-sizes // BLOCK_WORDS)
    slots = np.minimum(MOST_REPEATS * blocks, np.rint(targets * blocks / np.maximum(sizes, 1))).astype(np.int64)
    numbered = [(r.source, i, int(sizes[i]), float(targets[i]), int(blocks[i])) for i, r in enumerate(sources)]
    numbered = spark.createDataFrame(numbered, "source string, number int, source_size long, target double, blocks long")
    streams = streams.join(numbered.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # the slots of each shard and source, numbered on from shard to shard
    counts = draw_counts(slots, SHARDS, seed)
    starts = np.cumsum(counts, axis=0) - counts
    drawn = [(shard, i, int(starts[shard, i]), int(counts[shard, i])) for shard, i in zip(*np.nonzero(counts))]
    drawn = spark.createDataFrame([tuple(map(int, row)) for row in drawn], "shard int, number int, begin long, n long")
    drawn = drawn.join(numbered.select("number", "blocks"), "number").repartition(int(8 + slots.sum() // SLOTS_PER_TASK), "shard", "number")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(SLOTS_AT_ONCE).cast("long")))
    taken = drawn.withColumn("part", parts).select(
        "shard", "number", "blocks", F.explode(F.sequence(F.col("begin") + F.col("part"), F.col("begin") + F.least("n", F.col("part") + SLOTS_AT_ONCE) - 1)).alias("slot")
    )
    turn = F.floor(F.col("slot") / F.col("blocks"))
    block = _permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("number") * MOST_REPEATS + turn + seed)
    taken = taken.select("shard", "slot", "number", block.alias("block"))

    last = F.floor((F.col("first") + F.col("size") - 1) / BLOCK_WORDS)
    cut = streams.filter("size > 0").select("number", "source", "first", "size", F.explode(F.sequence(F.floor(F.col("first") / BLOCK_WORDS), last)).alias("block"))
    start = F.greatest(F.col("block") * BLOCK_WORDS - F.col("first"), F.lit(0))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("first"), F.col("size"))
    cut = cut.select("number", "source", "first", "block", start.alias("start"), (end - start).alias("length"))
    # Spark sees the few rows that the slots are made from, and would broadcast them all
    spans = taken.join(cut.hint("merge"), ["number", "block"]).select("shard", "slot", "source", "first", "start", "length")
    return streams.drop("number", "blocks"), spans


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    with scratch_tables(spark) as keep:
        docs, spans = mix_sources(read(spark, folder, "documents"), keep)
        taken = spans.groupBy(F.col("source").alias("_source"), F.col("first").alias("_first")).agg(F.sum("length").alias("taken"))
        same = docs["source"].eqNullSafe(taken["_source"]) & (docs["first"] == taken["_first"]) & (docs["size"] > 0)
        result = docs.join(taken, same, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
        return store(result)
