"""SimHash fingerprints of documents, and a search for similar ones.

Every distinct word of a text votes on each of 64 bits with the bits of its hash;
longer words, which say more about a text, have more votes. A bit is set when most
votes are for it, so texts that share most words differ in few bits.

The search cuts fingerprints into blocks. If two differ in at most ``radius`` bits,
they differ in at most ``radius // blocks`` bits of some block. The search asks for
every such variant of each block, so equality joins find every pair within the radius.

Everything runs as Spark column expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from territoria.llm.common import read, store, whole_text, words_between

LANES = 32  # each counter holds the votes for two bits, 32 apart
PAIR = (1 << 32) + 1
MOST_VOTES = 12
# Of 303 pairs of different texts that shared 80 % of their runs of five words, 302 differed in at most 8 bits, 151 in at most 3.
NEAR_COPY_BITS = 8


def simhash(text: Column) -> Column:
    """Fingerprint of a text as a long; 0 for an empty one. A text without words votes as a whole."""
    words = F.array_distinct(words_between(F.lower(text), r"[^\p{L}\p{N}]+"))
    words = F.when(F.size(words) > 0, words).when(F.length(text) > 0, F.array(text)).otherwise(F.array().cast("array<string>"))
    terms = F.transform(words, lambda w: F.struct(F.xxhash64(w).alias("h"), F.least(F.length(w), F.lit(MOST_VOTES)).cast("long").alias("v")))
    zero = F.struct(*[F.lit(0).cast("long").alias(f"c{i}") for i in range(LANES)], F.lit(0).cast("long").alias("all"))

    def vote(votes: Column, term: Column) -> Column:
        counts = [(votes[f"c{i}"] + F.shiftrightunsigned(term["h"], i).bitwiseAND(F.lit(PAIR)) * term["v"]).alias(f"c{i}") for i in range(LANES)]
        return F.struct(*counts, (votes["all"] + term["v"]).alias("all"))

    def bits(votes: Column) -> Column:
        out = F.lit(0).cast("long")
        for i in range(LANES):
            low, high = votes[f"c{i}"].bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(votes[f"c{i}"], 32)
            for count, bit in ((low, i), (high, i + 32)):
                value = (1 << bit) - (1 << 64 if bit == 63 else 0)
                out = out.bitwiseOR(F.when(count * 2 > votes["all"], F.lit(value)).otherwise(F.lit(0)).cast("long"))
        return out

    return F.aggregate(terms, zero, vote, bits)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def with_next(rows: DataFrame, columns: list[str], added: dict[str, Column], bucket_rows: int = 1024) -> DataFrame:
    """Add ``next_*`` columns from the row that follows by ``doc_id``; the first follows the last.

    ``added`` columns are computed only once for a row, after the few copies are chosen.

    Ids are cut into ranges of about ``bucket_rows`` rows, at most a million of them. The
    first row of each range is also sent to the range before it, so every range
    finds its followers alone. Rows without an id come first; rows that repeat
    one follow each other in the order of ``columns``.
    """
    low, high, n = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = (0, 0) if low is None else (low, high)
    width = max(1, -(-(high - low + 2) // max(1, n // max(bucket_rows, n // 1_000_000))))
    place = F.coalesce(F.col("doc_id"), F.lit(low - 1))
    rows = rows.withColumn("_at", place).withColumn("_range", F.floor((place - (low - 1)) / width))
    # One row per range: small enough for one task to order and for all to hold.
    firsts = rows.groupBy("_range").agg(F.min("_at").alias("_first"))
    before = F.lag("_range").over(Window.orderBy("_range"))
    last = F.max("_range").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("_first", F.coalesce(before, last).alias("_to"))
    copies = rows.join(F.broadcast(firsts), F.col("_at") == F.col("_first")).withColumn("_range", F.col("_to")).drop("_first", "_to")
    both = rows.withColumn("_copy", F.lit(False)).unionByName(copies.withColumn("_copy", F.lit(True))).withColumns(added)
    order = Window.partitionBy("_range").orderBy("_copy", "_at", *columns)
    return both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).filter(~F.col("_copy")).drop("_copy", "_at", "_range")


def find_similar(fingerprints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 3) -> DataFrame:
    """Pairs of distinct fingerprints, one of ``queries`` and one of ``fingerprints``, within ``radius`` bits.

    Both need a long ``fingerprint``. Returns ``fingerprint`` (the one asked for),
    ``found``, ``bits`` (in which they differ) and ``rows`` (how many rows of
    ``fingerprints`` have the one found; :func:`similar_members` names them).
    """
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    long = lambda v: F.lit(signed(v)).cast("long")
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    flips = [[signed(sum(1 << i for i in bits)) for n in range(radius // blocks + 1) for bits in combinations(range(a, b), n)] for a, b in zip(cuts, cuts[1:], strict=False)]

    def variants(table: int) -> Column:
        key = F.col("asked").bitwiseAND(long(masks[table]))
        return F.transform(F.array(*map(F.lit, flips[table])).cast("array<long>"), lambda flip: F.struct(F.lit(table).alias("table"), key.bitwiseXOR(flip).alias("key")))

    own = F.array(*[F.struct(F.lit(t).alias("table"), F.col("found").bitwiseAND(long(m)).alias("key")) for t, m in enumerate(masks)])
    index = fingerprints.groupBy(F.col("fingerprint").alias("found")).agg(F.count("*").alias("rows")).select("found", "rows", F.explode(own).alias("slot"))
    asked = queries.select(F.col("fingerprint").alias("asked")).distinct().select("asked", F.explode(F.concat(*map(variants, range(blocks)))).alias("slot"))
    differ = F.col("found").bitwiseXOR(F.col("asked"))
    first = F.lit(blocks)
    for t, m in reversed(list(enumerate(masks))):
        first = F.when(F.bit_count(differ.bitwiseAND(long(m))) <= radius // blocks, F.lit(t)).otherwise(first)
    # A pair that meets in several tables counts in the first of them.
    near = (F.bit_count(differ) <= radius) & (first == index["slot.table"])
    # Each query is asked for in hundreds of variants, far more than Spark expects when it plans a broadcast.
    pairs = index.join(asked.hint("merge"), (index["slot.table"] == asked["slot.table"]) & (index["slot.key"] == asked["slot.key"]) & near)
    return pairs.select(F.col("asked").alias("fingerprint"), "found", F.bit_count(differ).alias("bits"), "rows")


def similar_members(matches: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """``found`` and ``doc_id`` of every document behind the fingerprints that :func:`find_similar` found."""
    return fingerprints.select(F.col("fingerprint").alias("found"), "doc_id").join(matches.select("found").distinct(), "found", "left_semi")


def count_similar(fingerprints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """For each distinct fingerprint of ``queries``, the rows of ``fingerprints`` within ``radius`` bits, as ``similar``."""
    return find_similar(fingerprints, queries, radius).groupBy("fingerprint").agg(F.sum("rows").alias("similar"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of the document with its last quarter replaced.

    ``docs`` needs ``doc_id`` and ``text``. The last quarter of the characters
    gives way to as many from the start of the next document (all of it, if it is
    shorter). Returns ``doc_id``, ``n_chars``, ``edited_sha256`` and the longs
    ``fingerprint``, ``edited`` and ``next``. Null counts as an empty text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    rows = with_next(rows, ["text", "fingerprint"], {"fingerprint": simhash(F.col("text"))})
    n = F.length("text")
    taken = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - taken), F.substring("next_text", F.lit(1), taken))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("text"), "fingerprint", F.col("next_fingerprint").alias("next"))
    return rows.select("doc_id", "n_chars", F.sha2("text", 256).alias("edited_sha256"), "fingerprint", simhash(F.col("text")).alias("edited"), "next")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, how it holds under an edit, and similar documents.

    ``similar`` counts the documents (itself included) within 8 bits of each
    document whose id is divisible by 50; it is null for the others.
    """
    found = store(edited_fingerprints(read(spark, folder, "documents")))
    asks = F.col("doc_id") % 50 == 0
    similar = count_similar(found, found.filter(asks), NEAR_COPY_BITS)
    # only the rows that ask are joined
    others = found.filter(~F.coalesce(asks, F.lit(False))).withColumn("similar", F.lit(None).cast("long"))
    found = found.filter(asks).join(similar, "fingerprint", "left").unionByName(others)
    text = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("fingerprint").alias("fingerprint"),
        text("edited").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
        "similar",
    )
