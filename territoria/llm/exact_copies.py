"""Group documents with identical text through an extendible-hash index.

The index lives in the cluster's shared folder:

1. every task gathers its own copies first, so a text held by a third of all
   rows leaves each task as one entry, and writes the entries as index pages;
2. a directory over the leading bits of the text hash is doubled, splitting
   overfull buckets, until each bucket is small enough for one task;
3. owner tasks each take a range of hashes, chain entries whose hashes collide
   and compare their bytes.

Texts travel compressed. Entries with one hash are compared by their compressed
bytes first and unpacked only if those differ, so the comparison is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.common import free_name, map_texts, read, store, whole_text, without

FOUND = "text_sha256 string, keep_id long, keep_rows long, group_size long"
ENTRY = f"key long, {FOUND}, packed binary"
FOUND_TYPES = [("text_sha256", pa.string()), ("keep_id", pa.int64()), ("keep_rows", pa.int64()), ("group_size", pa.int64())]
CHUNK = 2000
TASK_BYTES = 64 << 20  # packed texts that a task holds before it passes them on


def table(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one Arrow batch."""
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def add_rows(entry: list, keep_id: int | None, keep_rows: int, rows: int) -> None:
    """Count further rows of an entry's text; the largest id stays, with the number of rows that have it."""
    _, old_id, old_rows, old_size = entry[:4]
    if keep_id == old_id:
        keep_rows += old_rows
    elif keep_id is None or (old_id is not None and old_id > keep_id):
        keep_id, keep_rows = old_id, old_rows
    entry[1:4] = keep_id, keep_rows, old_size + rows


def gather_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries of the texts of one task: one for each distinct text among those held at once."""
    import hashlib

    import zstandard

    schema = pa.schema([("key", pa.int64()), *FOUND_TYPES, ("packed", pa.binary())])
    packer = zstandard.ZstdCompressor(level=1)
    held: dict[bytes, list] = {}  # by digest: digest, id, its rows, all rows, packed text, hash
    size = 0

    def entries():
        rows = [[e[5], e[0].hex(), *e[1:5]] for e in held.values()]
        for i in range(0, len(rows), CHUNK):
            yield table(rows[i : i + CHUNK], schema)

    for batch in batches:
        for doc_id, key, text in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            raw = text.encode()
            sha = hashlib.sha256(raw).digest()
            if sha in held:
                add_rows(held[sha], doc_id, 1, 1)
            else:
                held[sha] = [sha, doc_id, 1, 1, packer.compress(raw), key]
                size += len(held[sha][4])
        if size > TASK_BYTES:
            yield from entries()
            held.clear()
            size = 0
    yield from entries()


def split_buckets(sizes: dict[int, int], depth: int, capacity: int) -> list[int]:
    """Directory of an extendible hash: the bucket of each prefix of ``depth`` bits.

    ``sizes`` holds the bytes below each prefix. Buckets over ``capacity`` are
    split on their next bit, doubling the directory when it has too few bits, to
    at most ``depth`` bits.
    """
    below = [sizes.get(p, 0) for p in range(1 << depth)]
    directory, bits = [0], 0
    buckets = {0: (0, 0, 1 << depth)}  # number -> own depth, first prefix, end
    queue = [0]
    while queue:
        number = queue.pop()
        own, start, end = buckets[number]
        if own == depth or sum(below[start:end]) <= capacity:
            continue
        if own == bits:
            directory, bits = [b for b in directory for _ in (0, 1)], bits + 1
        middle, new = (start + end) // 2, len(buckets)
        buckets[number], buckets[new] = (own + 1, start, middle), (own + 1, middle, end)
        for slot in range(middle >> (depth - bits), end >> (depth - bits)):
            directory[slot] = new
        queue += [number, new]
    return [b for b in directory for _ in range(1 << (depth - bits))]


def compare_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the entries of equal texts; entries arrive ordered by hash."""
    import zstandard

    schema = pa.schema(FOUND_TYPES)
    unpack = zstandard.ZstdDecompressor().decompress
    last, chain, done = None, [], []
    for batch in batches:
        for key, sha, keep_id, keep_rows, rows, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != last:
                done += [e[:4] for e in chain]
                last, chain = key, []
            for entry in chain:
                if entry[4] == packed or unpack(entry[4]) == unpack(packed):
                    add_rows(entry, keep_id, keep_rows, rows)
                    break
            else:
                chain.append([sha, keep_id, keep_rows, rows, packed])
        if len(done) >= CHUNK:
            yield table(done, schema)
            done = []
    yield table(done + [e[:4] for e in chain], schema)


def text_index(docs: DataFrame, bucket_bytes: int = 16 << 20) -> DataFrame:
    """One row per distinct text: ``text_sha256``, ``keep_id`` (its largest id), ``keep_rows`` (rows with that id), ``group_size``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(whole_text()), whole_text())
    pages = store(map_texts(texts, gather_copies, ENTRY))
    total = pages.agg(F.sum(F.length("packed"))).first()[0] or 0
    depth = max(3, math.ceil(math.log2(total / bucket_bytes + 1)) + 3)
    # leading bits of the hash, read as an unsigned number
    pages = pages.withColumn("prefix", F.shiftrightunsigned("key", 64 - depth).cast("int"))
    sizes = {r[0]: r[1] for r in pages.groupBy("prefix").agg(F.sum(F.length("packed"))).collect()}
    directory = split_buckets(sizes, depth, bucket_bytes)
    spark = docs.sparkSession
    # 2 ** depth entries: at most 16 for each ``bucket_bytes`` of packed text
    slots = spark.createDataFrame(list(enumerate(directory)), "prefix int, bucket int")
    owned = pages.join(F.broadcast(slots), "prefix").select("bucket", "key", "text_sha256", "keep_id", "keep_rows", "group_size", "packed")
    owned = owned.repartition(len(set(directory)), "bucket").sortWithinPartitions("bucket", "key").drop("bucket")
    return store(map_texts(owned, compare_chains, FOUND))


def exact_groups(docs: DataFrame) -> DataFrame:
    """One row per document with its group of identical texts.

    ``docs`` needs ``doc_id`` and ``text``; texts are equal when every character
    is, and null counts as empty. Returns ``doc_id``, ``keep_id`` (the largest
    id of the group), ``group_size``, ``kept``, ``text_sha256`` and ``keep_rows``. Rows
    that repeat the id that stays are all marked kept, and ``keep_rows`` counts them; a
    row without an id is kept only where no row of its group has one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(whole_text(), 256).alias("text_sha256"))
    return rows.join(text_index(docs), "text_sha256", "left").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "keep_rows"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row for each distinct text, all columns kept.

    Of equal texts the row with the largest ``doc_id`` stays; of rows repeating
    both text and id, any one.
    """
    short = lambda sha: F.conv(F.substring(sha, 1, 15), 16, 10).cast("long")
    key = free_name(docs, "_text")
    groups = store(exact_groups(docs).select("doc_id", short("text_sha256").alias(key), "kept", "keep_rows"))
    rows = without(docs.withColumn(key, short(F.sha2(whole_text(), 256))), groups.filter("not kept"), ["doc_id", key])
    if not groups.filter("kept and keep_rows > 1").isEmpty():
        rows = rows.dropDuplicates(["doc_id", key])
    return rows.select(*docs.columns)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of identical texts."""
    return exact_groups(read(spark, folder, "documents")).drop("keep_rows")
