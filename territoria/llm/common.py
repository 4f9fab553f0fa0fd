"""Steps shared by the corpus operators: tables, folds, samples and stored results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from territoria.session import shared_dir

BATCH_BYTES = 4 << 20
BATCH_ROWS = 1000
BROADCAST_ROWS = 50_000  # most keys that are sent whole to every executor
MARKS = 1 << 25  # bits that tell which keys may be among more than that


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words_between(text: Column, separators: str) -> Column:
    """The words of a text, cut at every match of ``separators``.

    Cutting reads a text once. Extracting all matches would copy the whole text for
    each of them, so its cost would grow with the square of the length.
    """
    return F.array_remove(F.split(text, separators), "")


def count_matches(text: Column, pattern: str) -> Column:
    """Number of matches of a pattern that never matches nothing; reads the text once."""
    return F.size(F.split(text, pattern, -1)) - 1


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, behind as many underscores as it takes to differ from the columns of ``docs``."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def fold(key: str, folds: int) -> Column:
    """Fold of a row, from 0 to ``folds - 1``: CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    What follows starts from the stored rows, so a lost executor costs only the
    tasks it ran and nothing before them is computed twice.
    """
    path = shared_dir(df.sparkSession, "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(rows: DataFrame, run: Callable[[Iterator], Iterator], schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow`` with batches of a few megabytes, however long the texts are.

    Spark cuts batches by number of rows unless told a size, and ten thousand long
    texts at once would not fit beside an executor's heap. The setting stays for the
    session, since Spark reads it when the rows are computed.
    """
    conf = rows.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))

    def run_and_release(batches: Iterator) -> Iterator:
        yield from run(batches)
        # the worker lives on for other tasks, and would keep what this one needed
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run_and_release, schema)


def sample_per_class(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each class (all of them where a class has fewer).

    Rows are chosen by a hash of their key, so the same rows come back on every
    run. Rows with a null label or key are left out.
    """
    rows = rows.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(size / n)).otherwise(share)
    return rows.filter(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share * (1 << 30))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, size: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``size`` documents of each class.

    ``learn`` says, from ``doc_id``, which rows may be learnt from. The chosen
    ids number about ``size`` for each class whatever the input, so they are
    broadcast and the texts stay where they are. An id with several labels
    counts once, with the greatest.
    """
    known = labels.filter(learn).groupBy("doc_id").agg(F.max(label).alias(label))
    chosen = sample_per_class(known, label, "doc_id", size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def with_mark(docs: DataFrame, members: DataFrame, on: dict[str, str], name: str) -> DataFrame:
    """``docs`` with a boolean column ``name``: false only where no row of ``members`` has the same keys.

    ``on`` maps key columns of ``docs`` to those of ``members``. Hashes of the members' keys set
    bits in a bitmap of 4 MB, which is broadcast however many members there are. A
    few other rows share their bits, so an exact join must follow; it moves only marked rows.
    """
    place = lambda keys: F.pmod(F.xxhash64(*keys), F.lit(MARKS)) + 1
    member = place([F.col(c) for c in on.values()])
    bits = members.groupBy(F.bitmap_bucket_number(member).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(member)).alias("_bits"))
    own = place([docs[c].cast(members.schema[m].dataType) for c, m in on.items()])
    at = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    marked = docs.join(F.broadcast(bits), F.bitmap_bucket_number(own) == F.col("_bucket"), "left")
    return marked.select(*[docs[c] for c in docs.columns], F.coalesce(is_set, F.lit(False)).alias(name))


def without(docs: DataFrame, dropped: DataFrame, on: list[str], broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The rows of ``docs`` whose ``on`` columns (nulls are equal) are not in ``dropped``.

    ``dropped`` is stored and counted first. Up to ``broadcast_rows`` of its rows are
    broadcast, so the documents stay where they are. If there are more, only documents
    that may be among them are shuffled.
    """
    dropped = store(dropped.select(*[F.col(c).alias(f"_drop_{c}") for c in on]))

    def unlike(rows: DataFrame, dropped: DataFrame) -> DataFrame:
        same = F.lit(True)
        for c in on:
            same = same & rows[c].eqNullSafe(dropped[f"_drop_{c}"])
        return rows.join(dropped, same, "left_anti")

    if dropped.count() <= broadcast_rows:
        return unlike(docs, F.broadcast(dropped))
    mark = free_name(docs, "_mark")
    marked = with_mark(docs, dropped, {c: f"_drop_{c}" for c in on}, mark)
    return marked.filter(~F.col(mark)).union(unlike(marked.filter(mark), dropped)).drop(mark)
