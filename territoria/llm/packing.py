"""Pack documents into token sequences with a sum-of-squares rule.

Documents become token ids, each followed by a separator. A document's full
windows are sequences of their own; what is left of it goes into the window, among
those partly filled, that keeps the fill levels even: the one that makes the sum
of the squared numbers of windows at each level smallest. Only an array of these
numbers is searched, so a placement costs the same however many windows are open.

Each task packs its own rows, so nothing is shuffled. At its end the windows
still open are refilled by cutting their pieces, and the last one is cut at
powers of two, lengths that need no padding.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.common import map_texts, read, whole_text

# Where a byte-level vocabulary of this kind cuts texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"  # one token wherever it stands; its id follows the vocabulary's
SEPARATOR = 0
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
CACHED_WORDS = 250_000
ROWS_OUT = 5000


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers, with a cache of words.

    ``ranks_file`` lists a byte-level BPE vocabulary, one base64 token and its id
    per line. A single space between two other characters always starts a token,
    so the words between such spaces are encoded on their own, once. Texts with
    other runs of white space are encoded whole.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.coder = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.words: dict[str, bytes | None] = {}

    def ids(self, text: str) -> bytes:
        ids = self.coder.encode(text, allowed_special="all") if SPECIAL in text else self.coder.encode_ordinary(text)
        return array("I", ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        for word in set().union(*(words[1:] for words in split)).difference(self.words):
            # None: a word that has to be encoded with its surroundings
            self.words[word] = None if not word or word[0].isspace() or word[-1].isspace() else self.ids(" " + word)
        out = []
        for text, (first, *words) in zip(texts, split, strict=True):
            found = [self.words[w] for w in words]
            apart = not words or (first and not first[-1].isspace() and None not in found)
            out.append(self.ids(first) + b"".join(found) if apart else self.ids(text))
        return out


class Windows:
    """Windows of ``size`` tokens that are being filled, by fill level."""

    def __init__(self, size: int):
        self.size = size
        self.count = np.zeros(size + 1, np.int64)  # open windows at each level
        self.open: dict[int, list[list]] = defaultdict(list)

    def place(self, piece: tuple) -> list | None:
        """Add a piece of under ``size`` tokens; returns its window if that is full now."""
        length = piece[2]
        # Growth of the sum of squares if the window comes from each level; level 0 is a new window.
        after = self.count[length:]
        growth = 2 * (after - self.count[: len(after)]) + 2
        growth[0] = 2 * after[0] + 1
        growth[-1] = 1 - 2 * self.count[self.size - length]  # a full window leaves the array
        growth[1:][self.count[1 : len(after)] == 0] = np.iinfo(np.int64).max
        level = int(growth.argmin())
        window = self.open[level].pop() if level else []
        self.count[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.count[level + length] += 1
        return None

    def rest(self) -> Iterator[list]:
        """Refill the open windows from the emptiest, cutting pieces; the last is cut at powers of two."""
        windows = [w for level in sorted(self.open, reverse=True) for w in self.open[level]]
        pieces = [p for w in windows for p in w]
        left = sum(p[2] for p in pieces)
        window, room = [], 0
        for doc, start, length, ids, total in pieces:
            while length:
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    left -= room
                take = min(room, length)
                window.append((doc, start, take, ids[: 4 * take], total))
                start, length, ids, room = start + take, length - take, ids[4 * take :], room - take
                if not room:
                    yield window
                    window = []


def pack_documents(docs: DataFrame, ranks_file: str, size: int = 1024) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``ranks_file`` (see :class:`WordEncoder`)
    must be readable by every task. Returns one row per piece: ``doc_id``, ``start`` (its document's
    tokens before it), ``length``, ``ids`` (its token ids as little-endian unsigned
    32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads them), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Every sequence holds ``size`` tokens or a power of
    two. A null or empty text gives the separator alone; repeated rows are packed
    each on their own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, windows, rows = None, Windows(size), []
        sequence = TaskContext.get().partitionId() << 36
        names = [c.split()[0] for c in PIECES.split(", ")]
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]

        def emit(window: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, length, ids, total in window:
                rows.append((doc, start, length, ids, total, sequence, offset))
                offset += length
            sequence += 1

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)

        for incoming in batches:
            encoder = encoder or WordEncoder(ranks_file)
            for at in range(0, incoming.num_rows, 256):
                part = incoming.slice(at, 256)
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    ids += SEPARATOR.to_bytes(4, "little")
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        piece = (doc, start, min(size, total - start), ids[4 * start : 4 * (start + size)], total)
                        full = [piece] if piece[2] == size else windows.place(piece)
                        if full:
                            emit(full)
                if len(rows) > ROWS_OUT:
                    yield batch()
        for window in windows.rest():
            emit(window)
            if len(rows) > ROWS_OUT:
                yield batch()
        yield batch()

    return map_texts(docs.select(F.col("doc_id").cast("long"), whole_text()), pack, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens; CRC-32 stands for the ids of each piece."""
    pieces = pack_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
