"""Encode and decode text with a BPE vocabulary by speculating and verifying.

A BPE encoder merges the characters of a word pair by pair in the order of the
vocabulary's merges. Here most words skip that:

1. *speculate*: cut the word greedily into the longest tokens of the vocabulary;
2. *verify*: for every two neighbouring tokens, check that merging would never
   have joined symbols across their border. All pairs of a batch of words are
   checked at once in numpy. If every border of a word holds, merging would have
   given exactly the proposed tokens;
3. only words with a border that fails are merged step by step.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.common import map_texts, read, whole_text

ENCODED = "doc_id long, n_tokens long, ids string, decoded string"
CACHED_WORDS = 250_000
END = "\0"  # stands for a word's end in tokens; byte-level symbols never use it
CHARS = 512  # byte-level symbols have smaller codes
NEVER = np.iinfo(np.int64).max
# The word rules for text that is ASCII and lower case.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


def after(flags: np.ndarray) -> np.ndarray:
    """Whether the place before each is set."""
    out = np.zeros_like(flags)
    out[1:] = flags[:-1]
    return out


class PairMerges:
    """Merges of a vocabulary as arrays, for checking token borders in bulk."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocab.values()) + 1
        ids = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        self.size, self.result = size, ids[:, 2]
        # the merge that makes a token: its two halves and its place in the order (-1: a single symbol)
        self.left, self.right, self.made = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        order = np.arange(len(ids))[::-1]  # of merges that make one token, the first counts
        self.left[ids[order, 2]], self.right[ids[order, 2]], self.made[ids[order, 2]] = ids[order, 0], ids[order, 1], order
        keys = ids[:, 0] * size + ids[:, 1]
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def joined_at(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place in the order of the merge of each pair, NEVER where there is none."""
        if not len(self.keys):
            return np.full(len(a), NEVER)
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NEVER)

    def borders_hold(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the symbols of tokens ``a`` and ``b`` side by side gives back the two.

        Runs time backwards: at the end the two tokens stand at the border; each
        step takes apart the one merged later, which shows the symbols that stood
        there before. A merge across the border would have happened if it comes
        earlier in the order than the merge that then took one of the two away.
        """
        a, b = a.copy(), b.copy()
        until = np.full(len(a), NEVER)
        holds = np.ones(len(a), bool)
        todo = np.arange(len(a))
        while len(todo):
            x, y = a[todo], b[todo]
            holds[todo] &= ~(self.joined_at(x, y) < until[todo])
            made_x, made_y = self.made[x], self.made[y]
            todo_next = holds[todo] & (np.maximum(made_x, made_y) >= 0)
            undo_x = made_x > made_y
            # One merge is applied from left to right: before its place in ``b``, after its place in ``a``.
            a[todo] = np.where(undo_x, self.right[x], x)
            b[todo] = np.where(undo_x, y, self.left[y])
            until[todo] = np.where(undo_x, made_x, made_y + 1)
            todo = todo[todo_next]
        return holds


    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of the symbols of many words at once; returns tokens and their words."""
        done = []
        while len(symbols):
            joined = np.append(self.joined_at(symbols[:-1], symbols[1:]), NEVER)
            joined[:-1][owner[:-1] != owner[1:]] = NEVER
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(joined, first), np.diff(np.append(first, len(owner))))
            ended = best == NEVER
            done.append((symbols[ended], owner[ended]))
            symbols, owner, joined, best = (x[~ended] for x in (symbols, owner, joined, best))
            hit, at = joined == best, np.arange(len(symbols))
            # A run of equal symbols pairs up from its left end.
            run = np.maximum.accumulate(np.where(hit & ~after(hit), at, 0))
            hit &= (at - run) % 2 == 0
            symbols = np.where(hit, self.result[np.where(hit, joined, 0)], symbols)
            stays = ~after(hit)
            symbols, owner = symbols[stays], owner[stays]
        tokens, words = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, owner)
        order = np.argsort(words, kind="stable")
        return tokens[order], words[order]


class LongestTokens:
    """Greedy longest-match tokens of many words at once, by a tree of the vocabulary's characters."""

    def __init__(self, vocab: dict[str, int]):
        steps: dict[int, int] = {}
        token = [-1]
        for text, number in vocab.items():
            node = 0
            for c in text:
                node = steps.setdefault(node * CHARS + ord(c), len(token))
                if node == len(token):
                    token.append(-1)
            token[node] = number
        self.token = np.array(token)
        self.keys = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[k] for k in self.keys.tolist()], np.int64)

    def cut(self, codes: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and their words; ``codes`` are all words' characters, each word ending in END."""
        codes = np.append(codes, 1)
        at, node, word = start.copy(), np.zeros(len(start), np.int64), np.arange(len(start))
        best, after = np.full(len(start), -1), start.copy()
        found = []
        while len(word):
            keys = node * CHARS + codes[at]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            goes = self.keys[place] == keys
            node = np.where(goes, self.next[place], 0)
            # A token may not stop just before END: no token stands for END alone.
            whole = goes & (self.token[node] >= 0) & ((codes[at] == 0) | (codes[at + 1] != 0))
            best, after = np.where(whole, self.token[node], best), np.where(whole, at + 1, after)
            stop = ~goes | (codes[at] == 0)
            at = np.where(stop, after, at + 1)
            found.append((best[stop], word[stop]))
            more = ~stop | (codes[at - 1] != 0) & (best >= 0)
            node, best = np.where(stop, 0, node), np.where(stop, -1, best)
            at, node, word, best, after = (x[more] for x in (at, node, word, best, after))
        tokens, words = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (word, word)
        order = np.argsort(words, kind="stable")
        return tokens[order], words[order]


class BpeCodec:
    """Encoder and decoder of a tokenizer file with a BPE model whose words end in a suffix."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        # Only the file's own text clean-up and word rules are taken from here; tokens are made below.
        rules = Tokenizer.from_file(tokenizer_file)
        self.clean = rules.normalizer.normalize_str
        self.cut = rules.pre_tokenizer.pre_tokenize_str
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        mark = lambda t: t[: -len(suffix)] + END if t.endswith(suffix) and len(t) > len(suffix) else t
        vocab = {mark(t): i for t, i in model["vocab"].items()}
        self.merges = PairMerges(vocab, [(mark(a), mark(b)) for a, b in model["merges"]])
        self.longest = LongestTokens(vocab)
        self.single, self.final = np.zeros(CHARS, np.int64), np.zeros(CHARS, np.int64)
        for token, number in vocab.items():
            if len(token) == 1:
                self.single[ord(token)] = number
            elif len(token) == 2 and token[1] == END:
                self.final[ord(token[0])] = number
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        text = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        self.text = [text.get(i, "") for i in range(max(text) + 1)]
        self.number = [str(i) for i in range(len(self.text))]
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, tuple[str, str, int]] = {}

    def tokens(self, words: list[str]) -> list[list[int]]:
        """Token ids of byte-level words."""
        if not words:
            return []
        codes = np.frombuffer((END.join(words) + END).encode("utf-16-le"), "<u2").astype(np.int64)
        ends = np.flatnonzero(codes == 0)
        starts = np.append(0, ends[:-1] + 1)
        found, owner = self.longest.cut(codes, starts)
        border = np.flatnonzero(owner[:-1] == owner[1:])
        pairs, back = np.unique(found[border] * self.merges.size + found[border + 1], return_inverse=True)
        holds = self.merges.borders_hold(pairs // self.merges.size, pairs % self.merges.size)[back]
        failed = np.zeros(len(words), bool)
        failed[owner[border[~holds]]] = failed[owner[found < 0]] = True
        # Exact merging starts from single symbols; a word's last one carries its end.
        symbols = self.single[codes]
        symbols[ends - 1] = self.final[codes[ends - 1]]
        place = np.repeat(np.arange(len(words)), ends - starts + 1)
        again = failed[place] & (codes != 0)
        merged, merged_owner = self.merges.merge(symbols[again], place[again])
        found, owner = np.append(found[~failed[owner]], merged), np.append(owner[~failed[owner]], merged_owner)
        order = np.argsort(owner, kind="stable")
        flat, cuts = found[order].tolist(), np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        return [flat[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def cut_words(self, text: str) -> list[str]:
        """Byte-level words of a text without white space and special tokens."""
        if text.isascii() and text.isprintable():
            text = text.lower()
            return [text] if text.isalpha() else ASCII_WORD.findall(text)
        return [w for w, _ in self.cut(self.clean(text))]

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces of text without white space and keep their ids and tokens as text."""
        parts: list[list] = []
        words: dict[str, int] = {}
        for piece in pieces:
            parts.append(own := [])
            for part in self.specials.split(piece) if self.specials and "<|" in piece else [piece]:
                if part in self.special:
                    own.append([self.special[part]])
                elif part:
                    own += [words.setdefault(w, len(words)) for w in self.cut_words(part)]
        ids = self.tokens(list(words))
        for piece, own in zip(pieces, parts, strict=True):
            tokens = ids[own[0]] if len(own) == 1 and isinstance(own[0], int) else [t for p in own for t in (p if isinstance(p, list) else ids[p])]
            self.words[piece] = (" ".join(map(self.number.__getitem__, tokens)), " ".join(map(self.text.__getitem__, tokens)), len(tokens))

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Number of tokens, ids and decoded text of each text."""
        # str.split also cuts at four control characters that are no white space for the word rules
        split = [t.split() if not any(c in t for c in "\x1c\x1d\x1e\x1f") else [p for p in re.split(r"[^\S\x1c-\x1f]+", t) if p] for t in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        self.learn(list(set().union(*split).difference(self.words)))
        out = []
        for pieces in split:
            found = [self.words[p] for p in pieces]
            ids, text, counts = zip(*found, strict=True) if found else ((), (), ())
            n = sum(counts)
            if 0 in counts:
                ids, text = filter(None, ids), (t for t, c in zip(text, counts, strict=True) if c)
            out.append((n, " ".join(ids), " ".join(text)))
        return out


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every document and the text they decode to.

    ``docs`` needs ``doc_id`` and ``text``; ``tokenizer_file`` (readable by every
    task) holds a BPE model with an end-of-word suffix and no decoder of its own,
    so tokens decode joined by spaces. Returns ``doc_id``, ``n_tokens``, ``ids``
    (decimal, joined by spaces) and ``decoded``. A null or empty text gives no
    tokens and an empty text; repeated rows are encoded each on their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for incoming in batches:
            codec = codec or BpeCodec(tokenizer_file)
            for at in range(0, incoming.num_rows, 256):
                part = incoming.slice(at, 256)
                n, ids, text = zip(*codec.encode(part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(text, pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), whole_text()), run, ENCODED)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    encoded = encode_documents(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
