"""Identify the language of documents with hyperdimensional profiles.

Every letter has a random vector of signs. A letter n-gram is its letters' vectors,
each rotated by its place in the n-gram and multiplied together (*bound*). A text is the
sum of its n-grams' vectors (*bundled*), and a language is the sum of its sample texts.
Vectors of different n-grams are almost orthogonal, so the cosine of a text with a
language says how alike their n-gram frequencies are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.common import fold, map_texts, read, sample_per_class, whole_text

UNKNOWN = "und"
LETTERS = 48  # symbols: 0 for what is no letter, a-z, then 21 that further letters share
CHUNK = 1 << 18  # characters whose n-grams are counted at once


class LetterGrams:
    """Vectors of letter trigrams and of texts."""

    def __init__(self, dimensions: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        letters = rng.choice(np.array([-1, 1], np.int8), (LETTERS, dimensions))
        self.turned = [np.roll(letters, place, axis=1) for place in range(3)]
        self.symbol = np.zeros(0x110000, np.uint8)
        for code in range(len(self.symbol)):
            if not 0xD800 <= code < 0xE000 and (c := chr(code)).isalpha():
                low = ord(c.lower()[0])
                self.symbol[code] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)

    def grams(self, codes: np.ndarray) -> np.ndarray:
        """Vectors of trigram codes."""
        a, b, c = codes // LETTERS**2, codes // LETTERS % LETTERS, codes % LETTERS
        return (self.turned[0][a] * self.turned[1][b] * self.turned[2][c]).astype(np.float32)

    def vectors(self, texts: list[str]) -> np.ndarray:
        """One bundled vector per text; all zero where a text has no letter."""
        out = np.zeros((len(texts), self.turned[0].shape[1]), np.float32)
        parts, size = [], 0
        for row, text in enumerate(texts):
            for at in range(0, len(text), CHUNK):
                # two characters more, so that no trigram is lost between chunks
                parts.append((row, text[at : at + CHUNK + 2]))
                size += len(parts[-1][1])
                if size >= CHUNK:
                    self.add(parts, out)
                    parts, size = [], 0
        if parts:
            self.add(parts, out)
        return out

    def add(self, parts: list[tuple[int, str]], out: np.ndarray) -> None:
        """Add the trigrams of some texts to their vectors."""
        rows = np.array([r for r, _ in parts])
        text = "\0\0".join(t for _, t in parts) + "\0\0"
        owner = np.repeat(np.arange(len(parts)), [len(t) + 2 for _, t in parts])
        codes = self.symbol[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")].astype(np.int64)
        grams = codes[:-2] * LETTERS**2 + codes[1:-1] * LETTERS + codes[2:]
        held = (codes[:-2] > 0) & (codes[1:-1] > 0) | (codes[1:-1] > 0) & (codes[2:] > 0)
        grams, owner = grams[held], owner[:-2][held]
        present = np.zeros(LETTERS**3, bool)
        present[grams] = True
        kinds = np.flatnonzero(present)
        place = np.zeros(LETTERS**3, np.int64)
        place[kinds] = np.arange(len(kinds))
        counts = np.bincount(owner * len(kinds) + place[grams], minlength=len(parts) * len(kinds)).reshape(len(parts), -1)
        np.add.at(out, rows, counts.astype(np.float32) @ self.grams(kinds))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; zero stays zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn_profiles(docs: DataFrame, sample: int, dimensions: int) -> dict[str, np.ndarray]:
    """The profile of each language from about ``sample`` of its documents."""
    chosen = sample_per_class(docs.select("doc_id", "lang", "text"), "lang", "doc_id", sample)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, total = None, {}
        for batch in batches:
            grams = grams or LetterGrams(dimensions)
            langs = np.array(batch.column(0).to_pylist(), object)
            vectors = unit(grams.vectors(batch.column(1).to_pylist()))
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))], ["lang", "vector"])

    profiles: dict[str, np.ndarray] = {}
    parts = map_texts(chosen.select("lang", whole_text()), sums, "lang string, vector array<double>")
    for row in sorted(parts.collect(), key=lambda r: (r["lang"], r["vector"])):
        profiles[row["lang"]] = profiles.get(row["lang"], 0) + np.array(row["vector"])
    return profiles


def identify_languages(docs: DataFrame, learn: Column, sample: int = 500, dimensions: int = 1024) -> DataFrame:
    """Predicted language of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; profiles are learnt from about
    ``sample`` documents of each language among the rows that ``learn`` picks.
    Returns ``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 to 1). Texts that
    are null, have no letter or no two letters side by side score 0; those without a
    letter, and all texts when nothing could be learnt, are ``und``. A tie goes to the
    first language by name.
    """
    profiles = learn_profiles(docs.filter(learn), sample, dimensions)
    names = sorted(profiles)
    matrix = unit(np.array([profiles[n] for n in names], np.float32)).T if names else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = None
        for incoming in batches:
            grams = grams or LetterGrams(dimensions)
            for at in range(0, incoming.num_rows, 256):
                part = incoming.slice(at, 256)
                texts = part.column(1).to_pylist()
                if matrix is None:
                    langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                else:
                    cosines = unit(grams.vectors(texts)) @ matrix
                    scores = cosines.max(1).clip(0, 1).astype(float)
                    langs = [names[i] if s > 0 or any(map(str.isalpha, t)) else UNKNOWN for i, s, t in zip(cosines.argmax(1), scores, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), whole_text()), predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = identify_languages(read(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
