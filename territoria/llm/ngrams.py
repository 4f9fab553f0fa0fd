"""Sets of word n-grams as sorted arrays of 64-bit hashes, computed in bulk with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK = 1 << 19  # bytes of text hashed at once
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
RANDOM = np.random.default_rng(11).integers(1 << 63, size=(2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in UTF-8 ``data``, A-Z read as a-z, and where they start."""
    inside = ~SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), RANDOM[1, 0]))
    values = RANDOM[0][LOWER[data[inside]]] * powers[place]
    return mix(np.add.reduceat(values, first)), starts


def bulk(texts: list[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Word hashes of texts, several short ones or one long one at a time: places, hashes, ends."""
    held: list[int] = []
    parts: list[bytes] = []
    size = 0

    def hashed():
        hashes, starts = hash_words(np.frombuffer(b"\n".join(parts), np.uint8))
        return held, hashes, np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))

    for i, text in enumerate(texts):
        raw = text.encode()
        if len(raw) <= CHUNK:
            held.append(i)
            parts.append(raw)
            size += len(raw)
            if size > CHUNK:
                yield hashed()
                held, parts, size = [], [], 0
            continue
        data, at, found = np.frombuffer(raw, np.uint8), 0, []
        while at < len(data):
            end = at + CHUNK
            while end < len(data) and not (gap := np.flatnonzero(SPACE[data[end : end + CHUNK]])).size:
                end += CHUNK
            end = end + int(gap[0]) if end < len(data) else len(data)
            found.append(hash_words(data[at:end])[0])
            at = end
        hashes = np.concatenate(found)
        yield [i], hashes, np.array([len(hashes)])
    if held:
        yield hashed()


def ngram_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """Distinct runs of ``size`` words of each text; a shorter text is one run, one without words has none."""
    out = [np.zeros(0, np.int64)] * len(texts)
    for places, words, ends in bulk(texts):
        runs = np.zeros(len(words), np.uint64)
        for k in range(size):
            runs[: len(words) - k] += words[k:] * RANDOM[1, k + 1]
        runs = mix(runs).view(np.int64)
        start = 0
        for i, end in zip(places, ends.tolist(), strict=True):
            if end - start >= size:
                out[i] = np.unique(runs[start : end - size + 1])
            elif end > start:
                short = (words[start:end] * RANDOM[1, 1 : end - start + 1]).sum(dtype=np.uint64, keepdims=True)
                out[i] = mix(short + np.uint64(end - start)).view(np.int64)
            start = end
    return out
