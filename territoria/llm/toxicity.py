"""Score toxicity with a small convolutional text classifier trained on all labelled texts.

Words are hashed to ids; ids that toxic texts hold clearly more or less often than
others have an embedding. Filters of
several widths slide over a text's embeddings, each keeps its strongest response
(max pooling), and a logistic layer weighs them. Because a filter is linear, its
response is a sum of per-word values that are tabulated once, so a text costs a
few table look-ups per word.

Training is a series of Spark jobs over the labelled texts: tasks add up the gradient
of their texts in numpy, Spark sums them, and the driver moves the weights.

The threshold is calibrated by language. The language comes from the text's own
function words, never from a column.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from territoria.llm.common import fold, map_texts, read, store, whole_text, with_mark, words_between
from territoria.llm.quality import best_cut

SLOTS = 1 << 22  # word ids
STEP = 1 << 17  # words whose filter responses are held at once
TEXTS = 512  # texts handled at once
SURE = 2.0  # standard errors by which a word's odds must differ between the classes
# Frequent function words by language, to tell which threshold a text falls under.
FUNCTION_WORDS = {
    "en": ["the", "of", "and", "to", "in", "that", "is", "with"],
    "fr": ["le", "la", "les", "des", "et", "est", "une", "dans"],
    "de": ["der", "die", "das", "und", "ist", "nicht", "ein", "den"],
    "es": ["el", "los", "las", "que", "y", "una", "por", "con"],
}


def word_ids(text: Column) -> Column:
    """Hashed ids of the lower-cased words of a text."""
    words = words_between(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(SLOTS)).cast("int"))


@dataclass
class TextFilters:
    """Embeddings, filters and output weights of the classifier."""

    ids: np.ndarray  # known word ids, sorted; row 0 of ``words`` is for all others
    words: np.ndarray
    filters: dict[int, np.ndarray]  # width -> (width, dimensions, filters)
    bias: dict[int, np.ndarray]
    out: np.ndarray
    start: np.ndarray  # of one number
    function_ids: list[list[int]]
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(0))  # by language, the last for texts of none
    trace: bool = False  # also tell where each filter responds most

    def params(self) -> list[np.ndarray]:
        """All weights that training moves."""
        return [self.start, self.words, self.out, *self.filters.values(), *self.bias.values()]

    def rows_of(self) -> np.ndarray:
        """Embedding row of every word id."""
        row = np.zeros(SLOTS, np.int32)
        row[self.ids] = np.arange(1, len(self.ids) + 1)
        return row

    def tables(self, rows: np.ndarray | slice = slice(None)) -> dict[int, np.ndarray]:
        """What each word adds to each filter at each of its places: (width, words, filters)."""
        return {w: np.matmul(self.words[rows], f).astype(np.float32) for w, f in self.filters.items()}

    def pool(self, rows: np.ndarray, ends: np.ndarray, tables: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of every filter in each text (0 at least) and where it starts.

        ``rows`` are all texts' words, ``ends`` where each text ends. Texts shorter
        than a filter see zeros beyond their end.
        """
        total = sum(len(b) for b in self.bias.values())
        best, where = np.zeros((len(ends), total), np.float32), np.full((len(ends), total), -1)
        owner = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
        for low in range(0, len(rows), STEP):
            own = owner[low : low + STEP]
            first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
            texts, column = own[first], 0
            for width, table in tables.items():
                value = table[0][rows[low : low + STEP]] + self.bias[width].astype(np.float32)
                for place in range(1, width):
                    following = rows[low + place : low + place + STEP]
                    inside = owner[low + place : low + place + STEP] == own[: len(following)]
                    value[: len(following)] += table[place][following] * inside[:, None]
                top = np.maximum.reduceat(value, first)
                part = slice(column, column + table.shape[2])
                better = top > best[texts, part]
                if self.trace:
                    for f in range(table.shape[2]):
                        hit = np.flatnonzero(value[:, f] == np.repeat(top[:, f], np.diff(np.append(first, len(own)))))
                        at = np.zeros(len(ends), np.int64)
                        at[own[hit]] = low + hit
                        where[texts, column + f] = np.where(better[:, f], at[texts], where[texts, column + f])
                best[texts, part] = np.maximum(best[texts, part], top)
                column += table.shape[2]
        return best, where

    def languages(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Language with most function words in each text; the last number where there are none."""
        n = len(self.function_ids)
        kind = np.zeros(SLOTS, np.uint8)
        for i, words in enumerate(self.function_ids):
            kind[words] = i + 1
        found = kind[ids]
        owner = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))[found > 0]
        counts = np.bincount(owner * n + found[found > 0] - 1, minlength=len(ends) * n).reshape(len(ends), n)
        return np.where(counts.max(1) > 0, counts.argmax(1), n)


def shorten(rows: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts with each run of unknown words (row 0) cut to ``longest`` words, and their new ends.

    Filters no wider than that respond as strongly as before, since all windows of unknown words are alike.
    """
    place = np.arange(len(rows))
    first = np.zeros(len(rows), bool)
    starts = np.append(0, ends)[:-1]
    first[starts[starts < len(rows)]] = True
    before = np.maximum.accumulate(np.where((rows != 0) | first, place, 0))
    # a text that starts with unknown words has the first of its run at ``before`` itself
    keep = (rows != 0) | (place - before + (rows[before] == 0) <= longest) if len(rows) else np.zeros(0, bool)
    return rows[keep], np.append(0, np.cumsum(keep))[ends]


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some texts at a time with their words (the last column) in one array and where each text ends."""
    for incoming in batches:
        for at in range(0, incoming.num_rows, TEXTS):
            part = incoming.slice(at, TEXTS)
            words = part.column(part.num_columns - 1)
            yield part, words.flatten().to_numpy(), np.cumsum(words.value_lengths().to_numpy())


def word_odds(known: DataFrame, n: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that the two classes hold clearly unequally often, and how surely so."""
    held = known.filter("fit").select("toxic", F.explode(F.array_distinct("ids")).alias("id"))
    yes, no = (F.count_if(F.col("toxic") == c) + 0.5 for c in (1, 0))
    odds = F.log(yes / (n[1] + 1)) - F.log(no / (n[0] + 1))
    words = held.groupBy("id").agg((odds / F.sqrt(1 / yes + 1 / no)).alias("sure"), F.count("*").alias("texts"))
    found = words.filter((F.col("texts") >= 2) & (F.abs("sure") > SURE)).select("id", "sure").toPandas().sort_values("id")
    return found["id"].to_numpy(np.int64), found["sure"].to_numpy(float)


def add_gradient(grads: list[np.ndarray], model: TextFilters, rows: np.ndarray, ends: np.ndarray, y: np.ndarray, weight: np.ndarray, tables: dict[int, np.ndarray]) -> None:
    """Add the gradient of the weighted log loss of some texts, in the order of ``TextFilters.params``."""
    top, where = model.pool(rows, ends, tables)
    error = weight * (1 / (1 + np.exp(-(top @ model.out + model.start))) - y)
    back = error[:, None] * model.out * (where >= 0)
    grads[0] += error.sum()
    grads[2] += top.T @ error
    column, widths = 0, list(model.filters)
    for g, width in enumerate(widths):
        filters = model.filters[width].shape[2]
        part, start = back[:, column : column + filters], where[:, column : column + filters]
        for place in range(width):
            at = start + place
            inside = (start >= 0) & (at < ends[:, None])
            held = np.where(inside, rows[np.minimum(at, len(rows) - 1)], 0) if len(rows) else np.zeros_like(at)
            grads[3 + g][place] += np.einsum("nf,nfd->df", part * inside, model.words[held])
            np.add.at(grads[1], held, (part * inside)[:, :, None] * model.filters[width][place].T[None])
        grads[3 + len(widths) + g] += part.sum(0)
        column += filters
    grads[1][0] = 0


def total_gradient(texts: DataFrame, model: TextFilters, weight: np.ndarray) -> list[np.ndarray]:
    """Gradient over all ``texts``; only weights that it changes travel, summed by Spark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grads, tables = [np.zeros_like(p) for p in model.params()], model.tables()
        for part, rows, ends in text_batches(batches):
            y = part.column(0).to_numpy()
            add_gradient(grads, model, rows, ends, y, weight[y], tables)
        for i, g in enumerate(grads):
            at = np.flatnonzero(g)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i, np.int32)), pa.array(at), pa.array(g.ravel()[at])], ["part", "place", "value"])

    sums = map_texts(texts, run, "part int, place long, value double").groupBy("part", "place").agg(F.sum("value").alias("value")).toPandas()
    grads = [np.zeros_like(p) for p in model.params()]
    for i, rows in sums.groupby("part"):
        grads[i].ravel()[rows["place"]] = rows["value"]
    return grads


def find_cuts(texts: DataFrame, model: TextFilters) -> np.ndarray:
    """Best threshold for each language with enough texts; the others share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        for part, rows, ends in text_batches(batches):
            logit = np.round(model.pool(rows, ends, tables)[0] @ model.out + model.start, 3)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(logit, pa.float64())], ["toxic", "language", "logit"])

    found = map_texts(texts, run, "toxic int, language int, logit double").groupBy("toxic", "language", "logit").count().toPandas()
    y, language, logit, count = (found[c].to_numpy() for c in ("toxic", "language", "logit", "count"))
    # Passing clean texts counts three times as much as finding toxic ones.
    cut = lambda rows: best_cut(logit[rows], y[rows], 0.25, count[rows])
    shared = cut(np.ones(len(y), bool))
    enough = lambda rows: min(count[rows & (y == c)].sum() for c in (0, 1)) >= 25
    return np.array([cut(language == i) if enough(language == i) else shared for i in range(len(model.function_ids))] + [shared])


def train(known: DataFrame, function_ids: list[list[int]], dimensions: int = 8, filters: int = 6, widths: tuple = (1, 2, 3), steps: int = 16, rate: float = 0.05, seed: int = 5) -> TextFilters | None:
    """Fit the classifier by Adam steps on the texts marked ``fit``, then its thresholds on the others.

    ``known`` has ``toxic`` (1 or 0), ``fit`` and the word ``ids`` of every labelled text. Each
    step takes all texts into account. Returns nothing where a class has no texts.
    """
    sizes = {r["toxic"]: r for r in known.groupBy("toxic").agg(F.count_if("fit").alias("fit"), F.count_if(~F.col("fit")).alias("new")).collect()}
    if len(sizes) < 2:
        return None
    n = {c: max(sizes[c]["fit"], 1) for c in (0, 1)}
    ids, sure = word_odds(known, n)

    # A word starts with how surely the texts that hold it are more often toxic (or less), in its first dimension.
    rng = np.random.default_rng(seed)
    words = rng.normal(0, 0.05, (len(ids) + 1, dimensions))
    words[1:, 0] = np.sign(sure) * (np.abs(sure) - 2.5).clip(0, 3)
    words[0] = 0
    shapes = {w: rng.normal(0, 0.1, (w, dimensions, filters)) for w in widths}
    for w in widths:
        shapes[w][:, 0] += 0.7 / w
    model = TextFilters(ids, words, shapes, {w: np.linspace(-1.5, 0, filters) for w in widths}, np.full(filters * len(widths), 0.3), np.full(1, -1.0), function_ids, trace=True)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = model.rows_of()
        for part, found, ends in text_batches(batches):
            rows, short = shorten(row[found], ends, max(widths))
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, short), pa.int32()), pa.array(rows, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.languages(found, ends), pa.int32()), part.column(1), lists], ["toxic", "language", "fit", "words"])

    texts = store(map_texts(known.select("toxic", "fit", "ids"), number, "toxic int, language int, fit boolean, words array<int>"))
    fit = texts.filter("fit").select("toxic", "language", "words")
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.params()]
    for count in range(1, steps + 1):
        grads = total_gradient(fit, model, np.array([0.5 / n[0], 0.5 / n[1]]))
        grads[2] += 1e-4 * model.out
        for p, g, (m, v) in zip(model.params(), grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.99**count)) + 1e-8)
    model.trace = False
    enough = min(sizes[c]["new"] for c in (0, 1)) >= 5
    model.cuts = find_cuts((texts.filter("not fit") if enough else texts).select("toxic", "language", "words"), model)
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``toxic``, ``fit`` (true for about four fifths) and word ``ids`` of every document with a label to learn from.

    An id with several labels counts with the greatest. Only documents that may have a label are shuffled.
    """
    known = labels.filter(learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg((F.max("toxic") == 1).cast("int").alias("toxic"))
    texts = with_mark(docs.select("doc_id", "text"), known, {"doc_id": "doc_id"}, "known").filter("known")
    ids = texts.select("doc_id", word_ids(whole_text()).alias("ids"))  # shorter than the texts, so these are shuffled
    fit = F.pmod(F.xxhash64(F.lit("fit"), F.col("doc_id").cast("string")), F.lit(5)) != 0
    return store(ids.join(known, "doc_id").select("toxic", fit.alias("fit"), "ids"))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, from 0 to 1.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and ``toxic``
    (1 toxic, 0 not). The classifier learns from all labelled documents that ``learn``
    picks by ``doc_id``. Scores are shifted so that ``threshold`` parts the classes best
    in each language. Returns the columns of ``docs`` with ``score`` in place of any of
    that name. Null and empty texts are scored as texts without words; without labels
    of both classes every score is 0.
    """
    spark = docs.sparkSession
    hashed = lambda w: F.pmod(F.xxhash64(F.lit(w)), F.lit(SLOTS)).cast("int")
    function_ids = [list(r) for r in spark.range(1).select(*[F.array(*map(hashed, words)) for words in FUNCTION_WORDS.values()]).first()]
    model = train(labelled_texts(docs, labels, learn), function_ids)
    shift = float(np.log(threshold / (1 - threshold)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, tables = (model.rows_of(), model.tables()) if model else (None, None)
        for part, ids, ends in text_batches(batches):
            if model:
                logit = model.pool(row[ids], ends, tables)[0] @ model.out + model.start - model.cuts[model.languages(ids, ends)]
                found = 1 / (1 + np.exp(-(logit + shift)))
            else:
                found = np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(found, pa.float64())], names)

    rows = docs.select(*[c for c in docs.columns if c.lower() != "score"])
    names = [*rows.columns, "score"]
    schema = StructType([*rows.schema.fields, StructField("score", DoubleType())])
    return map_texts(rows.withColumn("score", word_ids(whole_text())), score, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    scored = score_toxicity(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"), ~held_out)
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
