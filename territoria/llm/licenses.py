"""Find licence notices in documents by an exact set-similarity join.

Notices and phrases are small sets of words. Documents are cut into overlapping
blocks of words, and every block that holds enough of a notice's words is found
without comparing all blocks with all notices:

- words are numbered from rare to frequent over the whole corpus, so a notice's
  first few numbers (its *prefix*) are words that few blocks hold;
- a block that meets the threshold must hold a word of the prefix (prefix
  filter), have enough known words (length filter), and have enough of them left
  after the shared one (positional filter);
- what passes is compared in full, so the result is exact.

Everything runs as Spark column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.common import read, whole_text, words_between

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose words must stand side by side, with their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Wordings of notices, with their labels; a block counts when it holds enough of the words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution license": "cc-by",
    "all rights reserved": "all-rights-reserved",
}


def words_of(text: Column) -> Column:
    """Lower-cased words: runs of letters, digits and characters beyond ASCII."""
    return words_between(F.lower(text), SEPARATORS)


def word_numbers(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Number the vocabulary from the rarest word of the corpus to the most frequent."""
    known = F.filter(words_of(whole_text()), lambda w: w.isin(vocabulary))
    found = docs.select(F.explode(known).alias("word")).groupBy("word").count().collect()
    counts = {r["word"]: r["count"] for r in found}
    return {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}


def notice_index(spark: SparkSession, patterns: list[tuple[str, str, bool]], numbers: dict[str, int], threshold: float) -> DataFrame:
    """One row per pattern and prefix word; as small as the list of patterns."""
    rows = []
    for text, label, phrase in patterns:
        words = text.split()
        tokens = sorted({numbers[w] for w in words})
        need = len(tokens) if phrase else math.ceil(threshold * len(tokens))
        for place, token in enumerate(tokens[: len(tokens) - need + 1]):
            rows.append(
                F.struct(
                    F.lit(token).alias("token"),
                    F.lit(place).alias("place"),
                    F.lit(need).alias("need"),
                    F.lit(label).alias("label"),
                    F.lit(phrase).alias("phrase"),
                    F.array(*map(F.lit, words)).alias("wording"),
                    F.array(*map(F.lit, tokens)).alias("tokens"),
                )
            )
    return spark.range(1).select(F.inline(F.array(*rows)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None, threshold: float = 0.9) -> DataFrame:
    """One row per ``doc_id`` with its words, phrase places and licence labels.

    ``docs`` needs ``doc_id`` and ``text``. A notice is found where a block holds
    at least ``threshold`` of its distinct words. Returns ``doc_id``, ``n_words``,
    ``n_base`` (places of phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, counted in words from 0, else null),
    ``base_labels`` and ``labels`` (distinct, sorted, comma-joined; of phrases, of
    both) and ``score`` (the largest share of a pattern's words found, else 0).

    A null or empty text has no words and no labels. Rows that share a
    ``doc_id`` (null included) give one row, with the places of all of them and
    the words of the longest.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    patterns = [(p, label, True) for p, label in phrases.items()] + [(n, label, False) for n, label in notices.items()]
    numbers = word_numbers(docs, sorted({w for p, _, _ in patterns for w in p.split()}))
    index = notice_index(docs.sparkSession, patterns, numbers, threshold)
    rare = [w for w, i in numbers.items() if i in {r["token"] for r in index.select("token").collect()}]

    # A pattern of at most ``step`` words lies wholly in one block of 2 * step words.
    step = max(len(p.split()) for p, _, _ in patterns)
    number = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
    texts = docs.select("doc_id", words_of(whole_text()).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    blocks = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(F.floor(i / step).cast("int"), F.greatest(F.floor(i / step).cast("int") - 1, F.lit(0))))))
    cut = texts.select("doc_id", F.size("words").cast("long").alias("n_words"), "words", F.explode_outer(blocks).alias("block"))
    cut = cut.select("doc_id", "n_words", (F.col("block") * step).alias("start"), F.slice("words", F.col("block") * step + 1, F.lit(2 * step)).alias("words"))
    known = F.array_sort(F.array_distinct(F.filter(F.transform("words", lambda w: number[w]), lambda i: i.isNotNull())))
    cut = cut.withColumn("held", known).withColumn("token", F.explode_outer("held"))

    left = F.least(F.size("tokens") - F.col("place"), F.size("held") - F.array_position("held", F.col("token")).cast("int") + 1)
    near = (F.size("held") >= F.col("need")) & (left >= F.col("need"))
    pairs = cut.join(F.broadcast(index.withColumnRenamed("token", "rare")), (F.col("token") == F.col("rare")) & near, "left")
    shared = F.size(F.array_intersect("held", "tokens"))
    starts = F.filter(F.sequence(F.lit(0), F.lit(step - 1)), lambda i: F.slice("words", i + 1, F.size("wording")) == F.col("wording"))
    pairs = pairs.select(
        "doc_id",
        "n_words",
        "label",
        "phrase",
        F.when(F.col("phrase"), F.transform(starts, lambda i: (i + F.col("start")).cast("long"))).alias("starts"),
        F.when(shared >= F.col("need"), shared / F.size("tokens")).alias("share"),
    )
    base = F.col("phrase") & (F.size("starts") > 0)
    found = base | (~F.col("phrase") & F.col("share").isNotNull())
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return pairs.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.when(base, F.size("starts").cast("long"))), F.lit(0)).cast("long").alias("n_base"),
        F.min(F.when(base, F.array_min("starts"))).alias("first_word"),
        F.max(F.when(base, F.array_max("starts"))).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read(spark, folder, "documents"))
