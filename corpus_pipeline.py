"""From raw documents to packed training sequences, stage by stage.

Each stage reads the documents that the stage before it kept and returns those it
keeps, with their columns unchanged; the last one returns token sequences.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from territoria.llm.common import free_name, read, store
from territoria.llm.exact_copies import drop_exact_copies
from territoria.llm.near_copies import drop_near_copies
from territoria.llm.packing import pack_documents
from territoria.llm.quality import score_quality
from territoria.llm.toxicity import score_toxicity

THRESHOLD = 0.3


def filter_scored(docs: DataFrame, score: Callable[[DataFrame], DataFrame], test: Callable[[Column], Column]) -> DataFrame:
    """The documents whose score passes ``test``, with their columns unchanged, one named ``score`` too."""
    own = {c: free_name(docs, f"own_{c.lower()}") for c in docs.columns if c.lower() == "score"}
    scored = score(docs.withColumnsRenamed(own)).filter(test(F.col("score"))).drop("score")
    return scored.withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier lets pass."""
    labels = read(spark, sf_dir, "labels")
    return filter_scored(docs, lambda d: score_toxicity(d, labels, F.lit(True), threshold=THRESHOLD), lambda score: score < THRESHOLD)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules let pass."""
    labels = read(spark, sf_dir, "labels")
    return filter_scored(docs, lambda d: score_quality(d, labels, F.lit(True), threshold=THRESHOLD), lambda score: score >= THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_copies(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near copies."""
    return drop_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of the remaining documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", keep_clean),
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near copies", keep_unlike),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is stored before the next stage reads it."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
