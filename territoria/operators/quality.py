"""Data-quality checks. Each returns the offending rows; an empty result passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F



def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_accepted(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows whose non-NULL value is outside ``values`` (compared exactly)."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(values))


def check_references(df: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """Rows whose non-NULL foreign key has no parent.

    An anti-join, so NULL parent keys cannot hide violations as they would in
    ``NOT IN``.
    """
    parents = dim.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    return df.filter(F.col(fk).isNotNull()).join(parents, F.col(fk) == parents["_pk"], "left_anti")


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows below 0; zero and NULL pass."""
    return df.filter(F.col(col) < 0)


def check_required_keys(spark: SparkSession, df: DataFrame, col: str, keys: list[str]) -> DataFrame:
    """Required codes absent from ``df[col]``."""
    required = spark.createDataFrame([(k,) for k in keys], f"{col} string")
    present = df.select(col).filter(F.col(col).isin(keys)).distinct()
    return required.join(present, col, "left_anti")


def check_tolerance(actual: DataFrame, expected: DataFrame, key: str, expected_col: str, actual_col: str, lo: float = 0.9, hi: float = 1.1) -> DataFrame:
    """Keys whose expected / actual is outside ``[lo, hi]``; missing or non-positive
    actuals and missing expecteds are skipped."""
    j = expected.join(actual, key, "inner")
    j = j.filter(F.col(expected_col).isNotNull() & F.col(actual_col).isNotNull() & (F.col(actual_col) > 0))
    j = j.withColumn("ratio", F.col(expected_col).cast("double") / F.col(actual_col).cast("double"))
    return j.filter((F.col("ratio") < lo) | (F.col("ratio") > hi))


def check_crosswalk_closed(xw: DataFrame, old: str = "ancien_code", new: str = "code_courant") -> DataFrame:
    """Mappings whose non-NULL target never appears as a source code."""
    sources = xw.select(F.col(old).alias("_src")).filter(F.col("_src").isNotNull()).distinct()
    return xw.filter(F.col(new).isNotNull()).join(sources, F.col(new) == sources["_src"], "left_anti")
