"""Stacking level tables and comparing key sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_levels(frames: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` aligned by column name; missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def symmetric_difference(a: DataFrame, b: DataFrame, key: str, a_tag: str, b_tag: str, side: str = "side") -> DataFrame:
    """Distinct keys found on one side only, tagged by side (one full outer join)."""
    ka = a.select(F.col(key).alias("_ka")).filter(F.col("_ka").isNotNull()).distinct()
    kb = b.select(F.col(key).alias("_kb")).filter(F.col("_kb").isNotNull()).distinct()
    j = ka.join(kb, ka["_ka"] == kb["_kb"], "full_outer").filter(F.col("_ka").isNull() | F.col("_kb").isNull())
    return j.select(
        F.coalesce("_ka", "_kb").alias(key),
        F.when(F.col("_kb").isNull(), F.lit(a_tag)).otherwise(F.lit(b_tag)).alias(side),
    )
