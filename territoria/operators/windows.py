"""Per-key selection, ordering and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def best_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key by ``order``.

    Written as ``row_number() = 1`` so Spark plans a partial group limit before
    the shuffle: each task keeps only its best row per key, and a key holding a
    third of all rows reaches the final task as one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
