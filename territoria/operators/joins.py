"""Joins used to match records to territories and to reference tables.

Reference tables (communes, departments, basins, lookups) are bounded by the size
of one country while feeds grow with every load. Joins are written as plain
equi-joins: adaptive execution measures the real size of the shuffled reference
side and turns the join into a broadcast when it is small, and splits skewed
partitions of the big side otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def lookup(df: DataFrame, dim: DataFrame, keys: list[str] | dict[str, str]) -> DataFrame:
    """Left join to a label table; unmatched rows stay with NULL labels.

    ``keys`` may map the fact's column to the dimension's column.
    """
    if isinstance(keys, dict):
        cond = [df[k] == dim[v] for k, v in keys.items()]
        return df.join(dim, cond, "left").drop(*[dim[v] for v in keys.values() if v not in keys])
    return df.join(dim, keys, "left")


def spread_to_members(facts: DataFrame, members: DataFrame, on: list[str]) -> DataFrame:
    """Copy each group's facts to all of its members; members without facts stay with NULLs."""
    return members.join(facts, on, "left")


def remap_codes(df: DataFrame, crosswalk: DataFrame, col: str, old: str = "ancien_code", new: str = "code_courant", order: list[Column] | None = None, flag: str | None = None) -> DataFrame:
    """Replace retired codes by current ones in one hop.

    The crosswalk is first reduced to one target per old code (repeated rows
    count once; with several targets the first by ``order``, default the latest
    ``annee`` then the least target), so the join never multiplies rows.
    """
    order = order or [F.col("annee").desc_nulls_last(), F.col(new).asc_nulls_last()]
    xw = crosswalk.filter(F.col(old).isNotNull() & F.col(new).isNotNull())
    w = Window.partitionBy(old).orderBy(*order)
    one = xw.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(F.col(old).alias("_old"), F.col(new).alias("_new"))
    out = df.join(one, df[col] == one["_old"], "left")
    if flag:
        out = out.withColumn(flag, F.col("_new").isNotNull())
    return out.withColumn(col, F.coalesce("_new", col)).drop("_old", "_new")


def rows_with_repeated_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key occurs more than once (NULL is a key value).

    Counts are pre-aggregated per key (map-side), so a hot key never travels
    whole to one task before the count.
    """
    rep = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1")
    cond = [df[k].eqNullSafe(rep[k]) for k in keys]
    return df.join(rep, cond, "inner").select(df["*"], rep["n_rows"])
