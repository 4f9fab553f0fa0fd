"""Seeds, bronze tables, published layers and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_seed(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """A lookup CSV with a header, read with declared types and exact column names."""
    return spark.read.schema(schema).option("header", True).option("sep", sep).option("enforceSchema", True).csv(path)


def row_id(*keys: str) -> Column:
    """Text id from key columns whose values hold no colon: unique where the keys are,
    and the same whenever the row is loaded again, in any order and partitioning."""
    return F.concat_ws(":", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def bronze_rows(df: DataFrame, key: list[str], created_at: Column | None = None) -> DataFrame:
    """``id`` in front of the columns, made of ``key`` (see :func:`row_id`), and
    ``created_at`` behind them: by default the time of the load."""
    created = created_at if created_at is not None else F.current_timestamp().cast("timestamp_ntz")
    return df.select(row_id(*key).alias("id"), *df.columns, created.alias("created_at"))


def write_bronze(
    df: DataFrame, path: str, key: list[str], created_at: Column | None = None, append: bool = False, comments: dict[str, str] | None = None
) -> None:
    """Write a bronze table (see :func:`bronze_rows`), replacing it unless ``append``.
    Column comments are kept in the table's schema metadata."""
    out = bronze_rows(df, key, created_at)
    if comments:
        out = out.select(*[F.col(c).alias(c, metadata={"comment": comments[c]}) if c in comments else F.col(c) for c in out.columns])
    out.write.mode("append" if append else "overwrite").parquet(path)


def materialize(df: DataFrame, layer: str, name: str, kind: str = "table", base: str | None = None) -> DataFrame:
    """Publish a result in its layer: a temporary view ``{layer}_{name}``, or a
    table rebuilt in full at ``{base}/{layer}/{name}``, read back from storage."""
    if kind == "view":
        df.createOrReplaceTempView(f"{layer}_{name}")
        return df
    if base is None:
        raise ValueError("a table needs a base folder")
    path = f"{base.rstrip('/')}/{layer}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_records(df: DataFrame, columns: list[str], path: str, fmt: str = "json") -> None:
    """Export some columns as JSON Lines or as CSV with a header."""
    out = df.select(*columns).write.mode("overwrite")
    if fmt == "json":
        out.json(path)
    elif fmt == "csv":
        out.option("header", True).csv(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
