"""Relational database sink."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_database(df: DataFrame, url: str, table: str, properties: dict | None = None, num_partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Replace ``table`` in the database at the JDBC ``url`` with ``df``.

    Rows are inserted in batches of ``batch_size`` by at most ``num_partitions``
    concurrent connections (the database, not Spark, is the narrow side), and
    the table is truncated rather than dropped when the driver supports it, so
    its grants and comments stay.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    opts = {"batchsize": str(batch_size), "truncate": "true", **(properties or {})}
    out.write.mode("overwrite").jdbc(url, table, properties=opts)


def write_indicators(tables: dict[str, DataFrame], url: str, properties: dict | None = None, num_partitions: int | None = 16) -> list[str]:
    """Replace each named indicator table in the database; returns the names written."""
    for name, df in tables.items():
        write_database(df, url, name, properties, num_partitions)
    return list(tables)
