"""Intermediate tables that last as long as the work that needs them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from territoria.session import shared_dir


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a DataFrame and reads it back.

    What follows a stored table starts from its rows, so a lost executor costs only
    the tasks it ran. The tables lie in a new folder under the cluster's shared folder,
    which is deleted when the block ends: results must be written before that.
    """
    folder = shared_dir(spark, "scratch", uuid.uuid4().hex)

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def batches_of(spark: SparkSession, megabytes: int) -> Iterator[None]:
    """Within the block, jobs send about so many megabytes at once to Python, however
    large single rows are. It holds for jobs that run in the block, not for those planned there."""
    names = {"spark.sql.execution.arrow.maxBytesPerBatch": str(megabytes << 20), "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
