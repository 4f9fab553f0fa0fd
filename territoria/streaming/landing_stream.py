"""Incremental loading of landed pages into the JSON record table.

Pages are read as a file stream; each micro-batch parses its pages and appends
their records to the bronze record table and the pages that failed to parse to
a failure table. Both writes are keyed by the batch id and overwrite that
batch's folder, and the stream's checkpoint records which input files each
batch covered, so a stopped and restarted stream replays an unfinished batch
into the same folder: no page is lost or loaded twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from territoria.sources.json_pages import failed_pages, load_records


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            recs = load_records(batch)
            recs.write.mode("overwrite").parquet(os.path.join(out_dir, "records", f"batch={batch_id:012d}"))
            failed_pages(batch).write.mode("overwrite").parquet(os.path.join(out_dir, "failed", f"batch={batch_id:012d}"))
        finally:
            batch.unpersist()

    return write


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def start_landing_stream(spark: SparkSession, source_path: str, out_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the stream from ``source_path`` (Parquet pages) into ``out_dir``.

    ``out_dir`` holds ``records/``, ``failed/`` and the stream's ``_checkpoint``.
    With ``available_now`` the stream processes what has landed and stops.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source_path.endswith(".parquet") and not _is_dir(spark, source_path):
        # a single landed file: watch its folder for that name
        folder, name = os.path.split(source_path.rstrip("/"))
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source_path)
    writer = stream.writeStream.foreachBatch(_write_batch(out_dir)).option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_loaded_records(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The record table written by the stream so far (None before the first batch)."""
    path = os.path.join(out_dir, "records")
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).drop("batch")


def read_failed_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "failed")).drop("batch")
