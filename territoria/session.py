"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins from measured sizes (so a
# small side is broadcast only once its real size is known) and splits skewed
# shuffle partitions; timestamps are read without a time zone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
}


def get_spark(master: str | None = None, app_name: str = "territoria", conf: dict | None = None) -> SparkSession:
    """Return a session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is read from the session (its
    root, so state kept there survives a new session). It must be set, to a
    folder every executor can reach; a machine-local folder would lose state
    with its executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return os.path.join(base, *parts) if parts else base


def run_jobs(jobs: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions at the same time from a few driver threads.

    ``jobs`` maps a name to a function of no arguments (typically a write).
    Spark schedules the jobs' tasks side by side, so many small jobs keep the
    executors busy instead of running one after another. Returns each job's
    result by name; the first error is raised once all jobs have ended.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in jobs.items()}
    return {name: f.result() for name, f in futures.items()}
