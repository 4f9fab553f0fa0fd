"""Where jobs read their input tables (``{base}/{name}.parquet``) and write their outputs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from territoria.session import shared_dir

# Raw inputs of the workload: the commune reference and its lookups, then the feeds.
REFERENCE_TABLES = ["communes", "admin_units", "code_changes", "leanings", "basin_members", "occupations"]
FEED_TABLES = ["cube_records", "landing_pages", "csv_lines", "centres", "source_requests", "recorded_responses", "archives", "workbooks"]


class Inputs(str):
    """An input folder some of whose tables are read from elsewhere.

    ``moved`` names those tables and their paths: a run that has stored a parsed form of
    a table lets its later jobs read that.
    """

    moved: dict[str, str]

    def __new__(cls, folder: str, moved: dict[str, str]) -> Inputs:
        inputs = super().__new__(cls, folder)
        inputs.moved = moved
        return inputs


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table; column pruning and filters reach the Parquet scan."""
    moved = base.moved if isinstance(base, Inputs) else {}
    return spark.read.parquet(moved.get(name) or os.path.join(base, f"{name}.parquet"))


def run_folder(spark: SparkSession, base: str, *parts: str) -> str:
    """Folder under the session's shared folder for outputs built from ``base``."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:16]
    return shared_dir(spark, *parts, tag)
