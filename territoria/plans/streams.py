"""Streaming jobs over the landed tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from territoria.session import shared_dir
from territoria.sources.json_pages import load_records
from territoria.streaming.landing_stream import read_loaded_records, start_landing_stream


def stream_landing_records(spark: SparkSession, base: str) -> DataFrame:
    """Load landed pages incrementally into the JSON record table.

    The stream state lives under the session's shared folder, one folder per
    input location, so running again only adds pages that landed since.
    """
    src = os.path.join(base, "landing_pages.parquet")
    out = shared_dir(spark, "landing_stream", hashlib.sha1(src.encode()).hexdigest()[:16])
    q = start_landing_stream(spark, src, out)
    q.awaitTermination()
    loaded = read_loaded_records(spark, out)
    if loaded is None:
        return load_records(spark.read.parquet(src)).limit(0)
    return loaded.select("page_id", "source", "run_id", "page", "record_index", "record")
