"""Statistical-cube records: typing, merging loads, and key discovery.

A cube record is a JSON object ``{"dimensions": {...}, "measures": {...}}``
loaded with a load time. The record key is the source, the territory id
(``GEO``), the period (``TIME_PERIOD``) and the other dimensions written as
``NAME=value`` pairs sorted by name and joined by ``|``.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from territoria.functions.codes import split_geo_id
from territoria.functions.jsonx import INVALID_NUMBER_TEXT
from territoria.functions.numbers import finite, number_from_text
from territoria.operators.windows import best_per_key

# Only the parts of the record that are read: dimensions as text, the value as its raw text.
CUBE_SCHEMA = "struct<dimensions: map<string,string>, measures: struct<OBS_VALUE_NIVEAU: struct<value: string>>>"
KEY = ["source", "geo", "time_period", "dims"]


def dims_text(dimensions: Column, skip: tuple[str, ...] = ("GEO", "TIME_PERIOD")) -> Column:
    """Other dimensions as ``NAME=value`` sorted by name and joined by ``|``."""
    entries = F.sort_array(F.filter(F.map_entries(dimensions), lambda e: ~e["key"].isin(list(skip))))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))), "|")


def cube_value(text: Column) -> Column:
    """Double from a measure's text; decimal comma accepted; ``NA``, ``NaN``,
    ``INF`` (any case), empty and other text give NULL."""
    bad = F.upper(F.trim(text)).isin(INVALID_NUMBER_TEXT)
    return F.when(bad, F.lit(None).cast("double")).otherwise(finite(number_from_text(text)))


def parse_cube_records(records: DataFrame) -> DataFrame:
    """Type every raw record (repeats kept).

    Returns ``id, source, geo, vintage, level, code, time_period, dimensions
    (map), dims, value_text, value, created_at``. The JSON is parsed once, into
    only the fields read; large decimals, which that puts in scientific notation, are
    parsed again to keep their digits.
    """
    # a column of its own, since each field taken from the expression would parse the text again
    parsed = records.select("id", "source", "created_at", "data", F.from_json("data", CUBE_SCHEMA).alias("record"))
    text = F.col("record.measures.OBS_VALUE_NIVEAU.value")
    digits = F.try_variant_get(F.try_parse_json("data"), "$.measures.OBS_VALUE_NIVEAU.value", "string")
    text = F.when(text.rlike(r"^-?[\d.]+E\d+$"), digits).otherwise(text)
    parsed = parsed.select("id", "source", "created_at", F.col("record.dimensions").alias("dimensions"), text.alias("value_text"))
    geo = F.col("dimensions")["GEO"]
    vintage, level, code = split_geo_id(geo)
    return parsed.select(
        "id",
        "source",
        geo.alias("geo"),
        vintage.alias("vintage"),
        level.alias("level"),
        code.alias("code"),
        F.col("dimensions")["TIME_PERIOD"].alias("time_period"),
        "dimensions",
        dims_text(F.col("dimensions")).alias("dims"),
        "value_text",
        cube_value(F.col("value_text")).alias("value"),
        "created_at",
    )


def current_records(parsed: DataFrame) -> DataFrame:
    """One row per record key: the latest load wins (``created_at``, then ``id``),
    even when its value is NULL; exact repeats count once."""
    return best_per_key(parsed, KEY, [F.col("created_at").desc_nulls_last(), F.col("id").desc_nulls_last()])


def revisions(parsed: DataFrame) -> DataFrame:
    """Record keys whose value a later load changed, with their first and latest value.

    Loads of a key count in the order of their time, then id; repeats within one load count
    once, and NULL is a value like any other. Most keys never change, so two aggregations
    find those that do, and only their loads are put in order.
    """
    loads = parsed.groupBy(*KEY, "value", "created_at").agg(F.max("id").alias("id"))
    values = F.count("value")
    changed = loads.groupBy(*KEY).agg((F.min("value") != F.max("value")).alias("differ"), ((values > 0) & (values < F.count("*"))).alias("gaps"))
    changed = changed.filter("differ OR gaps").select(*[F.col(k).alias(f"_{k}") for k in KEY])
    loads = loads.join(changed, reduce(and_, [loads[k].eqNullSafe(changed[f"_{k}"]) for k in KEY]), "left_semi")

    before = F.lag(F.struct("value")).over(Window.partitionBy(*KEY).orderBy("created_at", "id"))
    loads = loads.withColumn("before", before)
    change = F.col("before").isNotNull() & ~F.col("value").eqNullSafe(F.col("before.value"))
    order = F.struct("created_at", "id")
    return loads.withColumn("change", change).groupBy(*KEY).agg(
        F.min_by("value", order).alias("first_value"),
        F.max_by("value", order).alias("last_value"),
        F.count_if("change").alias("n_changes"),
        F.max(F.when(F.col("change"), F.col("created_at"))).alias("last_changed"),
    )


def is_merged(records: DataFrame) -> bool:
    """Whether these are rows of a merged current table (see :func:`upsert_into`), not raw records."""
    return "dims" in records.columns and "data" not in records.columns


def current_cube(records: DataFrame, sources: list[str] | str | None = None) -> DataFrame:
    """Current parsed records, optionally of some sources (filter pushed to the scan)."""
    if sources is not None:
        srcs = [sources] if isinstance(sources, str) else list(sources)
        records = records.filter(F.col("source").isin(srcs))
    return current_records(parse_cube_records(records))


def current_as_parsed(current: DataFrame) -> DataFrame:
    """Rows of a merged current table (see :func:`upsert_into`) in the shape of
    :func:`parse_cube_records`, so indicator steps read the stored table
    instead of parsing raw JSON again. The dimension map is rebuilt from the
    ``dims`` text plus ``GEO`` and ``TIME_PERIOD``."""
    vintage, level, code = split_geo_id(F.col("geo"))
    others = F.when(F.col("dims") == "", F.create_map().cast("map<string,string>")).otherwise(F.str_to_map(F.col("dims"), F.lit("[|]"), F.lit("=")))
    dims_map = F.map_concat(F.create_map(F.lit("GEO"), F.col("geo"), F.lit("TIME_PERIOD"), F.col("time_period")), others)
    return current.select(
        "id", "source", "geo", vintage.alias("vintage"), level.alias("level"), code.alias("code"), "time_period",
        dims_map.alias("dimensions"), "dims", F.col("value").cast("string").alias("value_text"), "value", "created_at",
    )


def dim(name: str) -> Column:
    """A dimension's value in parsed records."""
    return F.col("dimensions")[name]


# --- persistent current table ------------------------------------------------

_DONE = "_COMMITTED"


def _versions(fs_path: str, spark: SparkSession) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(fs_path)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _DONE)):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the latest committed version of a merged current table, or None."""
    versions = _versions(table_path, spark)
    return os.path.join(table_path, f"version={versions[-1]:08d}") if versions else None


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The latest committed version of a merged current table, or None."""
    version = current_version(spark, table_path)
    return spark.read.parquet(version) if version else None


def upsert_into(spark: SparkSession, table_path: str, new_records: DataFrame) -> DataFrame:
    """Merge a load of raw records into the persistent current table.

    The table is a series of versions; a version counts only once its commit
    marker is written, after all its files. A merge reads the latest committed
    version, unions the new parsed records, keeps the winner per record key and
    writes the next version. A stopped merge leaves an uncommitted version that
    is ignored and overwritten by the next run, so a restart neither loses nor
    duplicates keys, and merging the same rows twice gives the same table.
    """
    cols = ["source", "geo", "time_period", "dims", "value", "id", "created_at"]
    incoming = current_records(parse_cube_records(new_records)).select(*cols)
    existing = read_current_table(spark, table_path)
    merged = incoming if existing is None else current_records(existing.select(*cols).unionByName(incoming))
    versions = _versions(table_path, spark)
    nxt = (versions[-1] + 1) if versions else 1
    out = os.path.join(table_path, f"version={nxt:08d}")
    merged.select(*cols).write.mode("overwrite").parquet(out)
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(out, _DONE)
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
    return spark.read.parquet(out)


# --- key discovery -----------------------------------------------------------

def _json_type(val: Column) -> Column:
    typ = F.schema_of_variant(val)
    return (
        F.when(F.is_variant_null(val), F.lit("null"))
        .when(typ == "STRING", F.lit("string"))
        .when(typ == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def flatten_keys(records: DataFrame, roots: tuple[str, ...] = ("dimensions", "measures"), max_depth: int = 5) -> DataFrame:
    """Every scalar leaf under the given root objects, per source, with its JSON types.

    Returns ``source, path, types, n_rows``: the path joins the keys from the
    root with ``_`` (``measures_OBS_VALUE_NIVEAU_value``); ``types`` are the
    sorted distinct JSON types seen there among ``string``, ``number``,
    ``boolean`` and ``null``; ``n_rows`` counts records holding the leaf. Every
    record is scanned, and those of a source that have the same keys and types are
    counted together. Only the one with the least ``id`` among them is expanded, level by
    level, at most ``max_depth`` keys below the root.
    """
    shapes = records.select("source", "id", F.schema_of_variant(F.try_parse_json("data")).alias("shape"))
    shapes = shapes.groupBy("source", "shape").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    v = F.try_parse_json("data")
    df = records.select("id", "data").join(shapes, "id").select(
        "source",
        "n",
        F.explode(F.array(*[F.struct(F.lit(r).alias("path"), F.try_variant_get(v, f"$.{r}", "variant").alias("val")) for r in roots])).alias("r"),
    ).select("source", "n", "r.path", "r.val", F.lit(0).alias("depth"))
    df = df.filter(F.coalesce(F.schema_of_variant(F.col("val")).startswith("OBJECT"), F.lit(False)))

    def is_object(c: Column) -> Column:
        return F.coalesce(F.schema_of_variant(c).startswith("OBJECT"), F.lit(False))

    for _ in range(max_depth):
        children = F.when(is_object(F.col("val")), F.try_variant_get(F.col("val"), "$", "map<string,variant>"))
        df = df.select("source", "n", "path", "val", "depth", F.explode_outer(children).alias("k", "child"))
        df = df.select(
            "source",
            "n",
            F.when(F.col("k").isNotNull(), F.concat_ws("_", "path", "k")).otherwise(F.col("path")).alias("path"),
            F.when(F.col("k").isNotNull(), F.col("child")).otherwise(F.col("val")).alias("val"),
            (F.col("depth") + F.col("k").isNotNull().cast("int")).alias("depth"),
        )
    typ = F.schema_of_variant(F.col("val"))
    leaves = df.filter((F.col("depth") > 0) & ~typ.startswith("OBJECT") & ~typ.startswith("ARRAY"))
    return leaves.groupBy("source", "path").agg(
        F.array_sort(F.collect_set(_json_type(F.col("val")))).alias("types"),
        F.sum("n").alias("n_rows"),
    )
