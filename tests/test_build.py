"""The whole run writes the same tables as its jobs give one by one."""

from __future__ import annotations

from conftest import rows_of

from territoria.plans.build import INDICATORS, build_all
from territoria.plans.checks import QUALITY_SUITE


def test_stored_tables_equal_the_single_jobs(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    summary = {(r.layer, r.name): r for r in build_all(spark, folder, str(tmp_path)).collect()}
    for name, job in INDICATORS.items():
        stored, fresh = spark.read.parquet(f"{tmp_path}/gold/{name}"), job(spark, folder)
        assert stored.columns == fresh.columns
        stored = stored.collect()
        assert rows_of(stored, fresh.columns) == rows_of(fresh.collect(), fresh.columns), name
        assert summary["gold", name].rows == len(stored)
    for name, check in QUALITY_SUITE.items():
        failing = check(spark, folder).count()
        assert (summary["quality", name].rows, summary["quality", name].passed) == (failing, failing == 0), name
