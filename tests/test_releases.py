"""Changes between releases against the two releases' tables themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from territoria.plans.population import build_population_density
from territoria.plans.releases import release_changes
from territoria.plans.tables import read

SINCE = dt.datetime(2025, 3, 1)


def test_changes_are_the_difference_of_two_releases(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    records = read(spark, folder, "cube_records")

    def density(rows):
        return {(r.codgeo, r.year, c): r[c] for r in build_population_density(rows).collect() for c in ("population", "superficie_ha", "densite")}

    old, new = density(records.filter(F.col("created_at") < F.lit(SINCE).cast("timestamp_ntz"))), density(records)
    expected = {(*k, old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    changes = release_changes(spark, folder, SINCE).filter("indicator = 'population_density'").collect()
    assert expected
    assert {(r.codgeo, r.year, r.figure, r.old_value, r.new_value) for r in changes} == expected


def test_nothing_changes_without_new_loads(spark, data_dir):
    assert release_changes(spark, f"{data_dir}/odd", dt.datetime(2100, 1, 1)).isEmpty()
