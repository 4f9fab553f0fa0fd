"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from territoria.plans import checks, extract, ingest, politics, population, services
from territoria.plans.oracles import ORACLE_SQL
from territoria.plans.tables import FEED_TABLES, REFERENCE_TABLES

from conftest import rows_of

QUERIES = {
    "communes_missing_population": checks.communes_missing_population,
    "unknown_centre_types": checks.unknown_centre_types,
    "orphan_basin_communes": checks.orphan_basin_communes,
    "orphan_seats": checks.orphan_seats,
    "crosswalk_open_targets": checks.crosswalk_open_targets,
    "duplicate_basin_members": checks.duplicate_basin_members,
    "missing_big_cities": checks.missing_big_cities,
    "negative_cube_values": checks.negative_cube_values,
    "repeated_cube_keys": checks.repeated_cube_keys,
    "leaning_labels": politics.leaning_labels,
    "summarize_run": ingest.summarize_run,
    "land_raw_pages": ingest.land_raw_pages,
    "check_source_freshness": ingest.check_source_freshness,
    "territory_leaders": politics.territory_leaders,
    "cube_revisions": ingest.cube_revisions,
    "extract_all_sources": extract.extract_all_sources,
    "upsert_cube_records": ingest.upsert_cube_records,
    "municipal_population": population.municipal_population,
    "population_density": population.population_density,
    "median_income": population.median_income,
    "poverty_rates": population.poverty_rates,
    "households": population.households,
    "population_outside_tolerance": checks.population_outside_tolerance,
    "reception_capacity": services.reception_capacity,
    "parse_cube_records": ingest.parse_cube_records,
    "local_services": services.local_services,
    "population_structure": population.population_structure,
    "grouping_members": population.grouping_members,
    "territory_coverage_gaps": checks.territory_coverage_gaps,
    "repeated_mayor_communes": checks.repeated_mayor_communes,
    "elected_leaders": politics.elected_leaders,
}


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in REFERENCE_TABLES + FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_dir, scale, name):
    assert name in ORACLE_SQL
    base = os.path.join(data_dir, scale)
    df = QUERIES[name](spark, base)
    got = df.collect()
    rel = duck(base).execute(ORACLE_SQL[name])
    cols = [d[0] for d in rel.description]
    expected = [dict(zip(cols, r)) for r in rel.fetchall()]
    assert sorted(df.columns) == sorted(cols)
    assert rows_of(got, cols) == rows_of(expected, cols)
