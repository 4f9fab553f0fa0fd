"""Territorial indicators on Spark.

Turns raw open-data feeds (statistical-cube records, landed API pages, landed CSV
files, reception-centre lists) and a commune reference into comparable indicator
tables for communes, departments and regions.

Packages:

- ``territoria.functions``: Column expressions (cleaning codes, numbers, names, JSON).
- ``territoria.operators``: DataFrame -> DataFrame building blocks (joins, rollups,
  pivots, unpivots, data-quality checks).
- ``territoria.sources``: readers and writers for landed pages, CSV lines, cube
  records and sinks.
- ``territoria.plans``: the indicator tables and checks, each a function of the
  input tables.
- ``territoria.streaming``: incremental loading of landed pages.
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's functions to Python workers by value, so tasks that
    run them need no installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
