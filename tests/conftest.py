import math
import os
import tempfile

import pytest

from territoria.session import get_spark


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    conf = {"spark.sql.shuffle.partitions": "8"}
    session = get_spark("local[4]", "territoria-tests", conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch)
    yield session


def normalize(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def rows_of(records, columns, digits=6):
    """Rows as a sorted list of tuples, floats rounded, for multiset comparison."""
    out = [tuple(normalize(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
