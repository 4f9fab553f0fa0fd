"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/{query}.sql`` file is a self-contained statement over the input
tables registered as views under their names; ``{current_cube}`` expands to the
shared definition of the current cube records, and ``{sql:NAME}`` to the
statement of ``NAME.sql`` as a subquery. Tests run these statements and
compare their results with the Spark queries.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _load() -> dict[str, str]:
    with open(os.path.join(_SQL_DIR, "_current_cube.sql"), encoding="utf-8") as fh:
        current_cube = fh.read().strip()
    out = {}
    for name in sorted(os.listdir(_SQL_DIR)):
        if name.endswith(".sql") and not name.startswith("_"):
            with open(os.path.join(_SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read().replace("{current_cube}", current_cube)
    for name, text in out.items():
        for other, body in out.items():
            text = text.replace("{sql:" + other + "}", "(" + body + ")")
        out[name] = text
    return out


ORACLE_SQL = _load()
