"""Plain SQL stating the result of the queries that plain SQL can state.

Each ``<query>.sql`` file computes, over tables registered as views under
their feed names, the same rows as the query of that name. The tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def query_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
