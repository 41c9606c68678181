"""DuckDB SQL that states what a query returns, over the raw tables as views.

One file per query, named after it.  The tests compare each query's rows with
its SQL; the SQL is an independent statement of the result, not the way the
Spark job computes it.
"""

from __future__ import annotations

from importlib import resources


def oracles() -> dict[str, str]:
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
