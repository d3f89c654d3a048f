"""DuckDB SQL that states what a query returns, one ``<query>.sql`` file per query.

Each file reads views named like the input tables.  The test suite runs the
same query in Spark and in DuckDB and compares the results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
