"""Reference SQL of the queries whose result SQL can state exactly.

Each ``<query>.sql`` file beside the plan modules computes the query's result
in standard analytical SQL (DuckDB dialect) over the raw input tables
registered as views under their own names.  The test suite runs them to check
the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = resources.files("martworks.plans")
    return sorted(p.name[:-4] for p in files.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("martworks.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
