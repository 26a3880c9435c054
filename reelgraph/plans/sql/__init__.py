"""Reference SQL that states the expected result of a query over the raw dumps.

``graph.sql`` defines the cleaned graph as common table expressions; each
``<query>.sql`` file continues it with that query's result.  The text is
standard SQL as DuckDB runs it, over views named after the raw dumps, and is
used to check the Spark jobs on small inputs.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != "graph.sql")


def reference_sql(name: str) -> str:
    """The full statement for ``name``: the graph CTEs followed by its result."""
    base = resources.files(__name__)
    prelude = base.joinpath("graph.sql").read_text(encoding="utf-8")
    body = base.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
    return prelude.rstrip() + "\n" + body
