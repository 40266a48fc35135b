"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file in this folder is a plain SQL statement over the
feed tables registered as views under their own names. Tests run it in
DuckDB and compare with the Spark query's rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
