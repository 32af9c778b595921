"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file reads the raw tables as views named after them and
returns what the Spark job of the same name must return. They serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL text."""
    folder = resources.files("tessera.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
