"""Reference SQL of the catalogue reports, one ``.sql`` file per query.

Each file states in plain SQL (DuckDB dialect, tables as views by name)
what its query returns; the tests run it beside the Spark job and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
