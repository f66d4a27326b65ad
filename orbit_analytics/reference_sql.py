"""Reference SQL of the jobs whose result plain SQL can state.

Each ``<job>.sql`` file sits beside the module implementing the job and
reads the landed tables as views named after them (``element_sets``,
``catalogue_pages``, ...).  The test suite runs them with DuckDB and
compares their rows with the Spark jobs'.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.rglob("*.sql"))}
