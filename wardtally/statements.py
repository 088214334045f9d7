"""Load reference queries. Each exact analysis has an equivalent DuckDB query in a `NAME.sql` next to its code.

The queries are written for clarity, not speed. They serve as documentation, and the tests validate the
Spark results against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_query_names() -> list[str]:
    """Return the sorted names of the analyses that have a reference query."""
    return sorted(path.stem for path in _PACKAGE_DIR.rglob("*.sql"))


def load_query(name: str) -> str:
    """Return the reference SQL for an analysis. The query expects views named after the input tables."""
    for path in _PACKAGE_DIR.rglob(f"{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"No SQL statement for {name}")
