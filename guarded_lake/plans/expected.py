"""Load the DuckDB reference queries that independently define each job's expected output."""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "plans" / "clean_tables.sql"


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the SQL files stored alongside the jobs, keyed by job name."""
    return {
        path.stem: path
        for path in sorted(_PACKAGE_DIR.rglob("*.sql"))
        if path != _SHARED_CTES_PATH
    }


def load_expected_sql(path: Path) -> str:
    """Load a SQL file as a single statement over the input tables."""
    return prepend_shared_ctes(path.read_text("utf-8"))


def prepend_shared_ctes(query: str) -> str:
    """Prefix a query with the CTEs shared by all SQL files."""
    return f"{_SHARED_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"
