"""DuckDB reference SQL that implements the queries independently of Spark. Each file is in `sql/` next to its query."""

from pathlib import Path


def load_statements() -> dict[str, str]:
    """Return all SQL statements keyed by query name. They expect each table to be a view of the same name."""
    files = sorted(Path(__file__).parent.rglob("sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
