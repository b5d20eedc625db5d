"""Reference SQL for each query's expected result, run in DuckDB over views named after the archived tables.

It shares no logic with the Spark code: it uses plain joins and windows and is not designed to scale. `$name` in a
statement is a placeholder for the fragment `sql/shared/name.sql`.
"""

from pathlib import Path
from string import Template

SQL_FOLDER = Path(__file__).parent / "sql"


def _load_sql(path: Path) -> str:
    return expand_fragments(path.read_text(encoding="utf-8").strip())


def expand_fragments(statement: str) -> str:
    """Replace each `$name` placeholder in the statement with its shared SQL fragment."""
    template = Template(statement)
    fragments = {
        name: _load_sql(SQL_FOLDER / "shared" / f"{name}.sql")
        for name in template.get_identifiers()
    }
    return template.safe_substitute(
        {name: f"({sql})" for name, sql in fragments.items()}
    )


def load_statements(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Return the expanded statement from each `.sql` file in the folder, keyed by query name."""
    return {path.stem: _load_sql(path) for path in sorted(folder.glob("*.sql"))}
