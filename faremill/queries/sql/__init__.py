"""DuckDB SQL equivalents of the named queries, used to verify their results independently.

Statements reference the five tables by name. A ``$name`` placeholder expands to the
subquery in ``shared/name.sql``.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template


def load_sql(name: str) -> str:
    """Return the fully expanded SQL statement for a named query."""
    return expand_sql((files(__name__) / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(statement: str, **overrides: str) -> str:
    """Recursively expand subquery placeholders, preferring ``overrides`` to the shared files."""

    def resolve_subquery(name: str) -> str:
        shared_path = files(__name__) / "shared" / f"{name}.sql"
        sql = overrides.get(name) or shared_path.read_text(encoding="utf-8")
        return f"({expand_sql(sql, **overrides)})"

    template = Template(statement)
    return template.substitute(
        {name: resolve_subquery(name) for name in template.get_identifiers()}
    )
