"""Reference SQL statements for cross-checking job results in a second engine (DuckDB).

Each statement is stored in the ``sql`` directory next to its job and reads the source tables as views.
A ``{{name}}`` placeholder includes the named statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def list_statement_names() -> list[str]:
    return list(_find_statement_files())


def load_statement(name: str) -> str:
    """Load the SQL statement ``name`` with all includes expanded."""
    return expand_includes(_find_statement_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each include placeholder in ``sql`` with its subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])}\n)", sql.strip()
    )
