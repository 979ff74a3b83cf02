"""Reference SQL that defines the expected query results independently of the Spark code.

The files use the DuckDB dialect and query views named after the tables. A file can include
another as a subquery with a placeholder: ``FROM {{other}}``.
"""

from __future__ import annotations

import re
from pathlib import Path


def read_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL in this package and ``extra_dirs``, keyed by name with placeholders expanded."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }

    def render_sql(name: str) -> str:
        template = sql_files[name].read_text(encoding="utf-8")
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"({render_sql(match[1])})", template
        )

    return {name: render_sql(name) for name in sql_files}
