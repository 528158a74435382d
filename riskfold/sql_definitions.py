"""Reference DuckDB queries for every job whose result can be expressed in SQL.

Each file is named after its job and stored in the adjacent ``sql`` folder. The queries favour readability over
scalability, and the tests compare job output against them. ``{{name}}`` expands to the query in another file; files
whose names start with an underscore are used only as such fragments.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named query with all placeholders expanded. The query expects views named after the input tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )


def load_sql_definitions() -> dict[str, str]:
    """Load all reference queries, keyed by job name."""
    return {
        name: load_sql_definition(name)
        for name in sorted(_SQL_FILES)
        if not name.startswith("_")
    }
