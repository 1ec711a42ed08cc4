"""Independent DuckDB SQL reference implementations used to test each query.

Each ``.sql`` file contains one SELECT over the tables in the data directory. It can declare
dependencies on other files with a ``-- uses: first, second`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_files() -> dict[str, Path]:
    """Map each statement name to the path of its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def build_statement(name: str) -> str:
    """Build a self-contained SELECT with its dependencies inlined as common table expressions."""
    files = statement_files()
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"
