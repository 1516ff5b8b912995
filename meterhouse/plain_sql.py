"""Reference implementations of each query in DuckDB SQL, used to verify results independently.

Each ``.sql`` file contains one ``SELECT`` over the raw tables and other files, which it references
like tables. The statements favour clear correctness over performance; no job runs them.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def statement(name: str, *extra_dirs: Path) -> str:
    """Build a complete statement from the named file, with its dependencies as common table expressions."""
    files = {
        path.stem: path
        for sql_dir in (Path(__file__).parent, *extra_dirs)
        for path in sql_dir.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in _TABLE_NAME_PATTERN.findall(sql):
            if dependency in files and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
