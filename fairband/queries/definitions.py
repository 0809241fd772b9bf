"""Load the queries' ``.sql`` definitions as standalone SQL statements.

Each file is named after the result it defines. Dependencies on other files are declared in a
``-- uses: a, b`` comment line and are prepended as common table expressions.
"""

from __future__ import annotations

import re
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql_definitions(*more_folders: Path) -> dict[str, str]:
    """Map each definition's name to its DuckDB SQL, which reads views named after the feeds."""
    folders = (Path(__file__).parent, *more_folders)
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in sorted(folder.rglob("*.sql"))
    }

    def resolve_ctes(name: str) -> list[str]:
        deps = [
            dep.strip()
            for line in USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(",")
        ]
        return list(
            dict.fromkeys([*(cte for dep in deps for cte in resolve_ctes(dep)), name])
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_ctes(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
