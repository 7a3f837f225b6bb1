"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

Each ``<name>.sql`` is a single SELECT over the input tables. It can reference other files as CTEs
by declaring them in a line such as ``-- uses: clean_orders, mart_category``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL files here and in ``extra_dirs`` as self-contained statements, keyed by name."""
    files = [
        file
        for directory in (Path(__file__).parent, *extra_dirs)
        for file in directory.glob("*.sql")
    ]
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8") for file in sorted(files)
    }

    def resolve_deps(name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(cte for dep in deps for cte in [*resolve_deps(dep), dep])
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in [*resolve_deps(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
