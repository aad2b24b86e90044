"""Reference implementations of the built-in queries in DuckDB SQL, used to verify results on small datasets.

Each package keeps its statements in ``sql/<name>.sql``, written against the tables of a data directory. A statement
can declare dependencies on others with a line such as ``-- uses: one, another``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    declarations = re.findall(
        r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
    )
    direct_deps = [
        dep for declaration in declarations for dep in declaration.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def build_specification_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_statements()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
