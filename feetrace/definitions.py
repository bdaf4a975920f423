"""Reference SQL definitions of the query results.

Each package stores them in its `sql` directory, one file per result. They target DuckDB, favour
readability over performance, and assume default settings and views named after the source tables.
A statement may reference another by name. The tests compare each query with its reference SQL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path


def read_statements(root: Path = Path(__file__).parent) -> dict[str, str]:
    """Read the SQL statements of all packages under `root`, keyed by name."""
    return {
        file.stem: file.read_text("utf-8") for file in sorted(root.glob("*/sql/*.sql"))
    }


def build_query(name: str, statements: Mapping[str, str] | None = None) -> str:
    """Build a standalone query for statement `name`, with its dependencies as CTEs."""
    statements = statements or read_statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", statements[current])
        dependencies[current] = sorted(statements.keys() & referenced_tables)
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{statements[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
