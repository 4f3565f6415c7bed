"""Independent reference implementations of the jobs in DuckDB SQL.

Each `.sql` file beside a job defines one relation, named after the file, over the input tables and
other such relations. The queries are written for clarity rather than speed, use the jobs'
default parameters, omit wall-clock columns, and provide the expected results for the tests.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Return the SQL definition of every relation, keyed by name."""
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def build_query(name: str) -> str:
    """Build a self-contained query for a relation, with its dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        relation = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions()[relation])
        dependencies[relation] = [
            source for source in sources if source in definitions()
        ]
        pending += [
            source for source in dependencies[relation] if source not in dependencies
        ]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{definitions()[cte_name]}\n)" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
