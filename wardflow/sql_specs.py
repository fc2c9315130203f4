"""Reference implementations of each job in plain DuckDB SQL.

The ``.sql`` files are stored next to the jobs. They run on a single machine and favor clarity over
performance, using the windows, self-joins and cross joins that the jobs avoid. Tests compare their
results with the job output; the jobs themselves never run them.
"""

import re
from pathlib import Path

_SPEC_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_spec_query(name: str) -> str:
    """Build a self-contained query over the input tables, including the spec's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(spec: str) -> None:
        sql = _SPEC_FILES[spec].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SPEC_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[spec] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{spec} AS (\n{sql})" for spec, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
