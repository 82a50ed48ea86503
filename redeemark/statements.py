"""DuckDB reference statements that define each deterministic job's expected output independently of Spark.

Each is a ``.sql`` file next to the job's code. A statement references input tables by name and can reference any
other statement by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by ``name``."""
    sources = [
        source
        for source in re.findall(r"(?:FROM|JOIN) (\w+)", _load_statements()[name])
        if source in _load_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for source in sources for dep in _resolve_dependencies(source)),
                name,
            ]
        )
    )


def statement_names() -> set[str]:
    """Return the names of all statements. A statement named after a job defines that job's expected output."""
    return set(_load_statements())


def statement(name: str, **overrides: str) -> str:
    """Build the named statement as a self-contained query, with its dependencies as CTEs.

    ``overrides`` maps table or statement names to the statements that replace them.
    """
    ctes = {table: statement(replacement) for table, replacement in overrides.items()}
    ctes |= {
        dep: _load_statements()[dep]
        for dep in _resolve_dependencies(name)
        if dep not in overrides
    }
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
