"""Reference implementations of the queries in plain DuckDB SQL.

Each statement is stored in the ``sql`` directory next to its query and is written for clarity rather than scale.
The tests compare Spark's output against it.

A ``-- uses: a, b`` line declares a statement's dependencies. In that list, ``a_over_b`` means statement ``a``
with the output of ``b`` substituted for ``bronze_engagement``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained SELECT over the input tables, which must be registered under their own names."""
    return _build_cte_query(name, _resolve_dependencies(name))


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the statement and its transitive dependencies in topological order."""
    model, _, source = name.partition("_over_")
    if source:
        model_ctes = {
            "bronze_engagement": f"SELECT * FROM {source}",
            **_resolve_dependencies(model),
        }
        return {
            **_resolve_dependencies(source),
            name: _build_cte_query(model, model_ctes),
        }
    ctes: dict[str, str] = {}
    for line in _USES_PATTERN.findall(_load_sql_files()[name]):
        for dependency in line.split(", "):
            ctes.update(_resolve_dependencies(dependency))
    return {**ctes, name: _load_sql_files()[name]}


def _build_cte_query(name: str, ctes: dict[str, str]) -> str:
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("**/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}
