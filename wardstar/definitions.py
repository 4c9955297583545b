"""Reference SQL definitions that the tests compare with each job's Spark output.

Each is a DuckDB query over the source tables, stored in an `sql` directory next to the job's code.
They favor clear correctness over performance. A `-- uses: a, b` directive includes other
definitions as CTEs. The entry `a on later as b` includes definition `a` under the alias `b`, with
each source table `t` overridden by the definition `later_t` if it exists.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

from wardstar.schemas import INPUTS


@cache
def definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load a SQL definition with its dependencies inlined as CTEs."""
    statement = definition_files()[name].read_text(encoding="utf-8")
    directives = re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
    dependencies = [
        entry for directive in directives for entry in directive.split(", ")
    ]
    if not dependencies:
        return statement
    return _prepend_ctes(dict(map(_resolve_dependency, dependencies)), statement)


def _resolve_dependency(entry: str) -> tuple[str, str]:
    if " " not in entry:
        return entry, load_definition(entry)
    name, _, extract, _, alias = entry.split()
    variants = {table: f"{extract}_{table}" for table in INPUTS}
    overrides = {
        table: load_definition(variant)
        for table, variant in variants.items()
        if variant in definition_files()
    }
    return alias, _prepend_ctes(overrides, load_definition(name))


def _prepend_ctes(ctes: dict[str, str], statement: str) -> str:
    cte_sql = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})\n"
