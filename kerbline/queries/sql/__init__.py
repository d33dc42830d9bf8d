"""Reference DuckDB SQL for the queries, used by the tests to compute expected results.

The statements favour clarity over performance: cross joins, unpartitioned windows, recursion. Each
file is one ``SELECT`` over the dataset's tables and may start with these directives:

* ``-- uses: a, b`` includes other files from this directory as CTEs.
* ``-- replaces: table by a`` overrides a dataset table with the file ``a``.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_REPLACES = re.compile(r"^-- replaces: (\w+) by (\w+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return resources.files(__name__).joinpath(f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement from a SQL file, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = resources.files(__name__).joinpath(f"{cte_name}.sql").read_text("utf-8")
        for table, replacement in _REPLACES.findall(sql):
            add_cte(replacement)
            ctes[table] = f"SELECT * FROM {replacement}\n"
        for line in _USES.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
