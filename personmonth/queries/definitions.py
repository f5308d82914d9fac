"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each query that can be expressed in SQL has a file of the same name in the adjacent ``sql``
directory. The statements favor clarity over speed, and the tests validate the queries against
them. A statement can reference another by name, as if it were a table.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("personmonth.queries", "personmonth.queries.steps")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by statement name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def build_query_sql(name: str) -> str:
    """Build a standalone statement over the input tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in statements() and cte_name not in ctes:
            for table in _TABLE_REFERENCE_PATTERN.findall(statements()[cte_name]):
                add_cte(table)
            ctes[cte_name] = f"{cte_name} AS (\n{statements()[cte_name]})"

    if name not in statements():
        raise KeyError(f"no SQL states {name}")
    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
