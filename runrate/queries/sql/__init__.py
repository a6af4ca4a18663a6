"""DuckDB SQL reference implementations of the exact queries, used by the tests.

The statements favor readability over speed and share no code with the Spark implementation. Two
comment directives declare dependencies between files::

    -- uses: fct_orders
    -- swap: clean_orders -> merge_order_changes

``uses`` includes other files as CTEs. ``swap`` substitutes one file for another in all direct and
transitive dependencies, so the same model can run on a different input.
"""

import re
from collections.abc import Mapping
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def statement(name: str, substitutions: Mapping[str, str] | None = None) -> str:
    """Build a SQL statement with its CTEs. Input tables must be registered under their names."""
    body = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    substitutions = {
        **(substitutions or {}),
        **dict(re.findall(r"^-- swap: (\w+) -> (\w+)$", body, re.MULTILINE)),
    }
    ctes = [
        f"{dep} AS (\n{statement(substitutions[dep]) if dep in substitutions else statement(dep, substitutions)})"
        for line in re.findall(r"^-- uses: (.+)$", body, re.MULTILINE)
        for dep in line.split(", ")
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})\n" if ctes else body
