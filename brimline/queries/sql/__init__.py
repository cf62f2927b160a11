"""Reference implementations of the queries in DuckDB SQL, used by tests to verify Spark results.

The SQL is deliberately naive (all-pairs distances, whole-table quantiles) to keep it independent
of the Spark implementation. A file may select from the input tables and from other files.
NaN is detected by string comparison, because DuckDB relies on Parquet statistics, which exclude NaN.
"""

from __future__ import annotations

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of all SQL files, without the extension."""
    filenames = [entry.name for entry in files(__name__).iterdir()]
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named file, with its dependencies as CTEs."""
    known_names, ctes = names(), {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in known_names and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
