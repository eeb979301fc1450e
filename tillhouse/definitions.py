"""Reference SQL that defines the expected output of models and jobs, run in DuckDB against the raw tables.

Each definition is in the ``sql`` directory of the package that implements it. The queries favor readability over
scalability, and the tests validate the Spark jobs against them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_query(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as preceding CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(definition_name: str) -> None:
        sql = _SQL_FILES[definition_name].read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in _SQL_FILES and table not in ctes:
                add_cte(table)
        ctes[definition_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
