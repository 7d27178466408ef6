"""Reference queries in DuckDB SQL that define each job's expected output over the same tables.

They are written for clarity rather than scale, and the tests compare job results against them. Each is
stored in the `sql` directory next to its job. A `-- uses: a, b AS c` directive includes other queries as
CTEs, optionally aliased to the input name that a shared query expects.
"""

import re
from importlib.resources import files

_SQL_DIRS = ("plans/sql", "streaming/sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_query(name: str) -> str:
    """Return the named query as self-contained SQL, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str) -> None:
        if alias not in ctes:
            sql = _read_sql(query_name)
            for directive in _USES_PATTERN.findall(sql):
                for dependency in directive.split(", "):
                    dependency_name, _, dependency_alias = dependency.partition(" AS ")
                    add_cte(dependency_name, dependency_alias or dependency_name)
            ctes[alias] = sql

    add_cte(name, "result")
    clauses = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM result"


def _read_sql(name: str) -> str:
    for sql_dir in _SQL_DIRS:
        path = files(__package__) / sql_dir / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement is named {name!r}")
