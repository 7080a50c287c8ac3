"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

`sql/<name>.sql` defines the query or shared CTE of that name, written for clarity rather than
scalability. A first line such as `-- uses: fact_encounter, dim_date` declares the other files that
it reads as tables. `${name}` inlines that file's full statement, so that it can be evaluated
in a scope where the source table names are shadowed.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"
_DEPENDENCY_PREFIX = "-- uses: "


def names() -> set[str]:
    return {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}


def statement(name: str) -> str:
    """Build a single SQL statement for the named query that depends only on the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL for `name` and its transitive dependencies, in topological order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    if sql.startswith(_DEPENDENCY_PREFIX):
        header, _, sql = sql.partition("\n")
        for dependency in header.removeprefix(_DEPENDENCY_PREFIX).split(", "):
            ctes |= _load_sql_with_dependencies(dependency)
    template = Template(sql)
    substitutions = {
        placeholder: statement(placeholder)
        for placeholder in template.get_identifiers()
    }
    return {**ctes, name: template.substitute(substitutions)}
