"""DuckDB SQL definitions of the queries, written against views named after the input tables.

A definition may reference others by name, declaring them in a ``-- uses: a, b`` comment line.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def defined_queries() -> list[str]:
    """List the queries with a SQL definition, excluding underscore-prefixed shared subqueries."""
    return [name for name in _SQL_FILES if not name.startswith("_")]


def inline_dependencies(sql: str) -> str:
    """Return the statement with its transitive dependencies prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(query: str) -> None:
        lines = [
            line.removeprefix(_USES_DIRECTIVE)
            for line in query.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ]
        for name in " ".join(lines).replace(",", " ").split():
            if name not in dependencies:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    ctes = [f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def load_definition(name: str) -> str:
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))
