"""Reference implementations of the queries in DuckDB SQL, used to verify their results independently.

Each SQL file references the input tables by name. A file that starts with `-- uses: a, b` can also reference the
results of `a.sql` and `b.sql` as `a` and `b`.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def load_sql(name: str) -> str:
    """Load the named SQL file and its dependencies as a single statement."""
    return with_dependencies(list_sql_files()[name].read_text(encoding="utf-8"))


def with_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of `sql` as common table expressions."""
    sql_files, dependencies = list_sql_files(), {}

    def resolve_dependencies(query: str) -> None:
        header = query.partition("\n")[0]
        for name in (
            header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if header.startswith(_USES_DIRECTIVE)
            else ()
        ):
            if name not in dependencies:
                body = sql_files[name].read_text(encoding="utf-8")
                resolve_dependencies(body)
                dependencies[name] = body

    resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"
