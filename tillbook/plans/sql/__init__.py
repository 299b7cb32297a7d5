"""DuckDB SQL reference implementations of the named queries, over views named after the input tables.

The statements share no logic with the Spark code, and the tests compare their results. A file's ``-- uses:`` header
lists its dependencies: the other statements and the shared definitions in ``views/`` that it selects from.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return self-contained SQL for a query or shared view, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    query_path = _SQL_DIR / f"{name}.sql"
    return (
        query_path if query_path.is_file() else _SQL_DIR / "views" / f"{name}.sql"
    ).read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = header[1].split(", ") if header else []
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]
