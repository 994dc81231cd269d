"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each statement lives in a ``sql`` folder next to the corresponding code, and the tests compare their results. A first
line of the form ``-- uses: a, b`` declares dependencies on other statements, which are referenced as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_PACKAGE_DIR = Path(__file__).parent


def find_sql_files(*extra_roots: Path) -> dict[str, Path]:
    """Return the paths of the SQL files under this package and ``extra_roots``, keyed by file stem."""
    return {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_roots)
        for path in sorted(root.rglob("*.sql"))
    }


def build_sql_query(name: str, *extra_roots: Path) -> str:
    """Build a self-contained query over the raw tables, with all its dependencies included as CTEs."""
    sql_files = find_sql_files(*extra_roots)
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        cte_bodies.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{table} AS (\n{body})" for table, body in cte_bodies.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
