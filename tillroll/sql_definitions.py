"""Reference definitions of each query in plain DuckDB SQL.

Every deterministic query has a ``<query name>.sql`` file next to its code. The SQL favours
clarity over scale, and the tests compare the Spark job's output against it. A first line such as
``-- uses: clean_order_lines`` declares dependencies on other definitions, included as CTEs.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_definition(name: str) -> str | None:
    """Return self-contained SQL over the input tables, or None if the query has no definition."""
    sql_files = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
    if name not in sql_files:
        return None
    definitions: dict[str, str] = {}

    def add_with_dependencies(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_with_dependencies(dependency.strip())
        definitions.setdefault(query_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in definitions.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
