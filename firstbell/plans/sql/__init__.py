"""Reference queries in plain DuckDB SQL over the input tables. The tests compare each job's output with its query.

``NAME.sql`` defines the result ``NAME``. A first line such as ``-- uses: listed_offerings`` declares dependencies on
other queries, which are included as CTEs.
"""

from importlib.resources import files

_DEPENDENCY_DIRECTIVE = "-- uses:"


def has_query(name: str) -> bool:
    return (files(__name__) / f"{name}.sql").is_file()


def load_query(name: str) -> str:
    """Return a self-contained query for the named result, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_DEPENDENCY_DIRECTIVE).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
