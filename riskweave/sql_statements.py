"""Reference implementations of the jobs in plain DuckDB SQL, used by tests and audits to cross-check results.

Each file in ``plans/sql`` and ``streaming/sql`` is one SELECT over the input tables, named for what
it computes. A first line ``-- uses: a, b`` includes other files as CTEs under their own names,
and ``a AS b`` in that line substitutes file ``a`` for ``b`` throughout. No job runs this SQL.
"""

from importlib.resources import files

_SQL_FOLDERS = ("plans/sql", "streaming/sql")
_USES_DIRECTIVE = "-- uses:"


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(source: str, alias: str = "") -> None:
        if (alias or source) in ctes:
            return
        sql = _read(source)
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_cte(*dependency.strip().split(" AS "))
        ctes[alias or source] = sql

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _read(name: str) -> str:
    for folder in _SQL_FOLDERS:
        file = files(__package__).joinpath(f"{folder}/{name}.sql")
        if file.is_file():
            return file.read_text(encoding="utf-8")
    raise FileNotFoundError(f"There is no SQL statement called {name}.")
