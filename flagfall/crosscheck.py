"""Reference DuckDB SQL for validating query results on data that fits on one machine.

Each statement is a ``.sql`` file next to the code it validates. A ``-- uses:`` directive lists the other statements
it depends on and reads as tables. The archive's source tables must be registered as views.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def statement(name: str, **overrides: str) -> str:
    """Build the named statement with its dependencies as CTEs.

    An override such as ``records="bronze_scan"`` substitutes the ``bronze_scan`` statement for ``records``.
    """
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        (path,) = Path(__file__).parent.glob(f"*/{overrides.get(table, table)}.sql")
        sql = path.read_text(encoding="utf-8")
        dependency_lists = (
            line.removeprefix(_USES_DIRECTIVE).split(",")
            for line in sql.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        for dependency in (
            entry.strip() for entries in dependency_lists for entry in entries
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[table] = f"{table} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
