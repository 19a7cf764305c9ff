"""Plain SQL reference implementations of the queries, which the tests run on DuckDB.

Each statement is stored as ``sql/<name>.sql`` in its query's package and reads the staging tables by name.
Its first line may declare dependencies on other statements or tables, with optional aliases::

    -- uses: raw_sales = staging_sales, cleansing_rules

The statements are written to be obviously correct on small data, not to be fast.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named statement, prepending its dependencies as common table expressions."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    first_line, _, body = sql.partition("\n")
    if not first_line.startswith(_USES_DIRECTIVE):
        return sql
    ctes = []
    for dependency in (
        first_line.removeprefix(_USES_DIRECTIVE).replace(" ", "").split(",")
    ):
        alias = dependency.split("=")[0]
        source = dependency.split("=")[-1]
        ctes.append(
            f"{alias} AS (\n{load_plain_sql(source) if has_plain_sql(source) else f'FROM {source}'})"
        )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})\n"
