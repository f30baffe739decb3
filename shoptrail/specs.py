"""Reference SQL that specifies each query's expected result, in DuckDB's dialect.

Each spec is in the ``sql`` directory next to its query. Specs are written for clarity, with per-user
windows and self-joins that would not scale, and the tests validate the Spark jobs against them.
"""

from importlib import resources


def _read(*parts: str) -> str:
    return resources.files("shoptrail").joinpath(*parts).read_text(encoding="utf-8")


def with_definitions(statement: str) -> str:
    """Prepend the shared CTEs from ``definitions.sql`` so the statement can reference them."""
    return f"{_read('definitions.sql')}SELECT * FROM (\n{statement}\n)"


def load_spec_sql(package: str, name: str) -> str:
    """Load ``<package>/sql/<name>.sql``, ready to run against views of the input tables."""
    return with_definitions(_read(package, "sql", f"{name}.sql"))
