"""Reference SQL definitions of the queries.

Each file defines a query's expected result in simple DuckDB SQL that is not optimized for scale.
They document the metrics, and the tests validate the Spark plans against them.
"""

from importlib.resources import files

_PACKAGES = ("plans", "jobs", "streaming")


def get_sql_definitions() -> dict[str, str]:
    """Return the reference SQL for every query with a single exact result, keyed by query name."""
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in sorted((files("marketlens") / package / "sql").iterdir(), key=str)
    }
