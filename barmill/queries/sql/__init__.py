"""Reference implementations of the queries in plain DuckDB SQL.

``NAME.sql`` implements the query of that name and runs on views named after the dataset's tables.
The statements favour clarity over speed, and the tests compare the query results against them.
"""

import re
from importlib.resources import files

# Views in the ``shared`` directory: CTEs used by several statements, and exact baselines for
# validating estimates and models. Listed in dependency order: each may reference earlier ones.
SHARED_VIEWS = (
    "triaged_responses",
    "served_bars",
    "newest_served",
    "planned_ranges",
    "due_bars",
    "answered_bars",
    "converted_rows",
    "newest_staged",
    "rule_violations",
    "rows_per_load",
    "missing_trading_days",
    "stored_closes",
    "clean_days",
    "clean_closes",
    "day_returns",
    "exact_period_counts",
    "sector_month_volumes",
    "held_out_volatility",
    "risk_features",
    "timed_lines",
    "timed_runs",
    "run_ticker_outcomes",
)


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def prepend_shared_views(statement: str) -> str:
    """Make a statement self-contained by prepending the shared views it depends on as CTEs."""
    ctes: list[str] = []
    for name in reversed(SHARED_VIEWS):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS (\n{_read_sql_file(f'shared/{name}')})")
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def get_query_sql(query_name: str) -> str:
    """Return the self-contained reference SQL for a query."""
    return prepend_shared_views(_read_sql_file(query_name))
