"""Reference SQL (DuckDB dialect) that states what some reports return.

Each ``.sql`` file in ``plans/sql`` is one query over the raw tables, or over
``fact_sales`` / other derived tables defined by their own files.  ``sql_for``
inlines those derived tables as common table expressions so the result runs
on DuckDB with only the raw tables registered as views.  Tests compare the
Spark jobs with these statements on small drops.
"""

from __future__ import annotations

import re
from importlib import resources

# Derived tables that report statements may name, in dependency order.
DERIVED = [
    "fact_sales",
    "cur_orders_view",
    "fact_orders",
    "events_clean",
    "sessions_view",
    "shopper_history_view",
    "price_history_view",
]


def _read(name: str) -> str:
    return resources.files("shoplake.plans").joinpath("sql", f"{name}.sql").read_text()


def _strip_comments(sql: str) -> str:
    return "\n".join(
        line for line in sql.splitlines() if not line.lstrip().startswith("--")
    ).strip()


def available() -> list[str]:
    folder = resources.files("shoplake.plans").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in DERIVED]


def sql_for(name: str) -> str:
    """Standalone DuckDB statement for query ``name``."""
    body = _strip_comments(_read(name))
    needed: list[str] = []

    def visit(text: str) -> None:
        for d in DERIVED:
            if d not in needed and re.search(rf"\b{d}\b", text):
                visit(_strip_comments(_read(d)))
                needed.append(d)

    visit(body)
    if not needed:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip_comments(_read(d))}\n)" for d in needed)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
