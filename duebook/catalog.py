"""Job registry and the reference SQL used to test job results.

Most jobs have a ``sql/<job>.sql`` file in their package with an equivalent DuckDB query, written
for clarity rather than performance. These queries share the CTEs in ``plans/sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

AREAS = (
    "reports",
    "history",
    "credit",
    "matching",
    "audit",
    "partners",
    "closing",
    "publishing",
    "changes",
    "streaming",
    "learning",
    "drilldown",
)

# In dependency order: each CTE may reference those listed before it.
_SHARED_CTE_NAMES = (
    "changed_lines",
    "firms",
    "lines",
    "booked",
    "links",
    "payment_legs",
    "netted",
    "items",
    "aged",
    "report_rows",
    "standard_slice",
    "open_money",
    "invoices",
    "invoice_durations",
    "month_ends",
    "invoice_month_ends",
    "line_month_ends",
)


def jobs(area: str | None = None) -> dict[str, Job]:
    """Return jobs by name for one area or all areas. Each takes a session and a data directory."""
    jobs_by_name = {}
    for area_name in [area] if area else AREAS:
        module = import_module(f"duebook.{area_name}.jobs")
        for job_name, job in vars(module).items():
            if (
                inspect.isfunction(job)
                and job.__module__ == module.__name__
                and job_name[0] != "_"
            ):
                jobs_by_name[job_name] = job
    return jobs_by_name


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job with default arguments, or None if absent."""
    path = (
        resources.files(job.__module__.removesuffix(".jobs"))
        / "sql"
        / f"{job.__name__}.sql"
    )
    return (
        prepend_shared_ctes(path.read_text(encoding="utf-8"))
        if path.is_file()
        else None
    )


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that a query references, directly or transitively."""
    sql_dir = resources.files("duebook.plans") / "sql"
    ctes: list[str] = []
    for name in reversed(_SHARED_CTE_NAMES):
        if re.search(rf"\b(FROM|JOIN) {name}\b", " ".join([query, *ctes])):
            cte_sql = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
            ctes.insert(0, f"{name} AS (\n{cte_sql})")
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query})" if ctes else query
    )
