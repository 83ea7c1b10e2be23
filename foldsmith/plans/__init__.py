"""Predefined jobs that run on a directory of input tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write files take an
`out_dir`, which defaults to a new directory in the cluster's shared storage. Where a job can be
expressed in SQL, `sql/<job>.sql` holds the equivalent DuckDB query as an independent check.
"""

from __future__ import annotations

import re
from importlib import resources


def load_equivalent_sql(job_name: str) -> str:
    """Load a job's SQL, expanding each `{name}` placeholder to the `sql/common/<name>` subquery."""
    template = (resources.files(__name__) / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"({load_equivalent_sql(f'common/{match[1]}')})",
        template,
    )


def list_jobs_with_sql() -> list[str]:
    """Return the names of the jobs supported by `load_equivalent_sql`."""
    files = (resources.files(__name__) / "sql").iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )
