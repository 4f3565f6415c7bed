"""Independent DuckDB SQL reference implementations of selected jobs, for comparison in tests."""

from __future__ import annotations

from pathlib import Path


def load_query(job_name: str) -> str:
    """Read a job's reference query from `<job_name>.sql`."""
    return Path(__file__).with_name(f"{job_name}.sql").read_text(encoding="utf-8")
