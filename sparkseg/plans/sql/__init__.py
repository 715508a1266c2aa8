"""Plain SQL statements of what the jobs in ``sparkseg.plans`` return.

Each ``NAME.sql`` file states the result of the job ``NAME`` as one SQL
query over the dataset's tables, registered as views under their table
names. The statements are written for DuckDB and compute pixel results
pixel by pixel, the slow obvious way, so they are an independent check of
the distributed interval algebra the jobs use; they are not used by the jobs.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).parent


def names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in FOLDER.glob("*.sql"))


def load(name: str) -> str:
    """The SQL statement of job ``name``."""
    return (FOLDER / f"{name}.sql").read_text()
