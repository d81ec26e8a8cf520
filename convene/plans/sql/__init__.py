"""Reference SQL for jobs whose result can be stated in SQL, one file per job named after it.

Each file runs in DuckDB over the raw tables registered as views under their
names; tests compare the job's result with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))


def sql_for(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
