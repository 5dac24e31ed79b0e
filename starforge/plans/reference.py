"""Reference SQL for jobs: each ``<job>.sql`` beside the plans states the job's result in DuckDB SQL.

The SQL reads the project tables registered as views under their own names.
Tests run it next to the Spark job and compare the rows.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
