"""DuckDB SQL that states what a report returns, kept beside the reports it checks.

Each ``sql/<name>.sql`` file reads the tables as views named after them (``install_postbacks``,
``log_records``, ...) and returns the same columns as the report of the same name.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the reports that have reference SQL."""
    folder = resources.files("keelson.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The SQL text of one report (comment lines included)."""
    return resources.files("keelson.plans").joinpath("sql", f"{name}.sql").read_text()
