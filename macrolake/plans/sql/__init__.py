"""Expected-result SQL (DuckDB dialect) stating what some jobs return, used to check them.

Each file is named after the job it describes and reads the stored tables
registered as views under their own names. Percentages are rounded with
integer arithmetic on values scaled to millionths, so the SQL states exact
results rather than inheriting double rounding.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
