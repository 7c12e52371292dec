"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it restates and reads the input tables as
views named ``store_item_days``, ``calendar_days``, ``week_prices`` and
``unit_feed``.  Tests run it next to the Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
