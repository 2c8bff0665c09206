"""DuckDB statements of what jobs return, over the same tables registered as views under their names.

Each ``<query>.sql`` states the result of the job of the same name with its default parameters; the test
suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The statement of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
