"""Reference SQL of the batch reports, written for DuckDB over the same tables.

Each file computes one report with the default windows (10 s panes, 60 s
horizons) using window-function ranking instead of ``max_by``, so tests can
check the Spark plans against an independent formulation. Times are read as
``epoch_us(ts)`` and divided exactly; ``epoch_ms`` would round.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
