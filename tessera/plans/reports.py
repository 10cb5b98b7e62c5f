"""Side results of jobs: metrics, model summaries and paths, kept per job name.

Jobs return their main table as a DataFrame; figures that are not rows of
that table (a held-out accuracy, a total cost, an objective history) are
recorded here and logged, so callers can read them after the action ran.
"""

from __future__ import annotations

import logging

_LOG = logging.getLogger("tessera")
_REPORTS: dict[str, dict] = {}


def report(job: str, **figures) -> None:
    _REPORTS.setdefault(job, {}).update(figures)
    for name, value in figures.items():
        _LOG.info("%s %s = %s", job, name, value)


def reported(job: str) -> dict:
    """Figures recorded by ``job`` so far (empty if it has not run)."""
    return dict(_REPORTS.get(job, {}))
