"""Loanloom: Spark jobs for the daily data pipelines of a savings-and-loan business.

``loanloom.jobs`` lists the entry points, and ``python -m loanloom`` runs them.
"""

from loanloom.session import build_session
from loanloom.settings import Settings
from loanloom.sources.store import Store

__all__ = ["Settings", "Store", "build_session"]
