"""Retail purchase analytics on Apache Spark: from raw exports to a star schema, reports and measures.

This package exports the entry points for end-to-end jobs. Individual steps, reports and models are in the subpackages.
"""

from tillstar.errors import DatabaseError, DataError, SetupError, TillstarError
from tillstar.measures.evaluation import evaluate
from tillstar.plans.etl import run_etl
from tillstar.plans.exploration import explore_exports
from tillstar.plans.maintenance import apply_pending
from tillstar.plans.publishing import (
    load_and_publish,
    publish_dashboard,
    publish_reports,
)
from tillstar.session import build_session
from tillstar.sources.catalog import run_sql
from tillstar.sources.tables import read_star
from tillstar.warehouse.star import Star
from tillstar.warehouse.versioned import open_warehouse

__version__ = "0.1.0"

__all__ = [
    "DataError",
    "DatabaseError",
    "SetupError",
    "Star",
    "TillstarError",
    "apply_pending",
    "build_session",
    "evaluate",
    "explore_exports",
    "load_and_publish",
    "open_warehouse",
    "publish_dashboard",
    "publish_reports",
    "read_star",
    "run_etl",
    "run_sql",
]
