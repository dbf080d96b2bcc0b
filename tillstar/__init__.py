"""Spark jobs that build a retail star schema and its reports from raw landing data."""

from tillstar.measures.evaluate import evaluate
from tillstar.model.star import open_star
from tillstar.plans.incremental import apply_new_loads
from tillstar.plans.refresh import refresh
from tillstar.session import build_session
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import Warehouse

__all__ = [
    "Landing",
    "Warehouse",
    "apply_new_loads",
    "build_session",
    "evaluate",
    "open_star",
    "refresh",
]
__version__ = "0.1.0"
