"""Build and maintain a star-schema warehouse with PySpark."""

from starkeep.errors import ConstraintError, StoreError, WatermarkError
from starkeep.schema import Dimension, Partitioning, Table
from starkeep.session import build_session
from starkeep.sources.store import Store

__all__ = [
    "ConstraintError",
    "Dimension",
    "Partitioning",
    "Store",
    "StoreError",
    "Table",
    "WatermarkError",
    "build_session",
]
