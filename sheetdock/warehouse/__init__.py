"""Tables written by load jobs: staging, target, landing, archive and audit."""

from sheetdock.warehouse.catalog import Warehouse

__all__ = ["Warehouse"]
