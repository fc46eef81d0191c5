"""Branch catalog: staging namespaces over external Parquet tables."""

from gatehouse.catalog.warehouse import MAIN, BranchError, PublishConflict, Warehouse

__all__ = ["MAIN", "BranchError", "PublishConflict", "Warehouse"]
