"""gatehouse: write-audit-publish for Spark tables.

Changes are upserted onto an isolated branch of a table, the staged table is
audited with a declarative suite of data-quality checks, and only a table that
passes is published; a failing branch is discarded whole. Every step is a plain
DataFrame plan over Parquet and Spark's own catalog.
"""

from gatehouse.catalog.warehouse import BranchError, PublishConflict, Warehouse
from gatehouse.operators.audit import (
    ColumnsMatch,
    NotNull,
    Suite,
    Unique,
    audit,
    failures,
    verdict,
)
from gatehouse.operators.merge import (
    AmbiguousMergeError,
    ambiguous_keys,
    conform,
    insert_unmatched,
    upsert,
    update_matched,
)

__all__ = [
    "AmbiguousMergeError",
    "BranchError",
    "ColumnsMatch",
    "NotNull",
    "PublishConflict",
    "Suite",
    "Unique",
    "Warehouse",
    "ambiguous_keys",
    "audit",
    "conform",
    "failures",
    "insert_unmatched",
    "update_matched",
    "upsert",
    "verdict",
]
