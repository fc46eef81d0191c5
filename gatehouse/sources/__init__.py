"""Readers for the input tables and the row-to-file lineage of a scan."""

from gatehouse.sources.lineage import with_source_file
from gatehouse.sources.tables import CUSTOMER_SCHEMA, read_table

__all__ = ["CUSTOMER_SCHEMA", "read_table", "with_source_file"]
