"""Which data file holds each row.

``input_file_name()`` is empty after a shuffle and fails after a join of two
scans; the hidden ``_metadata`` column is resolved at the scan, so the name
survives whatever runs after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_source_file(df: DataFrame, column: str = "filename", full_path: bool = False) -> DataFrame:
    """Add the data file of each row: its last path segment, or the whole path."""
    path = F.col("_metadata.file_path")
    value = path if full_path else F.element_at(F.split(path, "/"), -1)
    return df.withColumn(column, value)
