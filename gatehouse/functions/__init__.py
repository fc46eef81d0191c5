"""Column expressions used across the library (all built-in Spark functions)."""

from gatehouse.functions.columns import (
    branch_for_day,
    cut_cell,
    null_safe_equal,
    normalized_tax_id,
    strict_long,
)

__all__ = ["branch_for_day", "cut_cell", "null_safe_equal", "normalized_tax_id", "strict_long"]
