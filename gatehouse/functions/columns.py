"""Column expressions. Each returns a ``Column`` built from built-in functions,
so it stays inside whole-stage code generation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Branch names derived from a batch day look like customer_update_20240131.
BRANCH_PREFIX = "customer_update_"
# Branch names the catalog accepts: lower-case ASCII letters, digits and underscores.
BRANCH_NAME_PATTERN = "^[a-z0-9_]+$"


def branch_for_day(day: Column, prefix: str = BRANCH_PREFIX) -> Column:
    """Canonical branch name of a batch day: prefix + yyyyMMdd (null day -> null)."""
    return F.concat(F.lit(prefix), F.date_format(day, "yyyyMMdd"))


def cut_cell(value: Column, width: int = 20) -> Column:
    """Cut a string longer than ``width`` code points to ``width - 3`` plus '...'."""
    return F.when(
        F.char_length(value) > width,
        F.concat(F.substring(value, 1, width - 3), F.lit("...")),
    ).otherwise(value)


def normalized_tax_id(value: Column) -> Column:
    """Tax number without white space or hyphens, ASCII letters upper-cased."""
    stripped = F.regexp_replace(value, r"(?U)[\s-]", "")
    return F.translate(stripped, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def strict_long(text: Column) -> Column:
    """Parse '[+]digits' (ASCII, surrounding spaces/tabs allowed) into a bigint.

    Anything else, and values outside the signed 64-bit range, give null.
    """
    trimmed = F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")
    return F.when(trimmed.rlike(r"^\+?[0-9]+\z"), trimmed.try_cast("bigint"))


def null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    """True when every pair of columns is equal, treating two nulls as equal."""
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left, right)])
