"""Declarative data-quality suites evaluated as Spark aggregations.

A suite is a name and an ordered list of checks. Three check types exist, named
as in the widely used expectation vocabulary:

* ``expect_table_columns_to_match_ordered_list`` (argument ``column_list``):
  the table's column names equal the list, in order, case-sensitively;
  unexpected count = positions, up to the longer list, where the names differ
  or one side has none;
* ``expect_column_values_to_not_be_null`` (argument ``column``): unexpected
  count = null rows;
* ``expect_column_values_to_be_unique`` (argument ``column``): unexpected count
  = rows whose non-null value occurs on at least two rows (nulls never count).

Every check runs even after another fails; a check on a missing column fails
with a null count instead of raising; an empty suite or an unknown check type
is refused, so a typo can never open the publish gate.

All row checks of a suite, and of several suites at once, cost one scan and
one shuffle: each row is exploded into a row-count marker plus one entry per
uniqueness check, partially aggregated by (check, value) map-side, then summed
into a single statistics row.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COLUMNS_MATCH = "expect_table_columns_to_match_ordered_list"
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
KNOWN_CHECKS = (COLUMNS_MATCH, NOT_NULL, UNIQUE)

REPORT_SCHEMA = (
    "suite string, check_index int, check_type string, column_name string, "
    "success boolean, row_count bigint, unexpected_count bigint"
)
VERDICT_SCHEMA = "suite string, evaluated bigint, failed bigint, success boolean"
FAILURE_SCHEMA = (
    "check_index int, check_type string, column_name string, bad_value string, occurrences bigint"
)


class SuiteError(ValueError):
    """A suite that must not be evaluated (empty, unknown check, missing argument)."""


@dataclass(frozen=True)
class ColumnsMatch:
    columns: tuple[str, ...]
    check_type: str = field(default=COLUMNS_MATCH, init=False)
    column: str | None = field(default=None, init=False)

    def position_mismatches(self, actual: list[str]) -> list[tuple[str | None, str | None]]:
        """(expected, found) for every position where the two lists differ."""
        width = max(len(self.columns), len(actual))
        pairs = []
        for i in range(width):
            exp = self.columns[i] if i < len(self.columns) else None
            got = actual[i] if i < len(actual) else None
            if exp != got:
                pairs.append((exp, got))
        return pairs


@dataclass(frozen=True)
class NotNull:
    column: str
    check_type: str = field(default=NOT_NULL, init=False)


@dataclass(frozen=True)
class Unique:
    column: str
    check_type: str = field(default=UNIQUE, init=False)


Check = ColumnsMatch | NotNull | Unique


@dataclass(frozen=True)
class Suite:
    name: str
    checks: tuple[Check, ...]

    @classmethod
    def from_spec(cls, spec: str | dict, name: str | None = None) -> "Suite":
        """Build a suite from its JSON spec (``expectation_suite_name``, ``expectations``)."""
        if isinstance(spec, str):
            try:
                spec = json.loads(spec)
            except ValueError as exc:
                raise SuiteError("bad_json") from exc
        if not isinstance(spec, dict):
            raise SuiteError("bad_json")
        items = spec.get("expectations") or []
        if not items:
            raise SuiteError("empty")
        checks: list[Check] = []
        for item in items:
            kind = item.get("expectation_type")
            kwargs = item.get("kwargs") or {}
            if kind not in KNOWN_CHECKS:
                raise SuiteError("unknown_check_type")
            if kind == COLUMNS_MATCH:
                if not isinstance(kwargs.get("column_list"), list):
                    raise SuiteError("missing_argument")
                checks.append(ColumnsMatch(tuple(kwargs["column_list"])))
            else:
                if kwargs.get("column") is None:
                    raise SuiteError("missing_argument")
                checks.append((NotNull if kind == NOT_NULL else Unique)(kwargs["column"]))
        return cls(name if name is not None else spec.get("expectation_suite_name"), tuple(checks))


# The standard gate of the customer table: layout, non-null key, unique tax number.
CUSTOMER_CORE = Suite(
    "customer_core",
    (
        ColumnsMatch(("id", "name", "surname", "tax_id")),
        NotNull("id"),
        Unique("tax_id"),
    ),
)
# The gate for merging double accounts.
ONE_ROW_PER_CUSTOMER = Suite("customer_keys", (NotNull("id"), Unique("id")))


def _stat_names(checks: list[Check], columns: list[str]):
    """Distinct row checks on present columns, with the stats column naming each."""
    not_null = sorted({c.column for c in checks if isinstance(c, NotNull) and c.column in columns})
    unique = sorted({c.column for c in checks if isinstance(c, Unique) and c.column in columns})
    return not_null, unique


def check_stats(
    df: DataFrame, not_null: list[str], unique: list[str], touched: dict[str, DataFrame] | None = None
) -> DataFrame:
    """One-row DataFrame: ``row_count``, ``nulls_<i>`` per not-null column and
    ``dups_<k>`` per unique column (rows whose non-null value repeats).

    One scan and one shuffle for any number of checks. Unique columns of
    different types are compared as their string form.

    ``touched`` may be given for a table derived from one without repeated
    values by changing only rows that now hold a value of ``touched[column]``;
    it must be small enough to broadcast. Other values still occur at most
    once, so only rows with a touched value are grouped, and the shuffle is
    bounded by the change. Row and null counts read every row either way.
    """
    types = {df.schema[c].dataType for c in unique}
    vtype: T.DataType = types.pop() if len(types) == 1 else T.StringType()
    nulls = [F.col(f"`{c}`").isNull().cast("long").alias(f"n{i}") for i, c in enumerate(not_null)]
    zeros = [F.lit(0).cast("long").alias(f"n{i}") for i in range(len(not_null))]
    marker = F.struct(F.lit(-1).alias("k"), F.lit(None).cast(vtype).alias("v"), *nulls)
    entries = [
        F.struct(F.lit(k).alias("k"), F.col(f"`{c}`").cast(vtype).alias("v"), *zeros)
        for k, c in enumerate(unique)
    ]
    stacked = df.select(F.explode(F.array(marker, *entries)).alias("e")).select("e.*")
    if unique:
        stacked = stacked.where((F.col("k") == -1) | F.col("v").isNotNull())
    if unique and touched is not None:
        wanted = df.sparkSession.range(1).select(F.lit(-1).alias("tk"), F.lit(None).cast(vtype).alias("tv"))
        for k, c in enumerate(unique):
            wanted = wanted.unionByName(touched[c].select(F.lit(k).alias("tk"), F.col(f"`{c}`").cast(vtype).alias("tv")))
        same = (F.col("k") == F.col("tk")) & F.col("v").eqNullSafe(F.col("tv"))
        stacked = stacked.join(F.broadcast(wanted), same, "left_semi")
    grouped = stacked.groupBy("k", "v").agg(
        F.count(F.lit(1)).alias("c"), *[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(not_null))]
    )
    marker_row = F.col("k") == -1
    return grouped.agg(
        F.coalesce(F.sum(F.when(marker_row, F.col("c"))), F.lit(0)).cast("bigint").alias("row_count"),
        *[
            F.coalesce(F.sum(F.when(marker_row, F.col(f"n{i}"))), F.lit(0)).cast("bigint").alias(f"nulls_{i}")
            for i in range(len(not_null))
        ],
        *[
            F.coalesce(F.sum(F.when((F.col("k") == k) & (F.col("c") > 1), F.col("c"))), F.lit(0))
            .cast("bigint")
            .alias(f"dups_{k}")
            for k in range(len(unique))
        ],
    )


def _check_row(check: Check, columns: list[str], not_null: list[str], unique: list[str]) -> tuple[Column, Column]:
    """(unexpected count, column name) expressions for one check over the stats row."""
    if isinstance(check, ColumnsMatch):
        return F.lit(len(check.position_mismatches(columns))).cast("bigint"), F.lit(None).cast("string")
    if check.column not in columns:
        return F.lit(None).cast("bigint"), F.lit(check.column)
    if isinstance(check, NotNull):
        return F.col(f"nulls_{not_null.index(check.column)}"), F.lit(check.column)
    return F.col(f"dups_{unique.index(check.column)}"), F.lit(check.column)


def audit_many(
    df: DataFrame,
    suites: list[tuple[dict, Suite]],
    touched: dict[str, DataFrame] | None = None,
    broadcast_touched: bool = False,
) -> DataFrame:
    """Evaluate several suites over one table in a single job.

    ``suites`` pairs each suite with literal columns to prepend to its rows
    (for example ``{"suite": ..., "version": ...}``). Rows: the literal
    columns, then check_index, check_type, column_name, success, row_count,
    unexpected_count.

    ``touched`` (see :func:`check_stats`) may be given when the table was
    derived from one that passed every uniqueness check by changing only rows
    that now hold a touched value; the result is the same. It is used if
    ``broadcast_touched`` says that its size was checked.
    """
    for _, suite in suites:
        if not suite.checks:
            raise SuiteError(f"suite {suite.name!r} has no checks")
        for check in suite.checks:
            if check.check_type not in KNOWN_CHECKS:
                raise SuiteError(f"unknown check type {check.check_type!r}")
    columns = df.columns
    all_checks = [c for _, s in suites for c in s.checks]
    not_null, unique = _stat_names(all_checks, columns)
    stats = check_stats(df, not_null, unique, touched if broadcast_touched else None)
    rows = []
    for extra, suite in suites:
        for index, check in enumerate(suite.checks):
            unexpected, column_name = _check_row(check, columns, not_null, unique)
            rows.append(
                F.struct(
                    *[F.lit(v).alias(k) for k, v in extra.items()],
                    F.lit(index).alias("check_index"),
                    F.lit(check.check_type).alias("check_type"),
                    column_name.alias("column_name"),
                    F.coalesce(unexpected == 0, F.lit(False)).alias("success"),
                    F.col("row_count"),
                    unexpected.alias("unexpected_count"),
                )
            )
    return stats.select(F.inline(F.array(*rows)))


def audit(
    df: DataFrame,
    suite: Suite,
    touched: dict[str, DataFrame] | None = None,
    broadcast_touched: bool = False,
) -> DataFrame:
    """Report one row per check of ``suite`` over the whole of ``df``."""
    return audit_many(df, [({"suite": suite.name}, suite)], touched, broadcast_touched)


def verdict(report: DataFrame) -> DataFrame:
    """Count failed checks per suite; a suite passes only when none failed."""
    return report.groupBy("suite").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count_if(~F.col("success")).alias("failed"),
        F.bool_and("success").alias("success"),
    )


def failures(df: DataFrame, suite: Suite) -> DataFrame:
    """Offending values of every failing check, with their row counts.

    Column check: one row per differing position (expected name in
    column_name, found name in bad_value, occurrences 1). Not-null: one row
    with a null bad_value and the null-row count. Unique: one row per repeated
    non-null value. A check on a missing column gives one row with null
    bad_value and occurrences.
    """
    spark = df.sparkSession
    columns = df.columns
    parts: list[DataFrame] = []
    literal_rows = []
    for index, check in enumerate(suite.checks):
        if isinstance(check, ColumnsMatch):
            for exp, got in check.position_mismatches(columns):
                literal_rows.append((index, check.check_type, exp, got, 1))
        elif check.column not in columns:
            literal_rows.append((index, check.check_type, check.column, None, None))
        elif isinstance(check, NotNull):
            parts.append(
                df.where(F.col(f"`{check.column}`").isNull())
                .groupBy()
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 0)
                .select(
                    F.lit(index).alias("check_index"),
                    F.lit(check.check_type).alias("check_type"),
                    F.lit(check.column).alias("column_name"),
                    F.lit(None).cast("string").alias("bad_value"),
                    "occurrences",
                )
            )
        else:
            value = F.col(f"`{check.column}`")
            parts.append(
                df.where(value.isNotNull())
                .groupBy(value.alias("__v"))
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(
                    F.lit(index).alias("check_index"),
                    F.lit(check.check_type).alias("check_type"),
                    F.lit(check.column).alias("column_name"),
                    F.col("__v").cast("string").alias("bad_value"),
                    "occurrences",
                )
            )
    if literal_rows:
        parts.append(spark.createDataFrame(literal_rows, FAILURE_SCHEMA))
    if not parts:
        return spark.createDataFrame([], FAILURE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        F.col("check_index").cast("int"),
        "check_type",
        "column_name",
        "bad_value",
        F.col("occurrences").cast("bigint"),
    )


# --- suites registered as data -------------------------------------------------------

_SPEC_SCHEMA = (
    "expectation_suite_name string, "
    "expectations array<struct<expectation_type: string, "
    "kwargs: struct<column: string, column_list: array<string>>>>"
)


def validate_specs(registered: DataFrame) -> DataFrame:
    """Validate registered suite specs (columns suite_name, version, spec).

    One row per distinct (suite_name, version, spec): checks (number of
    expectations; null if spec is not a JSON object), valid, problem (null if
    valid, else the first of 'bad_json', 'empty', 'unknown_check_type',
    'missing_argument', 'name_mismatch'), plus ``parsed`` (the spec as a
    struct) and ``usable`` (valid apart from the name check).
    """
    rows = registered.select("suite_name", "version", "spec").distinct()
    # Alone in an array, the text must be one whole value with nothing after it.
    whole = F.json_array_length(F.concat(F.lit("["), "spec", F.lit("]"))) == 1
    is_object = F.json_object_keys("spec").isNotNull() & F.coalesce(whole, F.lit(False))
    parsed = F.when(is_object, F.from_json("spec", _SPEC_SCHEMA))
    rows = rows.withColumn("parsed", parsed)
    items = F.col("parsed.expectations")
    checks = F.when(is_object, F.when(items.isNull(), 0).otherwise(F.size(items)))
    unknown = F.exists(items, lambda e: ~F.coalesce(e["expectation_type"].isin(*KNOWN_CHECKS), F.lit(False)))
    missing = F.exists(
        items,
        lambda e: F.when(e["expectation_type"] == COLUMNS_MATCH, e["kwargs"]["column_list"].isNull())
        .otherwise(e["kwargs"]["column"].isNull()),
    )
    name_ok = F.col("parsed.expectation_suite_name").eqNullSafe(F.col("suite_name"))
    problem = (
        F.when(~is_object | F.col("spec").isNull(), F.lit("bad_json"))
        .when(checks == 0, F.lit("empty"))
        .when(unknown, F.lit("unknown_check_type"))
        .when(missing, F.lit("missing_argument"))
        .when(~name_ok, F.lit("name_mismatch"))
    )
    return rows.select(
        "suite_name",
        "version",
        checks.cast("int").alias("checks"),
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        "parsed",
        (problem.isNull() | (problem == "name_mismatch")).alias("usable"),
    )


def suite_from_parsed(name: str, parsed) -> Suite:
    """Suite object from the ``parsed`` struct of :func:`validate_specs`."""
    checks: list[Check] = []
    for item in parsed["expectations"]:
        kind, kwargs = item["expectation_type"], item["kwargs"]
        if kind == COLUMNS_MATCH:
            checks.append(ColumnsMatch(tuple(kwargs["column_list"])))
        elif kind == NOT_NULL:
            checks.append(NotNull(kwargs["column"]))
        elif kind == UNIQUE:
            checks.append(Unique(kwargs["column"]))
        else:
            raise SuiteError(f"unknown check type {kind!r}")
    return Suite(name, tuple(checks))


def infer_suite(df: DataFrame) -> DataFrame:
    """Propose a suite the table already satisfies.

    Check 0 is the ordered column list (``expected`` = names joined by ',');
    then, per column in table order, a not-null check if it has no nulls and a
    unique check if no non-null value repeats. Atomic columns only are tested
    for uniqueness.
    """
    columns = df.columns
    atomic = [
        f.name for f in df.schema.fields
        if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
    ]
    stats = check_stats(df, columns, atomic)
    def proposal(kind: str, column: str | None, expected: str | None, holds: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("check_type"),
            F.lit(column).cast("string").alias("column_name"),
            F.lit(expected).cast("string").alias("expected"),
            holds.alias("holds"),
        )

    proposals = [proposal(COLUMNS_MATCH, None, ",".join(columns), F.lit(True))]
    for i, c in enumerate(columns):
        proposals.append(proposal(NOT_NULL, c, None, F.col(f"nulls_{i}") == 0))
        if c in atomic:
            proposals.append(proposal(UNIQUE, c, None, F.col(f"dups_{atomic.index(c)}") == 0))
    kept = F.filter(F.array(*proposals), lambda p: p["holds"])
    return stats.select(F.posexplode(kept).alias("check_index", "p")).select(
        F.col("check_index").cast("int"),
        F.col("p.check_type").alias("check_type"),
        F.col("p.column_name").alias("column_name"),
        F.col("p.expected").alias("expected"),
    )
