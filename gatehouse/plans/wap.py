"""Write-audit-publish of one change batch.

``stage_and_audit`` forks a fresh branch of main, refuses an ambiguous merge
before writing anything, upserts the batch into the branch's table (one new
Parquet directory), and audits the *written* staged table with a suite.
``finish`` publishes a branch whose audit passed and drops it either way, so
main only ever moves to data that was audited.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gatehouse.catalog.warehouse import MAIN, Warehouse
from gatehouse.operators.audit import Suite, audit
from gatehouse.operators.merge import ambiguous_keys, conform, upsert

PUBLISHED = "published"
REJECTED = "rejected"
MERGE_FAILED = "merge_failed"
STAGED = "staged"


@dataclass
class StageResult:
    branch: str
    batch_rows: int
    outcome: str  # STAGED or MERGE_FAILED
    ambiguous_keys: int = 0
    ambiguous_target_rows: int = 0
    staged_location: str | None = None
    staged_rows: int | None = None
    inserted_rows: int | None = None
    updated_rows: int | None = None
    changed_rows: int | None = None
    removed_rows: int | None = None
    report: list = field(default_factory=list)

    @property
    def failed_checks(self) -> int | None:
        if self.outcome == MERGE_FAILED:
            return None
        return sum(1 for r in self.report if not r["success"])

    @property
    def passed(self) -> bool:
        return self.outcome == STAGED and self.failed_checks == 0


def broadcast_fits(spark, rows: int, approx_bytes: int) -> bool:
    """Whether a batch of measured size may be broadcast to every task (``spark.sql.autoBroadcastJoinThreshold``)."""
    limit = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760"))
    limit_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(limit) if limit != "-1" else -1
    return 0 <= approx_bytes <= limit_bytes and limit_bytes > 0 and rows >= 0


def measure_batch(batch: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of a batch in one aggregation."""
    width = [F.coalesce(F.octet_length(F.col(f.name).cast("string")), F.lit(0)) for f in batch.schema.fields]
    row = batch.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(sum(width[1:], width[0]) + F.lit(16)).alias("bytes"),
    ).collect()[0]
    return int(row["rows"]), int(row["bytes"] or 0)


def stage_and_audit(
    wh: Warehouse,
    table: str,
    batch: DataFrame,
    branch: str,
    keys: list[str],
    suite: Suite,
    *,
    batch_rows: int | None = None,
    batch_bytes: int | None = None,
    replace_branch: bool = True,
    fork_from: str = MAIN,
    may_be_ambiguous: bool = True,
    main_passed: bool = False,
    removed: DataFrame | None = None,
) -> StageResult:
    """Stage ``batch`` on a new branch ``branch`` and audit the written table.

    An existing branch of that name (left by a stopped run) is dropped first
    when ``replace_branch`` is set, so a rerun never inherits staged rows;
    otherwise it is an error. The branch is left in place.

    ``main_passed`` says the forked table is a version that passed ``suite``
    (every published version did). An upsert only gives rows values taken
    from the batch, so a value outside the batch still occurs at most once,
    and the uniqueness checks then group only the written rows that hold a
    batch value; the report is the same as a full audit's.

    ``removed`` holds distinct non-null keys whose rows are deleted after the
    upsert and before the audit, rows that the batch just wrote included.
    """
    if wh.branch_exists(branch):
        if not replace_branch:
            raise ValueError(f"branch {branch!r} already exists")
        wh.discard(branch)
    wh.create_branch(branch, fork_from)
    target = wh.read(table, branch)
    batch = conform(batch, target.schema)
    if batch_rows is None or batch_bytes is None:
        batch_rows, batch_bytes = measure_batch(batch)
    small = broadcast_fits(wh.spark, batch_rows, batch_bytes)

    # A batch known to repeat no key (``may_be_ambiguous=False``) cannot be ambiguous.
    if may_be_ambiguous:
        amb = ambiguous_keys(target, batch, keys, broadcast_batch=small).agg(
            F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("target_rows"), F.lit(0)).alias("t")
        ).collect()[0]
        if amb["n"]:
            return StageResult(branch, batch_rows, MERGE_FAILED, int(amb["n"]), int(amb["t"]))

    obs = Observation("upsert")
    bucketing = wh.buckets.get(table)
    staged = upsert(target, batch, keys, broadcast_batch=small, with_outcome=True,
                    insert_partitions=bucketing[0] if bucketing else None)
    gone = F.lit(False)
    if removed is not None:
        staged = staged.join(removed.select(*keys, F.lit(True).alias("__removed")), keys, "left")
        gone = F.coalesce("__removed", gone)
    staged = staged.select(*target.columns, "__outcome", gone.alias("__gone")).observe(
        obs,
        F.count_if(~F.col("__gone")).alias("rows"),
        F.count_if("__gone").alias("removed"),
        F.count_if(F.col("__outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("__outcome").isin("changed", "same")).alias("updated"),
        F.count_if(F.col("__outcome") == "changed").alias("changed"),
    )
    staged = staged.where(~F.col("__gone")).select(*target.columns)
    location = wh.write(table, staged, branch)
    metrics = obs.get
    touched = {c: batch for c in batch.columns} if main_passed else None
    staged_table = wh.read(table, branch)
    report = [r.asDict() for r in audit(staged_table, suite, touched, broadcast_touched=small).collect()]
    report.sort(key=lambda r: r["check_index"])
    return StageResult(
        branch,
        batch_rows,
        STAGED,
        staged_location=location,
        staged_rows=int(metrics["rows"]),
        inserted_rows=int(metrics["inserted"]),
        updated_rows=int(metrics["updated"]),
        changed_rows=int(metrics["changed"]),
        removed_rows=int(metrics["removed"]),
        report=report,
    )


def finish(wh: Warehouse, result: StageResult, into: str = MAIN) -> str:
    """Publish a passing branch, then drop the branch; returns the outcome."""
    if result.outcome == MERGE_FAILED:
        outcome = MERGE_FAILED
    elif result.passed:
        wh.publish(result.branch, into)
        outcome = PUBLISHED
    else:
        outcome = REJECTED
    if wh.branch_exists(result.branch):
        wh.discard(result.branch)
    return outcome


def write_audit_publish(
    wh: Warehouse, table: str, batch: DataFrame, branch: str, keys: list[str], suite: Suite
) -> tuple[str, StageResult]:
    """Stage, audit, and publish only on a clean audit; the branch is removed."""
    result = stage_and_audit(wh, table, batch, branch, keys, suite)
    return finish(wh, result), result
