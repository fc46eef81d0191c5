"""Branch and write-audit-publish jobs on a catalog seeded with the published customer table.

Every job opens its own warehouse under the shared folder, publishes
``customer_snapshot`` as main's ``customer`` table, then performs the branch
operations it demonstrates and returns what the catalog reads back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.catalog.warehouse import MAIN, PublishConflict, Warehouse
from gatehouse.operators.audit import ONE_ROW_PER_CUSTOMER, audit, audit_many, failures
from gatehouse.operators.daywise import DayWise
from gatehouse.operators.merge import ambiguous_keys, require_unambiguous, upsert, upsert_diff
from gatehouse.plans import customer as C
from gatehouse.plans.dated_run import branch_name
from gatehouse.plans.wap import MERGE_FAILED, broadcast_fits, finish, measure_batch, stage_and_audit
from gatehouse.session import new_workspace
from gatehouse.sources.tables import CUSTOMER_SCHEMA, table_path


def seeded_warehouse(spark: SparkSession, folder: str, label: str) -> Warehouse:
    """A new warehouse whose main holds the published customer table: the snapshot's own files, not a copy."""
    wh = Warehouse(spark, new_workspace(spark, label))
    wh.repoint(C.TABLE, MAIN, table_path(folder, "customer_snapshot"), C.snapshot(spark, folder).schema)
    return wh


def _batch(spark, folder, day) -> DataFrame:
    return C.day_batch(C.changes(spark, folder), day)


def stage_upsert(wh: Warehouse, batch: DataFrame, branch: str, create: bool = True) -> None:
    """Upsert ``batch`` into ``branch``'s customer table; ambiguous batches write nothing."""
    if create:
        wh.create_branch(branch)
    target = wh.read(C.TABLE, branch)
    require_unambiguous(target, batch, C.KEYS)
    wh.write(C.TABLE, upsert(target, batch, C.KEYS), branch)


def _day(spark, folder, day, rule="first_mergeable") -> dt.date:
    return day or C.pick_day(spark, folder, rule)


def merge_double_accounts(wh: Warehouse, branch: str = "double_accounts") -> bool:
    """Reduce main's customer table to one row per id through the audit gate; returns whether that was published.

    The first row by tax_id, name and surname stays (ascending, nulls last), its
    values unchanged. Rows taken out are added to the table ``removed_accounts``,
    which is published with the customers or not at all.
    """
    wh.create_branch(branch)
    main = wh.read(C.TABLE, branch)
    order = [part for c in ("tax_id", "name", "surname") for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    first = main.groupBy("id").agg(F.min(F.struct(*order)).alias("first"), F.count("*").alias("accounts"))
    wh.write(C.TABLE, first.select("id", "first.name", "first.surname", "first.tax_id"), branch)
    staged = wh.read(C.TABLE, branch)

    double = first.where("accounts > 1").select(F.col("id").alias("double"))
    removed, stay = (t.join(double, t["id"].eqNullSafe(double["double"]), "left_semi") for t in (main, staged))
    removed = removed.exceptAll(stay)
    if wh.table_exists("removed_accounts", branch):
        removed = wh.read("removed_accounts", branch).unionByName(removed)
    wh.write("removed_accounts", removed, branch)

    report = audit_many(staged, [({"suite": s.name}, s) for s in (C.SUITE, ONE_ROW_PER_CUSTOMER)])
    passed = report.where("not success").isEmpty()
    if passed:
        wh.publish(branch)
    wh.discard(branch)
    return passed


def without_double_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Main's customer table after its double accounts were merged, or as it was if the audit failed."""
    wh = seeded_warehouse(spark, folder, "double-accounts")
    merge_double_accounts(wh)
    return wh.read(C.TABLE)


def created_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create main's customer table if absent, load the snapshot, create again: rows untouched."""
    wh = Warehouse(spark, new_workspace(spark, "create-table"))
    if not wh.create_table(C.TABLE, CUSTOMER_SCHEMA):
        raise RuntimeError("a fresh catalog already had the table")
    wh.load(C.TABLE, C.snapshot(spark, folder))
    if wh.create_table(C.TABLE, CUSTOMER_SCHEMA):
        raise RuntimeError("an existing table was created again")
    return wh.read(C.TABLE)


def default_ref_read(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Main read at the session's default branch while a branch holds day D staged."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "scan-default")
    stage_upsert(wh, _batch(spark, folder, day), branch_name(day))
    return wh.read(C.TABLE)


def branch_read(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """The customer table as branch customer_update_<D> sees it after staging day D."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "scan-branch")
    stage_upsert(wh, _batch(spark, folder, day), branch_name(day))
    return wh.read(C.TABLE, branch_name(day))


def branch_write_counts(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Row counts read back from main and from the branch day D was written to."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "write-branch")
    main_location = wh.location(C.TABLE)
    branch = branch_name(day)
    stage_upsert(wh, _batch(spark, folder, day), branch)
    if wh.location(C.TABLE) != main_location:
        raise RuntimeError("writing a branch moved main")
    main = wh.read(C.TABLE).groupBy().count().select(F.lit(MAIN).alias("ref"), F.col("count").alias("row_count"))
    staged = wh.read(C.TABLE, branch).groupBy().count().select(
        F.lit(branch).alias("ref"), F.col("count").alias("row_count"))
    return main.unionByName(staged)


def created_branch(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Fork a branch, stage day D on it, create it again: the staged rows remain."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "branch-create")
    branch = branch_name(day)
    wh.create_branch(branch)
    stage_upsert(wh, _batch(spark, folder, day), branch, create=False)
    if wh.create_branch(branch):
        raise RuntimeError("an existing branch was created again")
    return wh.read(C.TABLE, branch)


def published_branch(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Stage day D and publish it (twice; the second is a no-op). Returns main."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "branch-publish")
    branch = branch_name(day)
    stage_upsert(wh, _batch(spark, folder, day), branch)
    wh.publish(branch)
    if wh.publish(branch):
        raise RuntimeError("publishing twice moved a table")
    if not wh.branch_exists(branch):
        raise RuntimeError("publishing removed the branch")
    return wh.read(C.TABLE)


def discarded_branch(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Stage day D on a branch and discard it. Returns main."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "branch-discard")
    branch = branch_name(day)
    stage_upsert(wh, _batch(spark, folder, day), branch)
    wh.discard(branch)
    return wh.read(C.TABLE)


def branch_vs_main(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Rows a branch holding day D adds to and removes from main (multiset difference)."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "branch-diff")
    branch = branch_name(day)
    batch = _batch(spark, folder, day)
    stage_upsert(wh, batch, branch)
    return upsert_diff(wh.read(C.TABLE), wh.read(C.TABLE, branch), batch, C.KEYS)


def conflicting_publish(spark: SparkSession, folder: str,
                        first: dt.date | None = None, second: dt.date | None = None) -> DataFrame:
    """Two branches fork main; the first publishes, the second is refused. Returns main."""
    first = first or C.pick_day(spark, folder, "first_mergeable")
    second = second or C.pick_day(spark, folder, "second_mergeable")
    wh = seeded_warehouse(spark, folder, "publish-conflict")
    stage_upsert(wh, _batch(spark, folder, first), branch_name(first))
    stage_upsert(wh, _batch(spark, folder, second), branch_name(second))
    wh.publish(branch_name(first))
    try:
        wh.publish(branch_name(second))
    except PublishConflict:
        pass
    else:
        raise RuntimeError("a stale branch was published over a newer main")
    return wh.read(C.TABLE)


def multi_table_publish(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Publish a branch that changed two of three tables; only those move, together.

    Main holds ``customer``, ``customer_changes`` (the delivered rows applied
    so far) and ``customer_legacy`` (the legacy export). The branch upserts
    day D into ``customer`` and appends D's rows to ``customer_changes``.
    Returns, per table, whether the publish moved it and main's row count after.
    """
    from gatehouse.sources.tables import read_table

    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "multi-publish")
    feed = C.changes(spark, folder)
    wh.load("customer_changes", feed.where(F.col(C.DAY) < F.lit(day)))
    wh.load("customer_legacy", read_table(spark, folder, "legacy_customer_feed"))
    branch = branch_name(day)
    stage_upsert(wh, _batch(spark, folder, day), branch)
    applied = wh.read("customer_changes", branch)
    wh.write("customer_changes", applied.unionByName(feed.where(F.col(C.DAY) == F.lit(day))), branch)
    before = {t: wh.location(t) for t in wh.tables(MAIN)}
    moved = set(wh.publish(branch))
    parts = []
    for table in sorted(before):
        parts.append(
            wh.read(table).groupBy().count().select(
                F.lit(table).alias("table_name"),
                F.lit(table in moved and wh.location(table) != before[table]).alias("moved"),
                F.col("count").alias("main_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def branch_upsert(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Create customer_update_<D> from main if absent and upsert day D into it."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "branch-upsert")
    branch = branch_name(day)
    stage_upsert(wh, _batch(spark, folder, day), branch)
    return wh.read(C.TABLE, branch)


def existing_branch_upsert(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Upsert day D into a branch forked earlier; an unknown branch is refused."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "existing-branch")
    branch = branch_name(day)
    wh.create_branch(branch)
    main_before = wh.location(C.TABLE)
    upsert_into_existing(wh, _batch(spark, folder, day), branch)
    if wh.location(C.TABLE) != main_before:
        raise RuntimeError("an upsert into a branch moved main")
    return wh.read(C.TABLE, branch)


def upsert_into_existing(wh: Warehouse, batch: DataFrame, branch: str) -> None:
    """Upsert into an existing branch without creating it (unknown branch: error, nothing written)."""
    if not wh.branch_exists(branch):
        from gatehouse.catalog.warehouse import BranchError

        raise BranchError(f"unknown branch {branch!r}")
    stage_upsert(wh, batch, branch, create=False)


def branch_audit(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """The standard suite over the branch table holding day D (whole table, every check)."""
    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "branch-audit")
    branch = branch_name(day)
    stage_upsert(wh, _batch(spark, folder, day), branch)
    return audit(wh.read(C.TABLE, branch), C.SUITE)


def staged_and_audited(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Create, branch, upsert and audit day D, leaving the branch in place."""
    day = day or C.pick_day(spark, folder, "first_rejected")
    wh = Warehouse(spark, new_workspace(spark, "stage-audit"))
    wh.create_table(C.TABLE, CUSTOMER_SCHEMA)
    wh.load(C.TABLE, C.snapshot(spark, folder))
    result = stage_and_audit(wh, C.TABLE, _batch(spark, folder, day), branch_name(day), C.KEYS, C.SUITE,
                             replace_branch=False)
    main_rows = wh.read(C.TABLE).count()
    merged = result.outcome != MERGE_FAILED
    row = (
        day, result.branch, result.batch_rows, result.staged_rows, main_rows,
        len(result.report) if merged else 0, result.failed_checks if merged else None,
        bool(merged and result.failed_checks == 0),
    )
    return spark.createDataFrame(
        [row],
        "batch_date date, branch string, batch_rows bigint, staged_rows bigint, main_rows bigint, "
        "evaluated bigint, failed bigint, success boolean",
    )


def published_if_clean(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Write, audit, publish day D only on a clean audit, then remove its branch. Returns main."""
    day = day or C.pick_day(spark, folder, "first_passing")
    wh = seeded_warehouse(spark, folder, "publish-clean")
    result = stage_and_audit(wh, C.TABLE, _batch(spark, folder, day), branch_name(day), C.KEYS, C.SUITE)
    finish(wh, result)
    return wh.read(C.TABLE)


def rejected_detail(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """For a day whose audit fails: the offending values; the branch is dropped, main kept."""
    day = day or C.pick_day(spark, folder, "first_rejected")
    wh = seeded_warehouse(spark, folder, "reject-dirty")
    branch = branch_name(day)
    batch = _batch(spark, folder, day)
    result = stage_and_audit(wh, C.TABLE, batch, branch, C.KEYS, C.SUITE)
    if result.outcome == MERGE_FAILED:
        detail = ambiguous_keys(wh.read(C.TABLE), batch, C.KEYS).select(
            F.lit(None).cast("int").alias("check_index"),
            F.lit("merge_cardinality").alias("check_type"),
            F.lit("id").alias("column_name"),
            F.col("id").cast("string").alias("bad_value"),
            F.col("batch_rows").alias("occurrences"),
        )
    elif result.passed:
        detail = spark.createDataFrame(
            [], "check_index int, check_type string, column_name string, bad_value string, occurrences bigint")
    else:
        staged = spark.read.schema(CUSTOMER_SCHEMA).parquet(result.staged_location)
        detail = failures(staged, C.SUITE)
    finish(wh, result)
    return detail


def restarted_run(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """A run of day D stops after staging; the rerun restages from main and publishes on pass."""
    day = day or C.pick_day(spark, folder, "first_passing")
    wh = seeded_warehouse(spark, folder, "restart")
    branch = branch_name(day)
    batch = _batch(spark, folder, day)
    # The stopped run: it forked the branch and staged the day (an ambiguous
    # merge writes nothing), then stopped before the audit.
    wh.create_branch(branch)
    target = wh.read(C.TABLE, branch)
    rows, size = measure_batch(batch)
    small = broadcast_fits(spark, rows, size)  # then the table isn't shuffled
    if not ambiguous_keys(target, batch, C.KEYS, broadcast_batch=small).limit(1).collect():
        wh.write(C.TABLE, upsert(target, batch, C.KEYS, broadcast_batch=small), branch)
    result = stage_and_audit(wh, C.TABLE, batch, branch, C.KEYS, C.SUITE, batch_rows=rows, batch_bytes=size, replace_branch=True)
    finish(wh, result)
    return wh.read(C.TABLE)


def upsert_from_view(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Day D's batch registered as a temporary view and upserted onto a branch by view name."""
    from gatehouse.operators.merge import register_batch

    day = _day(spark, folder, day)
    wh = seeded_warehouse(spark, folder, "batch-view")
    branch = branch_name(day)
    view = register_batch(_batch(spark, folder, day), f"batch_{day:%Y%m%d}")
    wh.create_branch(branch)
    target = wh.read(C.TABLE, branch)
    require_unambiguous(target, view, C.KEYS)
    wh.write(C.TABLE, upsert(target, view, C.KEYS), branch)
    return wh.read(C.TABLE, branch)


def stacked_publish(spark: SparkSession, folder: str,
                    first: dt.date | None = None, second: dt.date | None = None) -> DataFrame:
    """Stage day D1 on a branch, fork that branch for D2, publish D2's branch. Returns main, with both days.

    D1 is by default the earliest mergeable day, D2 the next day that merges into D1's staged table.
    """
    first = _day(spark, folder, first)
    wh = seeded_warehouse(spark, folder, "stacked-publish")
    lower = branch_name(first)
    stage_upsert(wh, _batch(spark, folder, first), lower)
    if second is None:
        after = DayWise(wh.read(C.TABLE, lower), C.changes(spark, folder), key=C.KEYS[0], day=C.DAY).mergeable_days()
        second = after.where(F.col(C.DAY) > F.lit(first)).agg(F.min(C.DAY)).first()[0]
    if second is None:
        raise ValueError(f"no day after {first} merges into its staged table")
    upper, main, staged = branch_name(second), wh.location(C.TABLE), wh.location(C.TABLE, lower)
    wh.create_branch(upper, source=lower)
    stage_upsert(wh, _batch(spark, folder, second), upper, create=False)
    if (wh.location(C.TABLE), wh.location(C.TABLE, lower)) != (main, staged):
        raise RuntimeError("staging on the upper branch moved main or the branch below")
    wh.publish(upper)
    return wh.read(C.TABLE)


def work_branch_session(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Day D created, upserted and audited in a session whose default branch is D's work branch.

    Nothing is published, whatever the verdict. Returns the table as the session reads it: the staged rows.
    """
    day = _day(spark, folder, day)
    published = seeded_warehouse(spark, folder, "work-branch")
    main = published.location(C.TABLE)
    branch = branch_name(day)
    session = Warehouse(spark, published.root, prefix=published.prefix, default_branch=branch)
    session.create_table(C.TABLE, CUSTOMER_SCHEMA)
    session.create_branch(branch)
    batch = _batch(spark, folder, day)
    require_unambiguous(session.read(C.TABLE), batch, C.KEYS)
    session.write(C.TABLE, upsert(session.read(C.TABLE), batch, C.KEYS), branch)
    audit(session.read(C.TABLE), C.SUITE).collect()
    if session.location(C.TABLE, MAIN) != main:
        raise RuntimeError("work on the default branch moved main")
    return session.read(C.TABLE)
