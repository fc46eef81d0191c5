"""Reports of the dated run and of the requested runs that drive it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import BRANCH_NAME_PATTERN, branch_for_day
from gatehouse.plans import customer as C
from gatehouse.plans.wap import MERGE_FAILED, PUBLISHED, REJECTED
from gatehouse.sources.tables import CUSTOMER_COLUMNS, read_table


def dated_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's outcome in the dated run, with main's size after the day."""
    return C.dated_run(spark, folder).day_log().select(
        C.DAY, "branch", "batch_rows", "outcome", "failed_checks", "main_rows"
    )


def main_after_all(spark: SparkSession, folder: str) -> DataFrame:
    """Main's customer table after the last day of the dated run."""
    return C.dated_run(spark, folder).main_final()


def main_as_of(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Main as it stood after the dated run reached ``day`` (default: the busiest day)."""
    day = day or C.pick_day(spark, folder, "busiest")
    return C.dated_run(spark, folder, until=day).main_at(day)


def publish_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per published day: rows inserted, rows updated, rows actually changed, main's size after."""
    return (
        C.dated_run(spark, folder).day_log()
        .where(F.col("outcome") == PUBLISHED)
        .select(C.DAY, "inserted_rows", "updated_rows", "changed_rows", "main_rows")
    )


def published_rows_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per published day, the rows main gained and lost."""
    return C.dated_run(spark, folder).row_change_log().select(
        C.DAY, *CUSTOMER_COLUMNS, "side", "copies"
    )


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per rejected day, each failing check and its unexpected count."""
    run = C.dated_run(spark, folder)
    log = run.day_log()
    rejected = log.where(F.col("outcome") == REJECTED).select(C.DAY, F.inline("report")).where(~F.col("success"))
    merge_failed = log.where(F.col("outcome") == MERGE_FAILED).select(
        C.DAY,
        F.lit("merge_cardinality").alias("check_type"),
        F.lit("id").alias("column_name"),
        F.col("ambiguous_target_rows").alias("unexpected_count"),
    )
    return rejected.select(C.DAY, "check_type", "column_name", "unexpected_count").unionByName(merge_failed)


def rejected_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per rejected day, the tax numbers that its staged table repeats, and how often the batch and main hold them."""
    return C.dated_run(spark, folder).staged_repeats("tax_id")


def rejected_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered rows of every rejected day, copied to an archive partitioned by day."""
    run = C.dated_run(spark, folder)
    feed = C.changes(spark, folder)
    location = run.archive_rejected(feed)
    return spark.read.schema(feed.schema).parquet(location).select(*feed.columns)


# --- requested runs --------------------------------------------------------------------


def requested_branch_names(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical branch name of each requested run, and whether the requested name is usable."""
    req = read_table(spark, folder, "run_requests")
    branch = branch_for_day(F.col(C.DAY))
    name = F.col("branch_name")
    return req.select(
        "run_id",
        name.alias("requested_name"),
        branch.alias("branch"),
        F.coalesce(name.rlike(BRANCH_NAME_PATTERN) & (name == branch), F.lit(False)).alias("valid_as_given"),
    )


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """One planned run per requested day, with request, restart and timing counts."""
    req = read_table(spark, folder, "run_requests").where(F.col(C.DAY).isNotNull())
    return req.groupBy(C.DAY).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("attempt") > 1).alias("restarts"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    ).select(C.DAY, branch_for_day(F.col(C.DAY)).alias("branch"), "requests", "restarts",
             "first_requested_at", "last_requested_at")


def scheduled_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run each requested day once, in date order; report every request's action and outcome."""
    req = read_table(spark, folder, "run_requests")
    days = sorted(r[0] for r in req.where(F.col(C.DAY).isNotNull()).select(C.DAY).distinct().collect())
    all_days = sorted(r[0] for r in C.changes(spark, folder).select(C.DAY).distinct().collect())
    run = C.dated_run(spark, folder, None if days == all_days else days)
    first = Window.partitionBy(C.DAY).orderBy("requested_at", "run_id")
    actions = req.select(
        "run_id", C.DAY,
        F.when(F.col(C.DAY).isNull(), F.lit("invalid"))
        .when(F.row_number().over(first) == 1, F.lit("ran"))
        .otherwise(F.lit("duplicate")).alias("action"),
    )
    outcomes = run.day_log().select(C.DAY, "outcome")
    return actions.join(outcomes, C.DAY, "left").select(
        "run_id", C.DAY, "action", F.when(F.col("action") == "ran", F.col("outcome")).alias("outcome")
    )


def expired_versions(spark: SparkSession, folder: str, window: int = 30) -> DataFrame:
    """Main's versions after a clean-up that keeps the last ``window`` days and the month ends.

    It deletes data, so it makes a dated run of its own; other reports keep their history.
    """
    run = C.new_run(spark, folder)
    run.run(C.changes(spark, folder))
    return run.expire_versions(window)


def outcomes_with_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Every day's outcome when its customer removals are staged, audited and published with its changes."""
    log = C.new_run(spark, folder).run(C.changes(spark, folder), read_table(spark, folder, "customer_removals"))
    return log.select(C.DAY, "outcome", "failed_checks", "removed_rows", "main_rows")


def main_history(spark: SparkSession, folder: str) -> DataFrame:
    """Main's version after every day of the dated run: version counts the publishes so far
    (0 is the starting table). The log has one row per day, so the running count is small."""
    log = C.dated_run(spark, folder).day_log()
    so_far = Window.orderBy(C.DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return log.select(
        C.DAY,
        "outcome",
        F.sum(F.when(F.col("outcome") == PUBLISHED, 1).otherwise(0)).over(so_far).cast("int").alias("version"),
        "main_rows",
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer row that main ever held, with the published days that brought it and took it away."""
    return C.dated_run(spark, folder).row_history(C.snapshot(spark, folder))
