"""The customer table's write-audit-publish setup, shared by the customer jobs.

Inputs (Parquet tables in one folder):

* ``customer_snapshot``  main's customer table at the start;
* ``customer_changes``   the delivered change rows, one batch per ``batch_date``;
* ``legacy_customer_feed``, ``check_suites``, ``run_requests``.

A job that needs "a day" and is not given one picks it with a fixed rule over
the data (:func:`pick_day`), so repeated runs answer the same question.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.audit import CUSTOMER_CORE
from gatehouse.operators.daywise import DayWise
from gatehouse.plans.dated_run import DatedRun
from gatehouse.session import new_workspace
from gatehouse.sources.tables import CUSTOMER_COLUMNS, CUSTOMER_KEYS, read_table

TABLE = "customer"
KEYS = CUSTOMER_KEYS
SUITE = CUSTOMER_CORE
DAY = "batch_date"
# A change row is late when it arrives this long after its batch day began, or never says when.
LATE_AFTER = "2 days"

_memo: dict = {}


def _memo_key(spark: SparkSession, *parts) -> tuple:
    return (spark.sparkContext.applicationId, *parts)


def input_version(spark: SparkSession, folder: str) -> tuple:
    """Changes whenever a file of the snapshot or the change feed does, so that results kept for reuse are never stale."""
    names = ("file_path", "file_modification_time", "file_size")
    files = (table(spark, folder).select(*[f"_metadata.{n}" for n in names]).distinct() for table in (snapshot, changes))
    # One value per file, so that equal values of a file's rows can't cancel out.
    return tuple(tuple(f.agg(F.count("*"), F.bit_xor(F.xxhash64(*names))).first()) for f in files)


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_snapshot")


def changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_changes")


def day_batch(changes_df: DataFrame, day: dt.date) -> DataFrame:
    """Day ``day``'s batch: all its change rows, repeats and late rows included,
    reduced by name to the customer columns."""
    return changes_df.where(F.col(DAY) == F.lit(day)).select(*CUSTOMER_COLUMNS)


def is_late(received_at="received_at", day=DAY):
    """Arrived on or after the batch day plus the window, or arrival unknown."""
    return F.col(received_at).isNull() | (
        F.col(received_at) >= F.col(day).cast("timestamp_ntz") + F.expr(f"INTERVAL {LATE_AFTER}")
    )


def daywise(spark: SparkSession, folder: str) -> DayWise:
    """Each day's batch alone against the snapshot; the rows that it touches are worked out once per session and input files."""
    key = _memo_key(spark, folder, input_version(spark, folder), "daywise")
    if key not in _memo:
        _memo[key] = DayWise(snapshot(spark, folder), changes(spark, folder), key=KEYS[0], day=DAY, suite=SUITE)
    return _memo[key]


def pick_day(spark: SparkSession, folder: str, rule: str) -> dt.date:
    """A batch day chosen by a fixed rule, each day judged alone against the snapshot.

    * ``first_mergeable``: earliest day whose upsert is not ambiguous;
    * ``second_mergeable``: the next such day;
    * ``first_ambiguous``: earliest day whose upsert is ambiguous (the earliest batch day if none is);
    * ``first_passing``: earliest mergeable day whose staged table passes the suite;
    * ``first_rejected``: earliest mergeable day whose staged table fails it;
      (for these two, the earliest batch day when no day qualifies: its run is
      then refused by the gate and main keeps its rows);
    * ``busiest``: the day with the most change rows (earliest on a tie).
    """
    key = _memo_key(spark, folder, input_version(spark, folder), "day", rule)
    if key in _memo:
        return _memo[key]
    dw = daywise(spark, folder)
    if rule in ("first_mergeable", "second_mergeable"):
        days = [r[0] for r in dw.mergeable_days().orderBy(DAY).limit(2).collect()]
        value = days[0] if rule == "first_mergeable" else days[1]
    elif rule == "first_ambiguous":
        value = dw.ambiguous_days().agg(F.min(DAY)).first()[0] or changes(spark, folder).agg(F.min(DAY)).first()[0]
    elif rule in ("first_passing", "first_rejected"):
        value = dw.first_day(passes=rule == "first_passing") or changes(spark, folder).agg(F.min(DAY)).first()[0]
    elif rule == "busiest":
        value = (
            changes(spark, folder).groupBy(DAY).count()
            .orderBy(F.col("count").desc(), F.col(DAY)).limit(1).collect()[0][0]
        )
    else:
        raise ValueError(f"unknown day rule {rule!r}")
    if value is None:
        raise ValueError(f"no batch day matches rule {rule!r}")
    _memo[key] = value
    return value


def new_run(spark: SparkSession, folder: str) -> DatedRun:
    """A run of its own with the snapshot as main, before its first day."""
    run = DatedRun(spark, new_workspace(spark, "dated-run"), TABLE, KEYS, SUITE, day=DAY)
    run.seed_main(snapshot(spark, folder))
    return run


def dated_run(
    spark: SparkSession, folder: str, days: list[dt.date] | None = None, until: dt.date | None = None
) -> DatedRun:
    """The dated run over ``folder``'s inputs (all days, or only ``days``), at least up to ``until``.

    Each day is run once per session and input files; later callers read its
    log, and a run that stopped at an earlier ``until`` goes on from there.
    """
    key = _memo_key(spark, folder, input_version(spark, folder), "run", tuple(days) if days is not None else None)
    run, reached = _memo.get(key) or (new_run(spark, folder), dt.date.min)
    if reached is not None and (until is None or until > reached):
        run.run(changes(spark, folder), until=until, days=days)
        _memo[key] = run, until
    return run
