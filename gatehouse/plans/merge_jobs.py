"""Merge jobs: conform change rows, upsert one day's batch, and per-day merge analyses.

Jobs that act on "day D" take an optional ``day``; without it the day is
picked by a fixed rule (see :func:`gatehouse.plans.customer.pick_day`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.columns import strict_long
from gatehouse.operators.merge import (
    conform,
    insert_unmatched,
    latest_per_key,
    require_unambiguous,
    update_matched,
    upsert,
)
from gatehouse.plans import customer as C
from gatehouse.session import new_workspace
from gatehouse.sources.tables import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, read_table


def conformed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every change row with exactly the customer table's columns and types."""
    return conform(C.changes(spark, folder), CUSTOMER_SCHEMA)


def _day(spark, folder, day, rule="first_mergeable") -> dt.date:
    return day or C.pick_day(spark, folder, rule)


def updated_matches(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Snapshot rows whose id is in day D's batch take the batch values; nothing is inserted."""
    day = _day(spark, folder, day)
    target, batch = C.snapshot(spark, folder), C.day_batch(C.changes(spark, folder), day)
    require_unambiguous(target, batch, C.KEYS)
    return update_matched(target, batch, C.KEYS)


def inserted_unmatched(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Snapshot plus day D's batch rows whose id matches no snapshot row."""
    day = _day(spark, folder, day)
    return insert_unmatched(C.snapshot(spark, folder), C.day_batch(C.changes(spark, folder), day), C.KEYS)


def upserted_day(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """The snapshot upserted with day D's batch (fails if the merge is ambiguous)."""
    day = _day(spark, folder, day)
    target, batch = C.snapshot(spark, folder), C.day_batch(C.changes(spark, folder), day)
    require_unambiguous(target, batch, C.KEYS)
    return upsert(target, batch, C.KEYS)


def ambiguous_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the ids whose repeated batch rows would make the upsert fail."""
    return C.daywise(spark, folder).ambiguous().select(C.DAY, "id", "batch_rows", "target_rows")


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how upserting that day alone would split into carried, changed and new rows."""
    return C.daywise(spark, folder).outcome_counts()


def deduplicated_changes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per delivery record (change_id); redelivered copies dropped."""
    return C.changes(spark, folder).dropDuplicates(["change_id"])


def upserted_latest(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Day D, which repeats stored ids, upserted after keeping the latest received row per id."""
    day = _day(spark, folder, day, "first_ambiguous")
    rows = C.changes(spark, folder).where(F.col(C.DAY) == F.lit(day))
    batch = latest_per_key(rows, C.KEYS, ["received_at", "change_id"]).select(*CUSTOMER_COLUMNS)
    return upsert(C.snapshot(spark, folder), batch, C.KEYS)


# --- the legacy string export ---------------------------------------------------------

LEGACY_COLUMNS = ["export_file", "line_no", "id", "name", "surname", "tax_id", "accepted", "reason"]


def conform_legacy(feed: DataFrame) -> DataFrame:
    """Type the legacy export: id parsed strictly, every line tagged accepted or not."""
    parsed = strict_long(F.col("id"))
    return feed.select(
        "export_file",
        "line_no",
        parsed.alias("id"),
        "name",
        "surname",
        "tax_id",
        parsed.isNotNull().alias("accepted"),
        F.when(parsed.isNotNull(), F.lit(None).cast("string"))
        .when(F.col("id").isNull(), F.lit("null_id"))
        .otherwise(F.lit("bad_id"))
        .alias("reason"),
    )


def legacy_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the legacy export; accepted lines go out in the customer schema, the
    rest to a quarantine folder. Returns every line with its verdict, read back."""
    out = new_workspace(spark, "legacy-feed")
    tagged = conform_legacy(read_table(spark, folder, "legacy_customer_feed"))
    tagged.write.parquet(f"{out}/conformed")
    written = spark.read.parquet(f"{out}/conformed")
    written.where("accepted").select(*CUSTOMER_COLUMNS).write.parquet(f"{out}/accepted")
    written.where("NOT accepted").write.parquet(f"{out}/quarantine")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    return written.where("accepted").select(*LEGACY_COLUMNS).unionByName(quarantine.select(*LEGACY_COLUMNS))


def legacy_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the accepted legacy lines that carry different values on different lines."""
    accepted = conform_legacy(read_table(spark, folder, "legacy_customer_feed")).where("accepted")
    per_id = accepted.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("name", "surname", "tax_id")).alias("variants"),
    ).where(F.col("variants") >= 2)
    stored = C.snapshot(spark, folder).select("id").distinct().withColumn("stored", F.lit(True))
    return per_id.join(stored, "id", "left").select(
        "id", "lines", "variants", F.coalesce("stored", F.lit(False)).alias("stored")
    )
