"""Profiles and previews of the customer tables and the change feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.functions.columns import cut_cell, normalized_tax_id
from gatehouse.plans import customer as C
from gatehouse.sources.lineage import with_source_file
from gatehouse.sources.tables import CUSTOMER_COLUMNS, read_table

PROFILED = ("customer_snapshot", "customer_changes")
# Relative standard deviation asked of the distinct-count sketch.
SKETCH_RSD = 0.01


def _sketch(df: DataFrame, table: str) -> DataFrame:
    aggs = [F.approx_count_distinct(F.col(f"`{c}`"), SKETCH_RSD).alias(f"d{i}") for i, c in enumerate(df.columns)]
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("approx_distinct")) for i, c in enumerate(df.columns)]
    return df.agg(F.count(F.lit(1)).alias("row_count"), *aggs).select(
        F.lit(table).alias("table_name"), "row_count", F.inline(F.array(*items)))


def _exact_column(df: DataFrame, table: str, field: T.StructField) -> DataFrame:
    """One column's exact figures, from a count for each of its values: a task holds the values of one column at most."""
    value = F.col("value")
    length = F.char_length(value) if isinstance(field.dataType, T.StringType) else F.lit(None).cast("int")
    counted = df.select(F.col(f"`{field.name}`").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return counted.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    ).select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "*")


def exact_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values, min/max string length."""
    tables = {t: read_table(spark, folder, t) for t in PROFILED}
    parts = [_exact_column(df, t, f) for t, df in tables.items() for f in df.schema.fields]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count", "min_length", "max_length"
    )


def approx_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: exact rows and a sketched distinct count (HyperLogLog++, no shuffle of values)."""
    parts = [_sketch(read_table(spark, folder, t), t) for t in PROFILED]
    return reduce(DataFrame.unionByName, parts).select("table_name", "column_name", "row_count", "approx_distinct")


def approx_ids_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: change rows and a sketched count of distinct customers touched."""
    return C.changes(spark, folder).groupBy(C.DAY).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", SKETCH_RSD).alias("approx_ids")
    )


def batch_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: volume, delivery records, null and repeated ids, late rows, sources."""
    feed = C.changes(spark, folder)
    late = F.col("received_at") >= F.col(C.DAY).cast("timestamp_ntz") + F.expr(f"INTERVAL {C.LATE_AFTER}")
    per_day = feed.groupBy(C.DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("change_id").alias("delivery_records"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
        F.count_distinct("source").alias("sources"),
    )
    per_id = feed.groupBy(C.DAY, "id").agg(F.count(F.lit(1)).alias("n")).groupBy(C.DAY).agg(
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
        F.count("id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias(
            "repeated_id_rows"),
    )
    return per_day.join(per_id, C.DAY).select(
        C.DAY, "rows", "delivery_records", F.col("null_ids").cast("bigint"), F.col("distinct_ids").cast("bigint"),
        F.col("repeated_id_rows").cast("bigint"), "late_rows", "sources",
    )


def late_after_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows that arrived after their day's scheduled run had been requested."""
    scheduled = (
        read_table(spark, folder, "run_requests")
        .where((F.col("trigger") == "scheduled") & (F.col("attempt") == 1) & F.col(C.DAY).isNotNull())
        .groupBy(C.DAY).agg(F.min("requested_at").alias("scheduled_at"))
    )
    feed = C.changes(spark, folder).where(F.col("received_at").isNotNull())
    joined = feed.join(scheduled, C.DAY).where(F.col("received_at") > F.col("scheduled_at"))
    return joined.select(
        "change_id", C.DAY, "received_at", "scheduled_at",
        F.expr("timestampdiff(MINUTE, scheduled_at, received_at)").cast("bigint").alias("delay_minutes"),
    )


# Days looked back over when judging a batch's size.
LOOKBACK_DAYS = 14
# |z| above this flags a batch.
Z_LIMIT = 3.0


def batch_size_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: rows against the mean and sample deviation of the days with rows in the 14 before.

    Each day's count is sent forward to the 14 days it is a "prior" of (a
    generator, not a self join), then grouped by the receiving day.
    """
    per_day = C.changes(spark, folder).groupBy(C.DAY).agg(F.count(F.lit(1)).alias("rows"))
    offsets = F.array(*[F.lit(k) for k in range(1, LOOKBACK_DAYS + 1)])
    priors = (
        per_day.select(C.DAY, F.col("rows").alias("prior"), F.explode(offsets).alias("k"))
        .select(F.date_add(F.col(C.DAY), F.col("k")).alias(C.DAY), "prior")
        .groupBy(C.DAY)
        .agg(F.avg("prior").alias("prior_mean"), F.stddev_samp("prior").alias("prior_stddev"),
             F.count(F.lit(1)).alias("prior_days"))
    )
    out = per_day.join(priors, C.DAY, "left")
    z = F.when(
        (F.col("prior_days") >= 2) & (F.col("prior_stddev") > 0),
        (F.col("rows") - F.col("prior_mean")) / F.col("prior_stddev"),
    )
    return out.select(
        C.DAY, F.col("rows").cast("bigint"),
        F.when(F.col("prior_days") >= 1, F.col("prior_mean")).alias("prior_mean"),
        F.col("prior_stddev"),
        z.alias("z"),
        F.coalesce(F.abs(z) > Z_LIMIT, F.lit(False)).alias("anomaly"),
    )


def hot_customers(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k customers changed on the most distinct days (a top-k report)."""
    per_id = C.changes(spark, folder).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count_distinct(C.DAY).alias("change_days"), F.count(F.lit(1)).alias("change_rows")
    )
    order = [F.col("change_days").desc(), F.col("change_rows").desc(), F.col("id").asc()]
    top = per_id.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id", "change_days", "change_rows"
    )


def tax_lookalikes(spark: SparkSession, folder: str) -> DataFrame:
    """Tax numbers distinct as strings that differ only by spacing, case or hyphens."""
    tax = C.snapshot(spark, folder).where(F.col("tax_id").isNotNull())
    return (
        tax.groupBy(normalized_tax_id(F.col("tax_id")).alias("normalized_tax_id"))
        .agg(F.count_distinct("tax_id").alias("raw_values"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("raw_values") >= 2)
    )


# Fraction of rows kept by the preview sample, and its seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def sampled(spark: SparkSession, folder: str) -> DataFrame:
    """A uniform 1% Bernoulli sample of the published table."""
    return C.snapshot(spark, folder).sample(withReplacement=False, fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED)


def preview(df: DataFrame, order_by: list[str], n: int = 20, width: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (nulls first), long strings cut to ``width``.

    Sort plus limit plans as a distributed top-k; only ``n`` rows meet in one task.
    """
    order = [F.col(c).asc_nulls_first() for c in order_by]
    top = df.orderBy(*order).limit(n)
    cells = [cut_cell(F.col(f.name), width).alias(f.name) if isinstance(f.dataType, T.StringType)
             else F.col(f.name) for f in df.schema.fields]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_no"), *cells)


def preview_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the published table by id, name, surname, tax_id."""
    return preview(C.snapshot(spark, folder), CUSTOMER_COLUMNS)


def lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each published row with the name of the data file it was read from."""
    return with_source_file(C.snapshot(spark, folder))
