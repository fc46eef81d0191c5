"""Keyed merge of a change batch into a table, written as DataFrame joins.

Semantics are those of SQL ``MERGE ... WHEN MATCHED THEN UPDATE SET * WHEN NOT
MATCHED THEN INSERT *`` on key equality:

* nothing is deleted; target rows absent from the batch survive;
* a matched target row takes every batch value, nulls included;
* keys compare with ``=``, so a null key never matches and is always inserted;
* repeated target keys are each updated and all survive;
* repeated batch keys are an error only when they match a target row
  (:func:`ambiguous_keys` finds them before anything is written);
* the result keeps the target's column order.

Plan shape: the target is scanned once for its keys and once for its rows. The
batch side is the build side of both joins, so with a batch of measured size
(``broadcast_batch=True``) the target is never shuffled; otherwise the joins
are left to Catalyst and AQE.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class AmbiguousMergeError(ValueError):
    """Several batch rows match one target row; the merge writes nothing."""


class SchemaMismatch(ValueError):
    """A batch cannot be conformed to the target's columns and types."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _widens(src: T.DataType, dst: T.DataType) -> bool:
    """True when ``src`` converts to ``dst`` without narrowing or parsing."""
    if src == dst:
        return True
    if type(src) in _INTEGRAL_RANK and type(dst) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(src)] <= _INTEGRAL_RANK[type(dst)]
    if isinstance(dst, T.DoubleType):
        return isinstance(src, (T.FloatType, T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(src, T.NullType):
        return True
    return False


def conform(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns from ``batch`` by exact name, in target order.

    A missing column raises instead of being filled with nulls (a null would
    overwrite stored values). Only widening casts are applied; a narrowing or
    string-to-number conversion raises. Extra columns are dropped.
    """
    by_name = {f.name: f.dataType for f in batch.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in by_name]
    if missing:
        raise SchemaMismatch(f"batch lacks target columns {missing}")
    bad = [
        f"{f.name}: {by_name[f.name].simpleString()} -> {f.dataType.simpleString()}"
        for f in schema.fields
        if not _widens(by_name[f.name], f.dataType)
    ]
    if bad:
        raise SchemaMismatch(f"batch columns need unsafe casts: {bad}")
    return batch.select(
        *[
            (F.col(f"`{f.name}`") if by_name[f.name] == f.dataType
             else F.col(f"`{f.name}`").cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def as_batch(spark, source: DataFrame | str) -> DataFrame:
    """A batch given as a DataFrame or as the name of a temporary view."""
    return spark.table(source) if isinstance(source, str) else source


def register_batch(batch: DataFrame, name: str) -> str:
    """Name a batch (a temporary view) so merges can take it by name."""
    batch.createOrReplaceTempView(name)
    return name


def _all_not_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _hint(df: DataFrame, broadcast: bool) -> DataFrame:
    return F.broadcast(df) if broadcast else df


def ambiguous_keys(
    target: DataFrame, source: DataFrame | str, keys: list[str], broadcast_batch: bool = False
) -> DataFrame:
    """Keys held by several batch rows and at least one target row.

    Columns: the keys, ``batch_rows`` and ``target_rows``. The batch's repeated
    keys are found with a partial aggregation (a hot key collapses map-side),
    then matched against the target's key column alone.
    """
    source = as_batch(target.sparkSession, source)
    repeated = (
        source.where(_all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("batch_rows"))
        .where(F.col("batch_rows") > 1)
    )
    in_target = (
        target.select(*keys)
        .join(_hint(repeated.select(*keys), broadcast_batch), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("target_rows"))
    )
    return repeated.join(in_target, keys, "inner").select(*keys, "batch_rows", "target_rows")


def require_unambiguous(
    target: DataFrame, source: DataFrame | str, keys: list[str], broadcast_batch: bool = False
) -> None:
    """Raise :class:`AmbiguousMergeError` if the merge would be ambiguous."""
    found = ambiguous_keys(target, source, keys, broadcast_batch).limit(5).collect()
    if found:
        raise AmbiguousMergeError(
            f"several batch rows match one target row for keys {[tuple(r[k] for k in keys) for r in found]}"
        )


def _prepared(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str] | None = None):
    batch = conform(source, target.schema)
    payload = [c for c in target.columns if c not in keys and (columns is None or c in columns)]
    renamed = batch.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"__new_{c}") for c in payload],
        F.lit(True).alias("__hit"),
    )
    cond = reduce(
        lambda a, b: a & b, [F.col(k) == F.col(f"__key_{i}") for i, k in enumerate(keys)]
    )
    return batch, payload, renamed, cond


def _updated_rows(target, keys, payload, renamed, cond, broadcast_batch) -> DataFrame:
    joined = target.join(_hint(renamed, broadcast_batch), cond, "left")
    return joined.select(
        *[
            (F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)) if c in payload
             else F.col(c)).alias(c)
            for c in target.columns
        ]
    )


def _matched_keys(target, batch, keys, broadcast_batch) -> DataFrame:
    """Distinct target keys that occur in the batch.

    Repeated batch keys do not change a semi join, so the batch side is not
    deduplicated; the target side is, map-side first, so a hot target key
    leaves each task as one row.
    """
    batch_keys = batch.select(*keys).where(_all_not_null(keys))
    return target.select(*keys).join(_hint(batch_keys, broadcast_batch), keys, "left_semi").distinct()


def update_matched(
    target: DataFrame,
    source: DataFrame | str,
    keys: list[str],
    broadcast_batch: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """Overwrite the payload of every target row whose key is in the batch.

    ``columns`` limits the overwrite to those columns (default: all non-key
    columns); the others keep the target's values.
    """
    source = as_batch(target.sparkSession, source)
    _, payload, renamed, cond = _prepared(target, source, keys, columns)
    return _updated_rows(target, keys, payload, renamed, cond, broadcast_batch)


def insert_unmatched(
    target: DataFrame, source: DataFrame | str, keys: list[str], broadcast_batch: bool = False
) -> DataFrame:
    """Append batch rows whose key matches no target row; stored rows stay as they are."""
    source = as_batch(target.sparkSession, source)
    batch = conform(source, target.schema)
    matched = _matched_keys(target, batch, keys, broadcast_batch)
    return target.unionByName(batch.join(matched, keys, "left_anti").select(*target.columns))


def upsert(
    target: DataFrame,
    source: DataFrame | str,
    keys: list[str],
    broadcast_batch: bool = False,
    with_outcome: bool = False,
    insert_partitions: int | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Update matched target rows and append unmatched batch rows.

    ``columns`` limits the update to those columns (default: all non-key
    columns); appended rows always carry every batch value.

    With ``insert_partitions`` the appended rows are hash-partitioned on the
    keys into that many partitions (the bucketing of a bucketed target), so a
    bucketed write of the result makes one file per bucket and task instead
    of one per bucket for every task.

    The caller checks :func:`ambiguous_keys` first: an ambiguous batch would
    repeat target rows here. With ``with_outcome`` the result carries a string
    column ``__outcome`` ('carried', 'changed', 'same' or 'inserted') that
    write paths count with ``observe`` and drop before storing.
    """
    source = as_batch(target.sparkSession, source)
    batch, payload, renamed, cond = _prepared(target, source, keys, columns)
    if with_outcome:
        joined = target.join(_hint(renamed, broadcast_batch), cond, "left")
        same = reduce(
            lambda a, b: a & b,
            [F.col(c).eqNullSafe(F.col(f"__new_{c}")) for c in payload],
            F.lit(True),
        )
        outcome = (
            F.when(F.col("__hit").isNull(), F.lit("carried"))
            .when(same, F.lit("same"))
            .otherwise(F.lit("changed"))
        )
        updated = joined.select(
            *[
                (F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)) if c in payload
                 else F.col(c)).alias(c)
                for c in target.columns
            ],
            outcome.alias("__outcome"),
        )
    else:
        updated = _updated_rows(target, keys, payload, renamed, cond, broadcast_batch)
    matched = _matched_keys(target, batch, keys, broadcast_batch)
    inserted = batch.join(matched, keys, "left_anti").select(*target.columns)
    if insert_partitions:
        inserted = inserted.repartition(int(insert_partitions), *keys)
    if with_outcome:
        inserted = inserted.withColumn("__outcome", F.lit("inserted"))
    return updated.unionByName(inserted)


def latest_per_key(
    batch: DataFrame, keys: list[str], order_by: list[str], columns: list[str] | None = None
) -> DataFrame:
    """Keep, per non-null key, the row with the greatest ``order_by`` tuple.

    A null in an ordering column counts as smallest. Rows with a null key are
    all kept. Implemented as ``max_by`` in a grouped aggregation, so a hot key
    is reduced map-side instead of landing whole in one task.
    """
    columns = columns or batch.columns
    rank = F.struct(
        *[item for c in order_by for item in (F.col(c).isNotNull().alias(f"__has_{c}"), F.col(c))]
    )
    keyed = batch.where(_all_not_null(keys))
    best = keyed.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), rank).alias("__row"))
    kept = best.select("__row.*")
    nulls = batch.where(~_all_not_null(keys)).select(*columns)
    return kept.select(*columns).unionByName(nulls)


def multiset_diff(after: DataFrame, before: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows whose multiplicity differs between two tables (nulls compare equal).

    Columns: the compared columns, ``side`` ('added' if more in ``after``,
    'removed' if more in ``before``) and ``copies`` (the difference). One
    shuffle on the row values, with map-side partial counts.
    """
    columns = columns or after.columns
    tagged = after.select(*columns, F.lit(1).alias("__d")).unionByName(
        before.select(*columns, F.lit(-1).alias("__d"))
    )
    counted = tagged.groupBy(*columns).agg(F.sum("__d").cast("bigint").alias("__net"))
    return counted.where(F.col("__net") != 0).select(
        *columns,
        F.when(F.col("__net") > 0, F.lit("added")).otherwise(F.lit("removed")).alias("side"),
        F.abs(F.col("__net")).alias("copies"),
    )


def upsert_diff(before: DataFrame, after: DataFrame, batch: DataFrame | str, keys: list[str]) -> DataFrame:
    """Rows an upsert of ``batch`` added to and removed from ``before``.

    Only rows whose key is in the batch can differ (a batch row with a null
    key matches nothing and is a plain addition), so both tables are first
    limited to those keys by a semi join, and the multiset difference shuffles
    only the touched rows. ``after`` must be ``before`` upserted with ``batch``.
    """
    batch = conform(as_batch(before.sparkSession, batch), before.schema)
    batch_keys = batch.select(*keys).where(_all_not_null(keys))
    null_keyed = batch.where(~_all_not_null(keys))
    return multiset_diff(
        after.join(batch_keys, keys, "left_semi").unionByName(null_keyed),
        before.join(batch_keys, keys, "left_semi"),
        before.columns,
    )

