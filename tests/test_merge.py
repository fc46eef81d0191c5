"""Merge rules on small made-up tables (ids and values are invented for the tests)."""

from __future__ import annotations

from collections import Counter

import pytest

from gatehouse.operators.merge import (
    AmbiguousMergeError,
    SchemaMismatch,
    ambiguous_keys,
    conform,
    insert_unmatched,
    latest_per_key,
    multiset_diff,
    require_unambiguous,
    update_matched,
    upsert,
)

S = "id bigint, v string"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def merged(spark, target, batch, schema=S):
    t, b = spark.createDataFrame(target, schema), spark.createDataFrame(batch, schema)
    require_unambiguous(t, b, ["id"])
    return upsert(t, b, ["id"])


def test_nothing_is_deleted(spark):
    assert rows(merged(spark, [(1, "a"), (2, "b")], [(2, "x"), (3, "y")])) == Counter([(1, "a"), (2, "x"), (3, "y")])
    assert rows(merged(spark, [(1, "a")], [])) == Counter([(1, "a")])


def test_batch_null_overwrites(spark):
    assert rows(merged(spark, [(1, "a")], [(1, None)])) == Counter([(1, None)])


def test_null_keys_never_match(spark):
    assert rows(merged(spark, [(None, "a")], [(None, "b")])) == Counter([(None, "a"), (None, "b")])


def test_repeated_target_keys_all_updated(spark):
    assert rows(merged(spark, [(1, "a"), (1, "b")], [(1, "x")])) == Counter([(1, "x"), (1, "x")])


def test_repeated_batch_keys(spark):
    with pytest.raises(AmbiguousMergeError):
        merged(spark, [(1, "a")], [(1, "x"), (1, "y")])
    assert rows(merged(spark, [], [(1, "x"), (1, "y")])) == Counter([(1, "x"), (1, "y")])
    found = ambiguous_keys(spark.createDataFrame([(1, "a"), (1, "b")], S),
                           spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (2, "w")], S), ["id"]).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2)]


def test_missing_or_unsafe_columns_refused(spark):
    t = spark.createDataFrame([(1, "a")], S)
    with pytest.raises(SchemaMismatch):
        upsert(t, spark.createDataFrame([(1,)], "id bigint"), ["id"])
    with pytest.raises(SchemaMismatch):
        conform(spark.createDataFrame([("1", "a")], "id string, v string"), t.schema)
    widened = conform(spark.createDataFrame([("a", 1, "extra")], "v string, id int, w string"), t.schema)
    assert widened.schema == t.schema and rows(widened) == Counter([(1, "a")])


def test_target_column_order_kept(spark):
    out = upsert(spark.createDataFrame([("a", 1)], "v string, id bigint"),
                 spark.createDataFrame([(1, "x"), (2, "y")], S), ["id"])
    assert out.columns == ["v", "id"]
    assert rows(out) == Counter([("x", 1), ("y", 2)])


def test_update_and_insert_halves(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], S)
    b = spark.createDataFrame([(2, "x"), (3, "y"), (None, "z")], S)
    assert rows(update_matched(t, b, ["id"])) == Counter([(1, "a"), (2, "x")])
    assert rows(insert_unmatched(t, b, ["id"])) == Counter([(1, "a"), (2, "b"), (3, "y"), (None, "z")])


def test_replaying_a_clean_batch_changes_nothing(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], S)
    b = spark.createDataFrame([(2, "x"), (3, "y")], S)
    once = upsert(t, b, ["id"])
    assert rows(upsert(once, b, ["id"])) == rows(once)


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, "old", None, 5), (1, "new", "2024-01-02 00:00:00", 1), (1, "mid", "2024-01-01 00:00:00", 9),
         (2, "tie-low", "2024-01-01 00:00:00", 1), (2, "tie-high", "2024-01-01 00:00:00", 2),
         (None, "n1", None, 3), (None, "n2", None, 4)],
        "id bigint, v string, received_at string, change_id bigint",
    )
    got = latest_per_key(df, ["id"], ["received_at", "change_id"], ["id", "v"])
    assert rows(got) == Counter([(1, "new"), (2, "tie-high"), (None, "n1"), (None, "n2")])


def test_multiset_diff(spark):
    after = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], S)
    before = spark.createDataFrame([(1, "a"), (1, "x"), (None, None)], S)
    assert rows(multiset_diff(after, before)) == Counter([(1, "x", "added", 1), (1, "a", "removed", 1)])


def test_update_limited_to_listed_columns(spark):
    schema = "id bigint, a string, b string"
    t = spark.createDataFrame([(1, "a1", "b1"), (2, "a2", "b2")], schema)
    b = spark.createDataFrame([(1, "x", "y"), (3, "p", "q")], schema)
    assert rows(update_matched(t, b, ["id"], columns=["a"])) == Counter([(1, "x", "b1"), (2, "a2", "b2")])
    assert rows(upsert(t, b, ["id"], columns=["b"])) == Counter([(1, "a1", "y"), (2, "a2", "b2"), (3, "p", "q")])
