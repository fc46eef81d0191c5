"""Audit rules on small made-up tables (names and tax numbers are invented)."""

from __future__ import annotations

import pytest

from gatehouse.operators.audit import (
    CUSTOMER_CORE,
    ColumnsMatch,
    NotNull,
    Suite,
    SuiteError,
    Unique,
    audit,
    failures,
    verdict,
)

S = "id bigint, name string, surname string, tax_id string"


def report(df, suite=CUSTOMER_CORE):
    return {r["check_index"]: (r["success"], r["row_count"], r["unexpected_count"]) for r in audit(df, suite).collect()}


def test_null_ids_counted(spark):
    df = spark.createDataFrame([(None, "a", "b", f"T{i}") for i in range(5)] + [(1, "a", "b", "T9")], S)
    assert report(df)[1] == (False, 6, 5)
    v = verdict(audit(df, CUSTOMER_CORE)).collect()[0]
    assert (v["evaluated"], v["failed"], v["success"]) == (3, 1, False)


def test_swapped_columns(spark):
    df = spark.createDataFrame([(1, "a", "b", "T1")], "id bigint, surname string, name string, tax_id string")
    assert report(df)[0] == (False, 1, 2)


def test_uniqueness_counts_every_repeated_row(spark):
    df = spark.createDataFrame([(i, "n", "s", t) for i, t in enumerate(["A", "A", "A", "B", None, None])], S)
    assert report(df)[2] == (False, 6, 3)


def test_exact_strings(spark):
    # look-alike tax numbers: distinct as strings, so the exact check passes
    df = spark.createDataFrame([(1, "n", "s", "KT-1"), (2, "n", "s", "kt1"), (3, "n", "s", "KT1 ")], S)
    assert report(df)[2] == (True, 3, 0)


def test_empty_table_passes(spark):
    df = spark.createDataFrame([], S)
    assert all(ok for ok, _, _ in report(df).values())


def test_missing_column_fails_without_raising(spark):
    df = spark.createDataFrame([(1, "a", "b")], "id bigint, name string, surname string")
    r = report(df)
    assert r[0] == (False, 1, 1)
    assert r[2] == (False, 1, None)
    assert r[1] == (True, 1, 0)


def test_empty_or_unknown_suites_refused(spark):
    df = spark.createDataFrame([(1, "a", "b", "T")], S)
    with pytest.raises(SuiteError):
        audit(df, Suite("empty", ()))
    with pytest.raises(SuiteError):
        Suite.from_spec('{"expectation_suite_name": "x", "expectations": [{"expectation_type": "nope", "kwargs": {}}]}')
    with pytest.raises(SuiteError):
        Suite.from_spec("{not json")


def test_failure_detail(spark):
    df = spark.createDataFrame(
        [(None, "a", "b", "X"), (None, "a", "b", "X"), (3, "a", "b", "Y"), (4, "a", "b", None)], S)
    got = sorted((tuple(r) for r in failures(df, CUSTOMER_CORE).collect()), key=str)
    assert got == sorted([(1, "expect_column_values_to_not_be_null", "id", None, 2),
                          (2, "expect_column_values_to_be_unique", "tax_id", "X", 2)], key=str)
    swapped = df.select("id", "surname", "name", "tax_id")
    cols = [tuple(r) for r in failures(swapped, Suite("s", (ColumnsMatch(("id", "name", "surname", "tax_id")),))).collect()]
    assert sorted(cols) == [(0, "expect_table_columns_to_match_ordered_list", "name", "surname", 1),
                            (0, "expect_table_columns_to_match_ordered_list", "surname", "name", 1)]


def test_many_checks_one_shuffle(spark):
    df = spark.createDataFrame([(1, "a", "b", "T")], S)
    suite = Suite("wide", (NotNull("id"), NotNull("name"), NotNull("surname"), Unique("tax_id"), Unique("id")))
    plan = audit(df, suite)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_touched_audit_equals_full_audit(spark):
    from gatehouse.operators.merge import upsert

    # made-up customers: main passes the suite, the batch creates repeats
    main = spark.createDataFrame([(1, "a", "b", "T1"), (2, "a", "b", "T2"), (3, "a", "b", "T3"), (4, "a", "b", None)], S)
    batch = spark.createDataFrame([(2, "x", "y", "T1"), (5, "x", "y", "T3"), (6, "x", "y", "T3"),
                                   (None, "x", "y", "T9"), (4, "x", "y", "T4")], S)
    staged = upsert(main, batch, ["id"])
    full = sorted(tuple(r) for r in audit(staged, CUSTOMER_CORE).collect())
    touched = sorted(tuple(r) for r in audit(staged, CUSTOMER_CORE, {c: batch for c in batch.columns}).collect())
    assert full == touched
    values = {c: batch for c in batch.columns}
    assert full == sorted(tuple(r) for r in audit(staged, CUSTOMER_CORE, values, broadcast_touched=True).collect())
    assert [r for r in full if r[1] == 2][0][-1] == 5
