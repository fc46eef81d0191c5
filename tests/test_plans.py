"""Physical plans: the merge never shuffles the target's rows when the batch
is broadcast, scans are pruned, and no Python UDF runs in the hot path."""

from __future__ import annotations

import datetime as dt

from gatehouse.operators.merge import upsert
from gatehouse.plans import customer as C


def physical(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_upsert_keeps_target_in_place(spark, medium):
    target = C.snapshot(spark, medium)
    batch = C.day_batch(C.changes(spark, medium), dt.date(2024, 1, 2))
    plan = physical(upsert(target, batch, ["id"], broadcast_batch=True))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # only key sets are repartitioned; the target's payload columns never are
    assert all("name" not in line and "tax_id" not in line for line in exchanges)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "EqualTo(batch_date,2024-01-02)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def _subtrees_with_exchange(plan: str) -> list[str]:
    """The text under every Exchange node of a physical plan string."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    out = []
    for i, line in enumerate(lines):
        if "Exchange" in line and "Broadcast" not in line:
            j = i + 1
            while j < len(lines) and depth[j] > depth[i]:
                j += 1
            out.append("\n".join(lines[i:j]))
    return out


def test_bucketed_target_is_not_shuffled_for_a_large_batch(spark, medium):
    from gatehouse.catalog.warehouse import Warehouse
    from gatehouse.session import new_workspace

    wh = Warehouse(spark, new_workspace(spark, "bucketed-plan"), buckets={"customer": (8, ["id"])})
    wh.load("customer", C.snapshot(spark, medium))
    batch = C.day_batch(C.changes(spark, medium), dt.date(2024, 1, 2))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(upsert(wh.read("customer"), batch, ["id"], insert_partitions=8))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    assert all("/data/customer/" not in sub for sub in _subtrees_with_exchange(plan))


def test_more_checks_add_no_scans(spark, medium):
    from gatehouse.operators.audit import NotNull, Suite, Unique, audit

    table = C.snapshot(spark, medium)
    small = physical(audit(table, Suite("one", (NotNull("id"),))))
    wide = physical(audit(table, Suite("wide", (NotNull("id"), NotNull("name"), NotNull("surname"),
                                                NotNull("tax_id"), Unique("tax_id"), Unique("id")))))
    assert small.count("FileScan") == wide.count("FileScan") == 1
