"""Branch catalog behaviour on a small made-up table."""

from __future__ import annotations

from collections import Counter

import pytest

from gatehouse.catalog.warehouse import BranchError, PublishConflict, Warehouse
from gatehouse.plans import branch_jobs
from gatehouse.session import new_workspace
from tests import model

S = "id bigint, v string"


@pytest.fixture()
def wh(spark):
    w = Warehouse(spark, new_workspace(spark, "test-branches"))
    w.load("t", spark.createDataFrame([(1, "a"), (2, "b")], S))
    return w


def count(df):
    return df.count()


def test_fork_shares_data_and_isolates_writes(spark, wh):
    assert wh.create_branch("b1")
    assert wh.location("t", "b1") == wh.location("t")
    wh.write("t", spark.createDataFrame([(3, "c")], S).unionByName(wh.read("t", "b1")), "b1")
    assert count(wh.read("t")) == 2 and count(wh.read("t", "b1")) == 3


def test_create_again_keeps_contents(spark, wh):
    wh.create_branch("b1")
    wh.write("t", spark.createDataFrame([(9, "z")], S), "b1")
    assert not wh.create_branch("b1")
    assert [tuple(r) for r in wh.read("t", "b1").collect()] == [(9, "z")]


def test_publish_is_idempotent_and_keeps_branch(spark, wh):
    wh.create_branch("b1")
    old_reader = wh.read("t")
    wh.write("t", spark.createDataFrame([(9, "z")], S), "b1")
    assert wh.publish("b1") == ["t"]
    assert wh.publish("b1") == []
    assert wh.branch_exists("b1")
    assert count(wh.read("t")) == 1
    assert count(old_reader) == 2


def test_second_publisher_refused(spark, wh):
    wh.create_branch("b1")
    wh.create_branch("b2")
    wh.write("t", spark.createDataFrame([(1, "x")], S), "b1")
    wh.write("t", spark.createDataFrame([(1, "y")], S), "b2")
    wh.publish("b1")
    with pytest.raises(PublishConflict):
        wh.publish("b2")
    assert [tuple(r) for r in wh.read("t").collect()] == [(1, "x")]


def test_discard_and_errors(spark, wh):
    wh.create_branch("b1")
    wh.discard("b1")
    with pytest.raises(BranchError):
        wh.read("t", "b1")
    with pytest.raises(BranchError):
        wh.discard("main")
    with pytest.raises(BranchError):
        wh.create_branch("Bad-Name")
    with pytest.raises(BranchError):
        wh.write("t", spark.createDataFrame([(1, "x")], S), "main")
    assert count(wh.read("t")) == 2


def test_failed_write_leaves_branch_and_main(spark, wh):
    from pyspark.sql import functions as F

    wh.create_branch("b1")
    # a batch made to fail inside a write task
    broken = spark.createDataFrame([(1, "x")], S).withColumn("v", F.raise_error(F.lit("made-up failure")))
    with pytest.raises(Exception):
        wh.write("t", broken.select("id", F.col("v").cast("string")), "b1")
    assert count(wh.read("t", "b1")) == 2 and count(wh.read("t")) == 2


def test_names_with_a_line_break_are_refused(spark):
    wh = Warehouse(spark, new_workspace(spark, "names"))
    wh.load("t", spark.range(3))
    for call in (lambda: wh.discard("main\n"), lambda: wh.write("t", spark.range(1), "main\n")):
        with pytest.raises(BranchError):
            call()
    assert wh.read("t").count() == 3


def test_written_columns_are_the_ones_read_and_published(spark):
    wh = Warehouse(spark, new_workspace(spark, "columns"), buckets={"t": (2, ["id"])})
    wh.load("t", spark.sql("select 1L id, 'a' v"))
    wh.create_branch("b")
    wh.write("t", spark.sql("select 1L id, 7 w"), "b")
    assert [tuple(r) for r in wh.read("t", "b").collect()] == [(1, 7)]
    assert wh.tables() == ["t"]
    wh.publish("b")
    assert wh.read("t").columns == ["id", "w"]


def test_a_publish_that_fails_midway_moves_nothing(spark, monkeypatch):
    wh = Warehouse(spark, new_workspace(spark, "midway"))
    for table in ("a", "b"):
        wh.load(table, spark.range(1))
    wh.create_branch("x")
    for table in ("a", "b"):
        wh.write(table, spark.range(5), "x")
    repoint, calls = wh.repoint, []

    def failing(table, *args):
        calls.append(table)
        if len(calls) == 2:
            raise OSError("the catalog is away")
        repoint(table, *args)

    monkeypatch.setattr(wh, "repoint", failing)
    with pytest.raises(OSError):
        wh.publish("x")
    assert [wh.read(t).count() for t in ("a", "b")] == [1, 1]


def test_stacked_and_work_branches_hold_the_upserted_days(spark, small):
    main = [tuple(r[c] for c in model.COLS) for r in model.load(small, "customer_snapshot")]
    by_day = {}
    for r in model.load(small, "customer_changes"):
        by_day.setdefault(r["batch_date"], []).append(tuple(r[c] for c in model.COLS))
    staged = []
    for day in sorted(by_day):
        after = model.upsert(staged[-1] if staged else main, by_day[day])[0]
        staged += [after] if after else []
        if len(staged) == 2:
            break
    for job, want in ((branch_jobs.work_branch_session, staged[0]), (branch_jobs.stacked_publish, staged[1])):
        assert Counter(tuple(r) for r in job(spark, small).collect()) == Counter(want)


def test_a_stacked_branch_is_refused_if_main_moved_after_the_first_fork(spark, wh):
    for branch, source in (("lower", "main"), ("upper", "lower"), ("other", "main")):
        wh.create_branch(branch, source)
        wh.write("t", spark.createDataFrame([(9, branch)], S), branch)
    wh.publish("other")
    with pytest.raises(PublishConflict):
        wh.publish("upper")


def accounts(spark, rows):
    w = Warehouse(spark, new_workspace(spark, "test-accounts"))
    w.load("customer", spark.createDataFrame(rows, "id bigint, name string, surname string, tax_id string"))
    return w


def test_double_accounts_are_merged_once(spark):
    doubles = [(1, "b", None, None), (1, "a", "x", "T1"), (2, "a", "x", None), (2, "a", "x", None), (2, None, "x", None)]
    w = accounts(spark, [*doubles, (3, "c", "y", "T3")])
    for _ in range(2):  # the second run finds nothing to do
        assert branch_jobs.merge_double_accounts(w)
        assert Counter(map(tuple, w.read("customer").collect())) == Counter(
            [(1, "a", "x", "T1"), (2, "a", "x", None), (3, "c", "y", "T3")]
        )
        assert Counter(map(tuple, w.read("removed_accounts").collect())) == Counter(
            [(1, "b", None, None), (2, "a", "x", None), (2, None, "x", None)]
        )
        assert not w.branch_exists("double_accounts")


def test_double_accounts_stay_if_the_merged_table_fails_its_audit(spark):
    rows = [(1, "a", "x", "T1"), (1, "b", "x", "T2"), (None, "c", "y", None)]
    w = accounts(spark, rows)
    assert not branch_jobs.merge_double_accounts(w)
    assert Counter(map(tuple, w.read("customer").collect())) == Counter(rows)
    assert w.tables() == ["customer"]


def test_merged_snapshot_has_one_of_its_rows_for_each_id(spark, small):
    snapshot = {}
    for r in model.load(small, "customer_snapshot"):
        snapshot.setdefault(r["id"], []).append(tuple(r[c] for c in model.COLS))

    def order(row):
        return [(v is None, (v or "").encode()) for v in (row[3], row[1], row[2])]

    want = Counter(min(rows, key=order) for rows in snapshot.values())
    assert Counter(map(tuple, branch_jobs.without_double_accounts(spark, small).collect())) == want


def test_a_restarted_run_stages_a_small_day_without_shuffling_main(spark, small, monkeypatch):
    broadcast = []
    upsert = branch_jobs.upsert
    monkeypatch.setattr(branch_jobs, "upsert", lambda *given, **how: broadcast.append(how.get("broadcast_batch")) or upsert(*given, **how))
    branch_jobs.restarted_run(spark, small)
    assert broadcast == [True]
