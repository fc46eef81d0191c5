"""Work on many days must not grow with a pass over the table for each (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from gatehouse.operators.audit import CUSTOMER_CORE, Suite, Unique
from gatehouse.operators.daywise import DayWise
from gatehouse.operators.timeline import STEP, Timeline, weighted
from gatehouse.plans import customer as C
from gatehouse.plans import dated_run, profile_jobs
from gatehouse.plans.dated_run import DatedRun
from gatehouse.session import new_workspace

ROW = "id bigint, name string, surname string, tax_id string"


def _folder_with_failing_days(spark, path, days: int) -> str:
    """Tables in which every day but the last gives a second customer the tax number ``T1``."""
    spark.createDataFrame([(1, "a", "b", "T1"), (2, "a", "b", "T2")], ROW).write.parquet(f"{path}/customer_snapshot.parquet")
    first = dt.date(2024, 1, 1)
    feed = [(first + dt.timedelta(n), 2, "a", "b", "T1" if n < days - 1 else "T3") for n in range(days)]
    spark.createDataFrame(feed, f"batch_date date, {ROW}").write.parquet(f"{path}/customer_changes.parquet")
    return str(path)


def test_finding_the_first_passing_day_takes_as_many_jobs_for_many_days(spark, tmp_path):
    jobs = []
    for days in (3, 12):
        folder = _folder_with_failing_days(spark, tmp_path / str(days), days)
        spark.sparkContext.setJobGroup(f"pick-{days}", "pick a day")
        assert C.pick_day(spark, folder, "first_passing") == dt.date(2024, 1, days)
        assert C.pick_day(spark, folder, "first_rejected") == dt.date(2024, 1, 1)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"pick-{days}")))
    spark.sparkContext.setJobGroup("tests", "tests")
    assert jobs[1] <= jobs[0] + 5


def test_days_that_cannot_qualify_are_not_judged(spark, tmp_path, monkeypatch):
    judged = []
    verdicts = DayWise.verdicts
    monkeypatch.setattr(DayWise, "verdicts", lambda days: judged.append(len(days.days)) or verdicts(days))
    days = C.daywise(spark, _folder_with_failing_days(spark, tmp_path / "late", 20))
    assert days.first_day(passes=False) == dt.date(2024, 1, 1)
    assert days.first_day(passes=True) == dt.date(2024, 1, 20)
    assert judged == [16, 16, 4]

    # Customer 1 has two accounts, which would both get the tax number; the last day gives none.
    table = spark.createDataFrame([(1, "a", "b", None), (1, "c", "d", None)], ROW)
    feed = [(dt.date(2024, 1, n), 1, "a", "b", None if n == 3 else f"T{n}") for n in (1, 2, 3)]
    feed.append((dt.date(2024, 1, 4), None, "a", "b", "T4"))
    days = DayWise(table, spark.createDataFrame(feed, f"batch_date date, {ROW}"))
    judged.clear()
    assert days.first_day(passes=True) == dt.date(2024, 1, 3)
    assert judged == [1]


def test_days_expected_to_pass_are_staged_at_once_and_audited_all_the_same(spark, monkeypatch):
    settled = []
    settle = Timeline.settle
    monkeypatch.setattr(Timeline, "settle", lambda line, *given: settled.append(1) or settle(line, *given))
    for middle, outcomes, times in (("T4", ["published"] * 3, 0), ("T1", ["published", "rejected", "published"], 1)):
        run = DatedRun(spark, new_workspace(spark, "expected"), C.TABLE, C.KEYS, C.SUITE)
        run.seed_main(spark.createDataFrame([(1, "a", "b", "T1"), (2, "a", "b", "T2")], ROW))
        feed = [(dt.date(2024, 1, n), 2, "a", "b", tax_id) for n, tax_id in enumerate(("T3", middle, "T5"), 1)]
        run.run(spark.createDataFrame(feed, f"batch_date date, {ROW}"), sound=True)
        assert [r["outcome"] for r in run.days_run()] == outcomes
        assert sorted(r["tax_id"] for r in run.main_final().collect()) == ["T1", "T5"]
        assert len(settled) == times


def test_batch_rows_are_not_stored_again(spark):
    stored = []

    def keep(df, label):
        location = new_workspace(spark, label)
        df.write.parquet(location)
        stored.append(spark.read.schema(df.schema).parquet(location))
        return stored[-1]

    table = spark.createDataFrame([(1, "a", "b", "T1"), (2, "a", "b", "T2")], ROW)
    batch = spark.range(10, 60).select(
        F.lit(0).cast("bigint").alias(STEP), "id", F.lit("n").alias("name"), F.lit("s").alias("surname"), F.col("id").cast("string").alias("tax_id"))
    Timeline(weighted(table), batch, ["id"], CUSTOMER_CORE, keep)
    assert sum(t.count() for t in stored) == 0


def test_exact_profile_counts_each_column_by_itself(spark, small):
    plan = profile_jobs.exact_profile(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # which would put every column's values into one table in memory


def test_the_days_are_staged_after_one_round_and_again_only_if_it_was_wrong(spark, monkeypatch):
    calls = []
    for owner, name in ((Timeline, "events"), (DatedRun, "_stage")):
        real = getattr(owner, name)
        monkeypatch.setattr(owner, name, lambda *given, name=name, real=real: calls.append(name) or real(*given))
    # The second day repeats the first day's new tax number, which it can't know alone.
    for second, outcomes, staged in (("T4", ["published"] * 3, 1), ("T3", ["published", "rejected", "published"], 2)):
        calls.clear()
        run = DatedRun(spark, new_workspace(spark, "staged"), C.TABLE, C.KEYS, C.SUITE)
        run.seed_main(spark.createDataFrame([(1, "a", "b", "T1"), (2, "a", "b", "T2")], ROW))
        feed = [(dt.date(2024, 1, n), key, "a", "b", tax_id) for n, (key, tax_id) in enumerate(((3, "T3"), (4, second), (5, "T5")), 1)]
        run.run(spark.createDataFrame(feed, f"batch_date date, {ROW}"))
        assert [r["outcome"] for r in run.days_run()] == outcomes
        assert calls.count("_stage") == staged
        assert calls.count("events") == staged + 1
        assert len(list(Path(run.path("changes")).iterdir())) == 1


def test_a_large_day_fills_several_files(spark, monkeypatch):
    monkeypatch.setattr(dated_run, "FILE_ROWS", 100)
    run = DatedRun(spark, new_workspace(spark, "large-day"), C.TABLE, C.KEYS, C.SUITE)
    run.seed_main(spark.createDataFrame([(1, "a", "b", "T1")], ROW))
    feed = spark.range(2, 1002).selectExpr(
        "IF(id < 900, DATE'2024-01-01', DATE'2024-01-02') AS batch_date", "id", "'n' AS name", "'s' AS surname", "CAST(id AS string) AS tax_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which joins files as small as these
    try:
        run.run(feed)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [len(list(Path(run.path("changes")).glob(f"run=*/{STEP}={step}/*.parquet"))) for step in (0, 1)]
    assert 1 < files[0] <= 9 and 1 <= files[1] <= 2
    assert run.main_final().count() == 1001


def test_only_values_that_may_be_repeated_are_counted_by_step(spark):
    """Made-up customers: most keep a tax number of their own, so no staged table can repeat it."""
    rows = [(n, "a", "b", f"T{n}") for n in range(100)] + [(100, "a", "b", None), (100, "c", "d", None)]
    batches = [(0, n, "x", "b", f"T{n}") for n in range(50)]  # the same numbers again
    batches += [(0, 200, "a", "b", "T60"), (1, 100, "a", "b", "N1"), (1, None, "a", "b", "N2"), (2, 201, "a", "b", "N3")]
    batches += [(0, 202, "a", "b", "N4"), (1, 203, "a", "b", "N4")]
    for small in (False, True):
        line = Timeline(
            weighted(spark.createDataFrame(rows, ROW)), spark.createDataFrame(batches, f"{STEP} bigint, {ROW}"),
            ["id"], Suite("unique", (Unique("id"), Unique("tax_id"))), lambda df, label: df.localCheckpoint(), small=small)
        held = {(line.unique[k], v): copies for k, v, copies in line.held.collect()}
        assert held == {("id", "100"): 2, ("tax_id", "T60"): 1, ("tax_id", "N1"): 0, ("tax_id", "N2"): 0, ("tax_id", "N4"): 0}
        counted = line.value_counts(line.moves(line.events(()), ()), ())
        # Customer 100 has two rows, which both get the number N1.
        assert {tuple(r) for r in counted.select(STEP, "v", "before", "staged").collect()} == {(0, "T60", 1, 2), (1, "N1", 0, 2)}
