"""The dated run and its reports against the row-by-row model."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.timeline import Timeline
from gatehouse.plans import customer as C
from gatehouse.plans import run_jobs
from gatehouse.plans.dated_run import DatedRun, VersionExpired, apply_dated
from gatehouse.session import new_workspace
from gatehouse.streaming import jobs as stream_jobs
from tests import model


@pytest.fixture(scope="module")
def expected(small):
    snapshot = model.load(small, "customer_snapshot")
    changes = model.load(small, "customer_changes")
    return model.run(snapshot, changes)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_day_outcomes(spark, small, expected):
    results, _ = expected
    got = {r["batch_date"]: r for r in run_jobs.dated_outcomes(spark, small).collect()}
    assert len(got) == len(results)
    for want in results:
        have = got[want["batch_date"]]
        assert have["outcome"] == want["outcome"], want["batch_date"]
        assert have["failed_checks"] == want["failed_checks"]
        assert have["main_rows"] == want["main_rows"]
        assert have["batch_rows"] == want["batch_rows"]
        assert have["branch"] == f"customer_update_{want['batch_date']:%Y%m%d}"


def test_final_and_dated_main(spark, small, expected):
    results, versions = expected
    last = results[-1]["batch_date"]
    assert rows(run_jobs.main_after_all(spark, small)) == Counter(versions[last])
    busiest = C.pick_day(spark, small, "busiest")
    assert rows(run_jobs.main_as_of(spark, small)) == Counter(versions[busiest])


def test_publish_counts(spark, small, expected):
    results, _ = expected
    want = {r["batch_date"]: (r["inserted"], r["updated"], r["changed"], r["main_rows"])
            for r in results if r["outcome"] == "published"}
    got = {r[0]: tuple(r[1:]) for r in run_jobs.publish_counts(spark, small).collect()}
    assert got == want


def test_row_changes(spark, small, expected):
    results, versions = expected
    want = Counter()
    for r in results:
        if r["outcome"] != "published":
            continue
        diff = Counter(versions[r["batch_date"]])
        diff.subtract(Counter(r["before"]))
        for row, n in diff.items():
            if n:
                want[(r["batch_date"], *row, "added" if n > 0 else "removed", abs(n))] += 1
    assert rows(run_jobs.published_rows_log(spark, small)) == want


def test_rejection_reasons(spark, small, expected):
    results, _ = expected
    want = Counter()
    for r in results:
        if r["outcome"] == "merge_failed":
            want[(r["batch_date"], "merge_cardinality", "id", r["ambiguous_target_rows"])] += 1
        elif r["outcome"] == "rejected":
            for kind, n in r["report"]:
                if n:
                    want[(r["batch_date"], kind, "id" if "null" in kind else "tax_id", n)] += 1
    assert rows(run_jobs.rejection_reasons(spark, small)) == want


def test_rejected_tax_ids(spark, small, expected):
    results, versions = expected
    batches = {}
    for r in model.load(small, "customer_changes"):
        batches.setdefault(r["batch_date"], []).append(tuple(r[c] for c in model.COLS))
    want = Counter()
    for r in results:
        if r["outcome"] == "rejected":
            main, batch = versions[r["batch_date"]], batches[r["batch_date"]]
            staged, in_batch, in_main = (Counter(x[3] for x in t) for t in (model.upsert(main, batch)[0], batch, main))
            want.update((r["batch_date"], v, n, in_batch[v], in_main[v]) for v, n in staged.items() if v is not None and n > 1)
    assert rows(run_jobs.rejected_tax_ids(spark, small)) == want


def test_archive_holds_rejected_days(spark, small, expected):
    results, _ = expected
    bad = {r["batch_date"] for r in results if r["outcome"] != "published"}
    archived = run_jobs.rejected_archive(spark, small)
    feed = C.changes(spark, small)
    assert archived.columns == feed.columns
    assert rows(archived) == rows(feed.where(F.col("batch_date").isin(list(bad))))


def test_scheduled_runs(spark, small, expected):
    results, _ = expected
    outcome = {r["batch_date"]: r["outcome"] for r in results}
    report = run_jobs.scheduled_runs(spark, small).collect()
    ran = [r for r in report if r["action"] == "ran"]
    assert len({r["batch_date"] for r in ran}) == len(ran)
    for r in report:
        if r["action"] == "ran":
            assert r["outcome"] == outcome[r["batch_date"]]
        else:
            assert r["outcome"] is None
        assert (r["action"] == "invalid") == (r["batch_date"] is None)


def test_stream_publishes_on_time_rows_only(spark, small):
    snapshot = model.load(small, "customer_snapshot")
    late_ids = {r["change_id"] for r in C.changes(spark, small).where(C.is_late()).select("change_id").collect()}
    on_time = [r for r in model.load(small, "customer_changes") if r["change_id"] not in late_ids]
    results, versions = model.run(snapshot, on_time)
    assert rows(stream_jobs.streamed_main(spark, small)) == Counter(versions[results[-1]["batch_date"]])
    late = stream_jobs.streamed_late_rows(spark, small)
    assert late.count() == C.changes(spark, small).where(C.is_late()).count()


@pytest.mark.parametrize("threshold", ["-1", "100MB"])
def test_batches_of_any_size_give_the_same_run(spark, small, threshold):
    """With and without broadcast batches, and in two calls instead of one, the outcomes are the model's."""
    days = sorted(r[0] for r in C.changes(spark, small).select(C.DAY).distinct().collect())[:30]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        run = C.new_run(spark, small)
        run.merge_after = 5
        run.run(C.changes(spark, small), until=days[9])
        log = run.run(C.changes(spark, small), until=days[-1]).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    results, mains = model.run(model.load(small, "customer_snapshot"), model.load(small, "customer_changes"), days)
    got = {r["batch_date"]: (r["outcome"], r["failed_checks"], r["main_rows"]) for r in log}
    assert got == {r["batch_date"]: (r["outcome"], r["failed_checks"], r["main_rows"]) for r in results}
    assert rows(run.main_final()) == Counter(mains[days[-1]])
    assert rows(run.main_at(days[4])) == Counter(mains[days[4]])


def test_main_history(spark, small, expected):
    results, _ = expected
    version, want = 0, []
    for r in results:
        version += r["outcome"] == "published"
        want.append((r["batch_date"], r["outcome"], version, r["main_rows"]))
    got = sorted(tuple(r) for r in run_jobs.main_history(spark, small).collect())
    assert got == want


def test_a_feed_delivered_in_parts_gives_the_same_run_wherever_a_call_stops(spark, small, monkeypatch):
    feed = C.changes(spark, small)
    days = sorted(r[0] for r in feed.select(C.DAY).distinct().collect())[:6]
    folder = new_workspace(spark, "parts")

    class Stopped(Exception):
        pass

    def deliver(last, stop_at=None):
        def stop(*_):
            raise Stopped

        with monkeypatch.context() as patch:
            if stop_at:
                patch.setattr(*stop_at, stop)
            return apply_dated(spark, folder, C.TABLE, C.snapshot(spark, small), feed.where(F.col(C.DAY) <= last), C.KEYS, C.SUITE)

    stops = [(DatedRun, "_store"), (Timeline, "settle"), (DatedRun, "_stage"), (DatedRun, "_open_branch"), (DatedRun, "_explain")]
    for stop in stops:  # nothing is committed before the day log is written
        with pytest.raises(Stopped):
            deliver(days[2], stop)
    deliver(days[2])
    deliver(days[3])
    with pytest.raises(Stopped):
        deliver(days[5], (DatedRun, "_explain"))
    run = deliver(days[5])
    results, mains = model.run(model.load(small, "customer_snapshot"), model.load(small, "customer_changes"), days)
    got = [(r["batch_date"], r["outcome"], r["main_rows"]) for r in run.day_log().orderBy("step").collect()]
    assert got == [(r["batch_date"], r["outcome"], r["main_rows"]) for r in results]
    assert rows(run.main_final()) == Counter(mains[days[-1]])


def test_only_missing_records_count_as_none(spark, small, tmp_path):
    run = DatedRun(spark, str(tmp_path), C.TABLE, C.KEYS, C.SUITE, day=C.DAY)
    assert run.days_run() == []
    (tmp_path / "log" / "days").mkdir(parents=True)
    (tmp_path / "log" / "days" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        DatedRun(spark, str(tmp_path), C.TABLE, C.KEYS, C.SUITE, day=C.DAY).days_run()


def test_results_follow_a_file_that_was_replaced(spark, small, tmp_path):
    feed = C.changes(spark, small).where("batch_date < '2024-01-03'")
    even = feed.limit(feed.count() // 2 * 2).toPandas()
    C.snapshot(spark, small).toPandas().to_parquet(tmp_path / "customer_snapshot.parquet")
    mains = []
    for surname in ("Before", "After"):  # made up for the test
        even.assign(surname=surname).to_parquet(tmp_path / "customer_changes.parquet", coerce_timestamps="us")
        mains.append(rows(run_jobs.main_after_all(spark, str(tmp_path))))
    assert mains[0] != mains[1]


def test_a_day_writes_only_the_rows_that_it_changes(spark, small):
    days = sorted(r[0] for r in C.changes(spark, small).select(C.DAY).distinct().collect())
    run = C.new_run(spark, small)
    log = run.run(C.changes(spark, small), until=days[19]).where("outcome = 'published'").collect()
    assert len([p for p in Path(run.path("main")).iterdir()]) == 1
    written = spark.read.parquet(run.path("changes"))
    assert written.count() <= sum(2 * r["changed_rows"] + r["inserted_rows"] for r in log)


def test_expired_versions_are_gone_and_the_others_read_as_before(spark, small):
    days = sorted(r[0] for r in C.changes(spark, small).select(C.DAY).distinct().collect())[24:36]  # over a month end
    run = C.new_run(spark, small)
    run.run(C.changes(spark, small), days=days)
    results, mains = model.run(model.load(small, "customer_snapshot"), model.load(small, "customer_changes"), days)
    published = [r["batch_date"] for r in results if r["outcome"] == "published"]
    needed = [d for d in days if d >= days[-1] - dt.timedelta(2) or (d + dt.timedelta(1)).day == 1]
    kept = {max((p for p in published if p <= d), default=None) for d in needed}
    assert 1 < len(kept) < len(published)

    got = sorted(tuple(r) for r in run.expire_versions(window=2).collect())
    assert [r[1] for r in got] == [None, *published]
    assert {r[1] for r in got if r[2]} == kept
    assert all(r[3] == (len(mains[r[1]]) if r[2] else None) for r in got)
    for day in needed:
        assert rows(run.main_at(day)) == Counter(mains[day])
    gone = next(d for d in published if d not in kept)
    with pytest.raises(VersionExpired):
        run.main_at(gone)
    assert sorted(tuple(r) for r in run.expire_versions(window=2).collect()) == got
    assert len(list(Path(run.path("main")).iterdir())) == 2  # the first kept version and the current one
    assert len(list(Path(run.path("changes")).iterdir())) == 1

    # A later process resumes from the log, and its clean-up keeps fewer versions.
    again = DatedRun(spark, run.folder, C.TABLE, C.KEYS, C.SUITE, day=C.DAY)
    again.run(C.changes(spark, small), days=days)
    assert rows(again.main_final()) == Counter(mains[days[-1]])
    assert {r[1] for r in again.expire_versions(window=0).collect() if r[2]} <= kept
    assert rows(again.main_final()) == Counter(mains[days[-1]])


def test_customer_history_agrees_with_main_on_every_day(spark, small, expected):
    results, mains = expected
    history = [tuple(r) for r in run_jobs.customer_history(spark, small).collect()]
    assert len(set(history)) == len(history)
    for day in [r["batch_date"] for r in results][::9] + [results[-1]["batch_date"]]:
        held = [h[:4] for h in history if (h[4] is None or h[4] <= day) and (h[5] is None or h[5] > day)]
        assert len(held) == len(set(held))
        assert set(held) == set(mains[day])


def test_removals_are_published_or_rejected_with_their_day(spark, small):
    requests, changes = model.load(small, "customer_removals"), model.load(small, "customer_changes")
    first = sorted({r["batch_date"] for r in changes})[:8]
    # Made up for the test: a day with removals only, of a stored, a repeated, an unknown and a null id.
    alone = dt.date(2023, 12, 31)
    main = [tuple(r[c] for c in model.COLS) for r in model.load(small, "customer_snapshot")]
    made_up = [(alone, main[0][0]), (alone, main[0][0]), (alone, -5), (alone, None)]
    # And on every day the removal of a row that the day's batch has just written.
    written = {r["batch_date"]: r["id"] for r in changes if r["batch_date"] in first}
    named = made_up + list(written.items()) + [(r["batch_date"], r["id"]) for r in requests if r["batch_date"] in first]

    run = C.new_run(spark, small)
    log = run.run(C.changes(spark, small).where(F.col(C.DAY).isin(first)), spark.createDataFrame(named, "batch_date date, id bigint"))
    got = [tuple(r) for r in log.orderBy(C.DAY).select(C.DAY, "outcome", "failed_checks", "removed_rows", "main_rows").collect()]

    want, moves = [], Counter()
    for day in [alone, *first]:
        batch = [tuple(r[c] for c in model.COLS) for r in changes if r["batch_date"] == day]
        ids = {i for d, i in named if d == day and i is not None}
        staged, ambiguous, *_ = model.upsert(main, batch)
        if ambiguous:
            want.append((day, "merge_failed", None, None, len(main)))
            continue
        left = [r for r in staged if r[0] not in ids]
        failed = sum(n > 0 for _, n in model.audit(left))
        if not failed:
            added, taken = Counter(left) - Counter(main), Counter(main) - Counter(left)
            moves.update((day, *r, side, n) for side, part in (("added", added), ("removed", taken)) for r, n in part.items())
            main = left
        want.append((day, "rejected" if failed else "published", failed, len(staged) - len(left), len(main)))
    assert got == want
    assert sum(r[3] or 0 for r in got) > len(first) / 2
    assert rows(run.main_final()) == Counter(main)
    assert rows(run.row_change_log().select(C.DAY, *model.COLS, "side", "copies")) == moves
