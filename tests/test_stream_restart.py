"""The streaming publisher restarted from its checkpoint neither skips nor reapplies a day."""

from __future__ import annotations

import shutil
from collections import Counter

from pyspark.sql import functions as F

from gatehouse.plans import customer as C
from gatehouse.plans.dated_run import DatedRun
from gatehouse.session import new_workspace
from gatehouse.streaming.changes_stream import GatedStream


def test_restart_resumes_without_reapplying(spark, small):
    folder = new_workspace(spark, "stream-restart")
    run = DatedRun(spark, folder, C.TABLE, C.KEYS, C.SUITE, day=C.DAY)
    run.seed_main(C.snapshot(spark, small))
    GatedStream(spark, run, small, "customer_changes.parquet", C.is_late()).run_to_end(ended=True)
    days = run.day_log().count()
    main = Counter(map(tuple, run.main_final().collect()))

    # A new process picks the same folder up: same checkpoint, same run log.
    again = DatedRun(spark, folder, C.TABLE, C.KEYS, C.SUITE, day=C.DAY)
    GatedStream(spark, again, small, "customer_changes.parquet", C.is_late()).run_to_end(ended=True)
    assert again.day_log().count() == days
    assert Counter(map(tuple, again.main_final().collect())) == main


def test_a_feed_of_many_files_in_any_order_gives_the_same_result(spark, small, tmp_path):
    feed = spark.read.parquet(f"{small}/customer_changes.parquet").where("batch_date < '2024-01-04'")
    for name, parts in (("one", 1), ("many", 5)):
        feed.repartition(parts).write.parquet(str(tmp_path / name / "customer_changes.parquet"))
    (tmp_path / "file").mkdir()
    (part,) = (tmp_path / "one" / "customer_changes.parquet").glob("part-*")
    shutil.copy(part, tmp_path / "file" / "customer_changes.parquet")
    results = []
    for source in ("file", "many"):
        run = DatedRun(spark, new_workspace(spark, "stream-feed"), C.TABLE, C.KEYS, C.SUITE, day=C.DAY)
        run.seed_main(C.snapshot(spark, small))
        stream = GatedStream(spark, run, str(tmp_path / source), "customer_changes.parquet", C.is_late())
        stream.run_to_end(ended=True)
        results.append([Counter(map(tuple, t.collect())) for t in (run.main_final(), stream.late_rows())])
    assert results[0] == results[1]
    assert sum(results[0][1].values()) == feed.where(C.is_late()).count()
    assert results[0][0] != Counter(map(tuple, C.snapshot(spark, small).collect()))


def test_rows_delivered_in_several_runs_are_all_applied(spark, small, tmp_path):
    # Made-up customers: (id, day of January, day of arrival), one list for each delivery.
    deliveries = [[(901, 1, 1), (902, 2, 2)], [(903, 1, 2), (904, 4, 4)], [(905, 1, 2)]]
    like = spark.read.parquet(f"{small}/customer_changes.parquet").where(~C.is_late()).limit(1)
    folder, seen = new_workspace(spark, "stream-deliveries"), []
    for n, rows in enumerate(deliveries):
        for i, day, arrival in rows:
            new = {"id": i + 10**9, "tax_id": f"made-up-{i}", C.DAY: f"2024-01-0{day}", "received_at": f"2024-01-0{arrival} 12:00:00"}
            row = like.withColumns({k: F.lit(v).cast(like.schema[k].dataType) for k, v in new.items()})
            row.write.mode("append").parquet(str(tmp_path / "customer_changes.parquet"))
        run = DatedRun(spark, folder, C.TABLE, C.KEYS, C.SUITE, day=C.DAY)
        if not n:
            run.seed_main(C.snapshot(spark, small).limit(5))
        GatedStream(spark, run, str(tmp_path), "customer_changes.parquet", C.is_late()).run_to_end(ended=n == 2)
        seen.append({r.id - 10**9 for r in run.main_final().where("tax_id like 'made-up-%'").collect()})
    assert seen == [set(), {901, 902, 903}, {901, 902, 903, 904, 905}]
    again = DatedRun(spark, folder, C.TABLE, C.KEYS, C.SUITE, day=C.DAY)
    assert Counter(map(tuple, again.main_final().collect())) == Counter(map(tuple, run.main_final().collect()))
