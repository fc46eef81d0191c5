"""Row-to-file lineage survives shuffles and joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from gatehouse.plans import customer as C
from gatehouse.sources.lineage import with_source_file


def test_file_name_survives_join_and_shuffle(spark, medium):
    tagged = with_source_file(C.snapshot(spark, medium))
    joined = tagged.join(C.changes(spark, medium).select("id", "batch_date"), "id").repartition(5, "batch_date")
    names = {r[0] for r in joined.groupBy("filename").count().select("filename").collect()}
    assert names == {"customer_snapshot.parquet"}
    full = with_source_file(C.snapshot(spark, medium), full_path=True).select(F.max("filename")).collect()[0][0]
    assert full.endswith("/customer_snapshot.parquet")


def test_apply_dated_resumes_on_its_folder(spark, small):
    from gatehouse.plans.dated_run import apply_dated
    from gatehouse.session import new_workspace

    folder = new_workspace(spark, "apply-dated")
    feed = C.changes(spark, small).where(F.col("batch_date") < "2024-01-08")
    first = apply_dated(spark, folder, C.TABLE, C.snapshot(spark, small), feed, C.KEYS, C.SUITE)
    again = apply_dated(spark, folder, C.TABLE, C.snapshot(spark, small), feed, C.KEYS, C.SUITE)
    assert again.day_log().count() == first.day_log().count() == 7
    assert sorted(map(tuple, again.main_final().collect()), key=str) == sorted(
        map(tuple, first.main_final().collect()), key=str)
