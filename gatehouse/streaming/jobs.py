"""Jobs over the streaming publisher of the customer change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.plans import customer as C
from gatehouse.plans.dated_run import DatedRun
from gatehouse.session import new_workspace
from gatehouse.streaming.changes_stream import GatedStream

_streams: dict = {}


def gated_stream(spark: SparkSession, folder: str) -> GatedStream:
    """Run the streaming publisher over ``folder``'s change feed once per session and input files."""
    key = (spark.sparkContext.applicationId, folder, C.input_version(spark, folder))
    if key not in _streams:
        run = DatedRun(spark, new_workspace(spark, "changes-stream"), C.TABLE, C.KEYS, C.SUITE, day=C.DAY)
        run.seed_main(C.snapshot(spark, folder))
        stream = GatedStream(spark, run, folder, "customer_changes.parquet", C.is_late())
        stream.run_to_end(ended=True)
        _streams[key] = stream
    return _streams[key]


def streamed_main(spark: SparkSession, folder: str) -> DataFrame:
    """Main's customer table after the stream published every closed day."""
    return gated_stream(spark, folder).run.main_final()


def streamed_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The stream's side output: change rows that missed their day's arrival window."""
    return gated_stream(spark, folder).late_rows().select("change_id", C.DAY, "received_at", "source", "id")
