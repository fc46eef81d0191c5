"""The change feed as a stream, published day by day through the audit gate.

The feed, one Parquet file or a folder of them, is read with Structured
Streaming. Every micro-batch (``foreachBatch``) splits off late rows (arrival
unknown, or on or after the batch day plus the arrival window), which go to a
side table and are never applied, and stores on-time rows by day. Files come in
any order, so days are closed when all that has arrived is stored: each day
whose arrival window the latest arrival has passed then runs through
write-audit-publish, oldest first, by
:class:`~gatehouse.plans.dated_run.DatedRun`. On-time rows that are delivered
after their day ran go through the gate as a further batch of that day.

Epoch outputs are written with overwrite, main is restored from the run's log,
and the log says up to which epoch a day's rows were run, so a restart from the
stream checkpoint neither skips nor reapplies a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.plans.dated_run import DatedRun


class GatedStream:
    """Stream ``feed_folder``/``feed_file`` through write-audit-publish into ``run``'s main."""

    def __init__(self, spark: SparkSession, run: DatedRun, feed_folder: str, feed_file: str,
                 late, arrival: str = "received_at"):
        self.spark = spark
        self.run = run
        self.feed_folder = feed_folder
        self.feed_file = feed_file
        self.late = late
        self.arrival = arrival
        self.schema = spark.read.parquet(f"{feed_folder.rstrip('/')}/{feed_file}").schema

    def path(self, name: str) -> str:
        return self.run.path(f"stream/{name}")

    def _stored(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _close_days(self, ended: bool) -> None:
        """Run the stored rows that no logged batch had, of the days that are closed (all days once the feed has ended)."""
        pending = self._stored("pending")
        if pending is None:
            return
        day, done = self.run.day, self.run.parts_run()
        through = pending.agg(F.max("epoch")).first()[0]
        todo = pending.where(F.col(day).isNotNull())
        if done:
            ran = self.spark.createDataFrame(list(done.items()), f"ran date, `{day} through` bigint")
            new = F.col("ran").isNull() | (F.col("epoch") > F.col(f"{day} through"))
            todo = todo.join(F.broadcast(ran), F.col(day) == F.col("ran"), "left").where(new).select(pending.columns)
        todo = todo.drop("epoch")
        closed = {r[0] for r in todo.select(day).distinct().collect()} if ended else self._closed(todo)
        self.run.run_batches(todo, sorted(closed), through=through)

    def _closed(self, todo: DataFrame) -> set:
        """The days for which a row arriving with the latest stored one would be late."""
        arrivals = [t.select(self.arrival) for t in (self._stored("pending"), self._stored("late")) if t is not None]
        latest = reduce(DataFrame.unionByName, arrivals).agg(F.max(self.arrival).alias(self.arrival))
        return {r[0] for r in todo.select(self.run.day).distinct().crossJoin(latest).where(self.late).collect()}

    def _on_batch(self, df: DataFrame, epoch_id: int) -> None:
        late = self.late
        df.where(late).write.mode("overwrite").parquet(self.path(f"late/epoch={epoch_id}"))
        df.where(~late).write.mode("overwrite").partitionBy(self.run.day).parquet(
            self.path(f"pending/epoch={epoch_id}"))

    def _feed(self) -> DataFrame:
        """The feed as a stream. A single file can only be streamed as the one match in its folder."""
        path = f"{self.feed_folder.rstrip('/')}/{self.feed_file}"
        stream = self.spark.readStream.schema(self.schema)
        if [f.rpartition("/")[2] for f in self.spark.read.parquet(path).inputFiles()] == [self.feed_file]:
            return stream.option("pathGlobFilter", self.feed_file).parquet(self.feed_folder)
        return stream.parquet(path)

    def run_to_end(self, ended: bool = False) -> None:
        """Process everything the feed holds now (available-now trigger), then run the closed days.

        ``ended`` says that nothing more will be delivered, which closes every day.
        """
        query = (
            self._feed().writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self._close_days(ended)

    def late_rows(self) -> DataFrame:
        stored = self._stored("late")
        if stored is None:
            return self.spark.createDataFrame([], self.schema)
        return stored.drop("epoch")
