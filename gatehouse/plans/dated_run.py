"""Daily batches through write-audit-publish, in date order.

Each day gets its own branch ``<prefix>yyyyMMdd`` of the main that the days
before it left. The rows it changes are written there, read back and audited,
then published or discarded; a rejected day never stops later days.

A day writes only the rows that it adds and takes away. Main is its last whole
copy plus the changes published since, and is written whole again once
``merge_after`` published days have gathered. All days that are due are worked
out together (:mod:`gatehouse.operators.timeline`), so a backlog of half a year
reads main a few times instead of twice a day.

The run keeps its records in its folder:

* ``log/days/``      one row per day run: outcome, counts and audit report;
* ``log/stored/``    which folders hold main and its changes; others are ignored;
* ``log/repeats/``   values that a rejected day's staged table repeats;
* ``log/ambiguous/`` the keys that made a day's merge fail;
* ``archive/``       the delivered rows of rejected days, by day.

The day log is the commit: rows written for days that it doesn't list count for
nothing. So a run that stopped anywhere goes on with the first day not logged,
and no day is skipped or applied twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from gatehouse.catalog.warehouse import MAIN, Warehouse
from gatehouse.functions.columns import BRANCH_PREFIX
from gatehouse.operators.audit import Suite
from gatehouse.operators.merge import conform
from gatehouse.operators.timeline import AMBIGUOUS, BEFORE, COPIES, STEP, Timeline, Totals, net, weighted
from gatehouse.plans.wap import MERGE_FAILED, PUBLISHED, REJECTED, broadcast_fits

REPORT = (
    "array<struct<suite: string, check_index: int, check_type: string, column_name: string, "
    "success: boolean, row_count: bigint, unexpected_count: bigint>>"
)
# step counts the batches run before; through is the last part of the feed that the batch was taken from (streams only).
DAY_LOG = (
    "batch_date date, branch string, batch_rows bigint, outcome string, failed_checks bigint, main_rows bigint, "
    "inserted_rows bigint, updated_rows bigint, changed_rows bigint, ambiguous_target_rows bigint, removed_rows bigint, "
    f"report {REPORT}, step bigint, through bigint"
)
# kind: 'main' (main whole after the step), 'changes' (row changes of steps up to this one), 'deleted', or 'expired' (the step's version).
STORED_LOG = "seq bigint, kind string, step bigint, location string"
# Rows of a step's batch for which its changes get one more file.
FILE_ROWS = 1_000_000


def branch_name(day: dt.date, prefix: str = BRANCH_PREFIX) -> str:
    return f"{prefix}{day:%Y%m%d}"


def report_days(first: dt.date, last: dt.date, window: int) -> list[dt.date]:
    """Days whose main is still read: the last ``window`` days up to ``last``, and the month ends since ``first``."""
    recent = [last - dt.timedelta(n) for n in range(window + 1)]
    run = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    return recent + [d for d in run if (d + dt.timedelta(1)).day == 1]


class VersionExpired(LookupError):
    """Main's version of that day was deleted by a clean-up."""


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was ever written there. Any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class DatedRun:
    """A dated run over one table, rooted at ``folder``."""

    spark: SparkSession
    folder: str
    table: str
    keys: list[str]
    suite: Suite
    day: str = "batch_date"
    branch_prefix: str = BRANCH_PREFIX
    # Published days after which main is written whole again.
    merge_after: int = 30

    def __post_init__(self) -> None:
        self.folder = self.folder.rstrip("/")
        # The catalog prefix follows from the folder, so a restarted run finds its branches.
        prefix = "gh" + hashlib.sha1(self.folder.encode()).hexdigest()[:10]
        self.wh = Warehouse(self.spark, f"{self.folder}/warehouse", prefix=prefix)
        # Folders that this object wrote, the only ones it may delete.
        self._written: set[str] = set()
        self._log: list | None = None
        self._stored: list | None = None
        self._schema: T.StructType | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    # -- records ----------------------------------------------------------------------

    def day_log(self) -> DataFrame:
        return read_written(self.spark, self.path("log/days"), DAY_LOG).withColumnRenamed("batch_date", self.day)

    def days_run(self) -> list:
        """The day log in the order the batches ran; a day may have further batches after later days."""
        if self._log is None:
            self._log = sorted(self.day_log().drop("report").collect(), key=lambda r: r["step"])
        return self._log

    def stored(self) -> list:
        if self._stored is None:
            self._stored = sorted(read_written(self.spark, self.path("log/stored"), STORED_LOG).collect())
        return self._stored

    def _append(self, rows: list[dict], schema: str, name: str) -> None:
        """Add rows to a log as one file, so that all of them count or none."""
        fields = self.spark.createDataFrame([], schema).schema
        # An Arrow table becomes a local relation, which is written without a Python-serialised RDD.
        arrays = {f.name: pa.array([r[f.name] for r in rows], to_arrow_type(f.dataType)) for f in fields}
        self.spark.createDataFrame(pa.table(arrays), fields).coalesce(1).write.mode("append").parquet(self.path(f"log/{name}"))
        self._log = self._stored = None

    def _store(self, *entries: tuple[str, int, str | None]) -> None:
        start = len(self.stored())
        self._append([{"seq": start + n, "kind": kind, "step": step, "location": at}
                      for n, (kind, step, at) in enumerate(entries)], STORED_LOG, "stored")

    def _fresh(self, name: str) -> str:
        location = self.path(f"{name}{uuid.uuid4().hex}")
        self._written.add(location)
        return location

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written to the run's folder and read back, for steps that several jobs read."""
        location = self._fresh(f"work/{label}-")
        df.write.parquet(location)
        return self.spark.read.schema(df.schema).parquet(location)

    def _hadoop(self, location: str, act):
        """``act`` on the file system that holds ``location`` and on its path there."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return act(path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path)

    def _delete(self, location: str) -> None:
        self._hadoop(location, lambda files, path: files.delete(path, True))

    # -- main -------------------------------------------------------------------------

    def seed_main(self, initial: DataFrame) -> None:
        """Publish the initial contents of main (the table before the first day)."""
        self._publish_whole(initial, BEFORE)

    def seeded(self) -> bool:
        return bool(self.stored())

    def _publish_whole(self, table: DataFrame, step: int) -> str:
        location = self._fresh("main/")
        self.wh.write_files(self.table, table, location)
        self._store(("main", step, location))
        self.wh.repoint(self.table, MAIN, location, table.schema)
        return location

    def _places(self, kind: str) -> list[tuple[int, str]]:
        deleted = {r["location"] for r in self.stored() if r["kind"] == "deleted"}
        return [(r["step"], r["location"]) for r in self.stored() if r["kind"] == kind and r["location"] not in deleted]

    def schema(self, *more: str) -> T.StructType:
        """Main's columns, then ``more`` columns of type bigint."""
        if self._schema is None:
            self._schema = self.spark.read.parquet(max(self._places("main"))[1]).schema
        return T.StructType([*self._schema.fields, *[T.StructField(c, T.LongType()) for c in more]])

    def _published(self, first: int, last: int | None = None) -> list[int]:
        """The published steps after ``first``, up to ``last``."""
        return [r["step"] for r in self.days_run()
                if r["outcome"] == PUBLISHED and r["step"] > first and (last is None or r["step"] <= last)]

    def _changes(self, steps: list[int]) -> DataFrame:
        """(``__step``, main's columns, ``__copies``): the rows that these steps added, and took away (below 0)."""
        schema = self.schema(COPIES, STEP)
        places = [at for last, at in self._places("changes") if steps and last >= steps[0]]
        if not places:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).option("basePath", self.path("changes")).parquet(*places)
        return stored.where(F.col(STEP).isin(steps)).select(schema.names)

    def _main_parts(self, step: int | None = None) -> tuple[DataFrame, list[int]]:
        """Main's last whole copy up to ``step``, and the steps published since."""
        base, location = max((s, n, at) for n, (s, at) in enumerate(self._places("main")) if step is None or s <= step)[::2]
        return self.spark.read.schema(self.schema()).parquet(location), self._published(base, step)

    def _main_rows(self) -> DataFrame:
        """Main's rows with ``__copies``, not yet net of the changes that took rows away."""
        whole, steps = self._main_parts()
        return weighted(whole).unionByName(self._changes(steps).drop(STEP)) if steps else weighted(whole)

    def _main(self, step: int | None = None) -> DataFrame:
        """Main after ``step``; only rows whose key changed since its whole copy are grouped."""
        whole, steps = self._main_parts(step)
        if not steps:
            return whole
        changes = self._changes(steps).drop(STEP)
        touched = changes.select(*self.keys).distinct()
        moved = net(weighted(whole.join(touched, self.keys, "left_semi")).unionByName(changes), whole.columns)
        copies = F.explode(F.sequence(F.lit(1), F.col(COPIES)))
        kept = whole.join(touched, self.keys, "left_anti").select(whole.columns)
        return kept.unionByName(moved.select(*whole.columns, copies.alias("n")).drop("n"))

    def main_final(self) -> DataFrame:
        """Main after the last day."""
        return self._main()

    def main_at(self, day: dt.date) -> DataFrame:
        """Main as it stood after ``day`` ran and before any later day did (the seed if no day up to it ran)."""
        return self._main(self._version(self._version_at(day)))

    def _version_at(self, day: dt.date) -> int:
        """The step that published main as of ``day``."""
        version = BEFORE
        for row in self.days_run():
            if row[0] > day:
                break
            version = row["step"] if row["outcome"] == PUBLISHED else version
        return version

    def _version(self, step: int) -> int:
        if any(r["kind"] == "expired" and r["step"] == step for r in self.stored()):
            raise VersionExpired(f"main after batch {step} was deleted")
        return step

    def merge(self) -> DataFrame:
        """Main, written whole and shown by the catalog's table; does nothing if it is whole already."""
        whole, steps = self._main_parts()
        if steps:
            self._publish_whole(self._main(), steps[-1])
        return self.wh.read(self.table, MAIN)

    # -- the run ----------------------------------------------------------------------

    def run(
        self, changes: DataFrame, removals: DataFrame | None = None, until: dt.date | None = None,
        days: Iterable[dt.date] | None = None, sound: bool = False,
    ) -> DataFrame:
        """Run the days of ``changes`` that were not run yet, in ascending order; returns the day log.

        ``until`` is the last day to run. ``days`` names the days to run instead,
        those without changes too. ``removals`` names keys by day whose rows are
        deleted from that day's staged table, after its upsert: repeated requests
        act once, null keys and keys not stored delete nothing, and a day with
        removals only is run with an empty batch. ``sound`` says that all days are
        expected to pass, which saves working that out first; each is audited all the same.
        """
        if days is None:
            days = {r[0] for t in (changes, removals) if t is not None for r in t.select(self.day).distinct().collect()}
        done = {r[0] for r in self.days_run()}
        due = sorted(d for d in days if d is not None and d not in done and (until is None or d <= until))
        self.run_batches(changes, due, removals, sound=sound)
        return self.day_log()

    def parts_run(self) -> dict[dt.date, int | None]:
        """The last part of the feed that each logged day's batches were taken from."""
        return {r[0]: r["through"] for r in self.days_run()}

    def run_batches(
        self, changes: DataFrame, days: list[dt.date], removals: DataFrame | None = None, through: int | None = None,
        sound: bool = False,
    ) -> None:
        """Stage, audit and publish or reject the batches of ``days``, in that order; days run before get a further batch."""
        if not days:
            return
        log = self.days_run()
        self.wh.repoint(self.table, MAIN, max(self._places("main"))[1], self.schema())  # a new session's catalog follows the log
        steps = {day: len(log) + n for n, day in enumerate(days)}
        step_of = self.spark.createDataFrame(list(steps.items()), f"__day date, {STEP} bigint")

        def stepped(rows: DataFrame) -> DataFrame:
            return rows.join(F.broadcast(step_of), F.col(f"`{self.day}`") == F.col("__day")).drop("__day")

        batches = conform(stepped(changes), self.schema(STEP))
        if removals is not None:
            removals = stepped(removals).select(STEP, *self.keys).dropna().distinct()
        before = set(self._written)
        batches = self.keep(batches, "batches")
        sizes = self._sizes(batches)
        small = broadcast_fits(self.spark, sum(r for r, _ in sizes.values()), sum(b for _, b in sizes.values()))
        line = Timeline(self._main_rows(), batches, self.keys, self.suite, self.keep, removals, small)
        start = self._start(line)
        self._run_steps(line, start, steps, {s: r for s, (r, _) in sizes.items()}, through, sound)
        for location in self._written - before:
            if location.startswith(self.path("work/")):
                self._delete(location)
                self._written.remove(location)
        if len(self._main_parts()[1]) >= self.merge_after:
            self.merge()

    def _sizes(self, batches: DataFrame) -> dict[int, tuple[int, int]]:
        """(rows, approximate bytes) of each step's batch."""
        width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in batches.columns), F.lit(16))
        return {step: (rows, size) for step, rows, size in batches.groupBy(STEP).agg(F.count("*"), F.sum(width)).collect()}

    def _start(self, line: Timeline) -> Totals:
        """Main's audit figures; a main that some day published has no faults to count."""
        log = self.days_run()
        if any(r["outcome"] == PUBLISHED for r in log):
            return Totals(log[-1]["main_rows"], (0,) * len(line.not_null), (0,) * len(line.unique))
        return line.totals()

    def _run_steps(
        self, line: Timeline, start: Totals, steps: dict[dt.date, int], batch_rows: dict[int, int], through: int | None, sound: bool
    ) -> None:
        order = list(steps.values())
        # Few outcomes depend on the days before, so one round tells what to stage; the written rows show if it was right.
        published, events = (set(order), None) if sound or len(order) == 1 else line.settle(order, start, (), 1)
        settled = False
        while True:
            events = events or line.keep(line.events(published), "events")
            staged, location = self._stage(line.moves(events, published), batch_rows)
            counted = line.value_counts(staged, published)
            counted = counted and line.keep(counted, "value-counts")
            effects = line.effects(events, staged, counted)
            figures = line.outcomes(effects, order, start, published)
            passed = {s for s, f in figures.items() if f and line.passes(f)}
            if passed - {order[-1]} == published - {order[-1]}:
                break
            # The written rows decide, whatever was expected.
            published, events = (passed, None) if settled else line.settle(order, start, line.expected(effects, order, start, published))
            settled = True
            self._delete(location)
            self._written.remove(location)
        branches = {day: branch_name(day, self.branch_prefix) for day in steps}
        for day, step in steps.items():
            self._open_branch(branches[day], f"{location}/{STEP}={step}" if figures[step] else None)
        rows, main_rows = [], start.rows
        for day, step in steps.items():
            effect, figure = effects.get(step, line.empty_effect()), figures[step]
            outcome = MERGE_FAILED if figure is None else PUBLISHED if step in passed else REJECTED
            counts = asdict(effect)
            if outcome == PUBLISHED:
                main_rows = figure.rows
            report = line.report(figure) if figure else []
            rows.append({
                "batch_date": day, "branch": branches[day], "batch_rows": batch_rows.get(step, 0), "outcome": outcome,
                "failed_checks": sum(not r["success"] for r in report) if figure else None, "main_rows": main_rows,
                **{f"{c}_rows": counts[c] if outcome == PUBLISHED else None for c in ("inserted", "updated", "changed")},
                "ambiguous_target_rows": None if figure else effect.ambiguous_rows,
                "removed_rows": effect.removed if figure else None,
                "report": report, "step": step, "through": through,
            })
        self._explain(line, events, counted, published, rows, start)
        self._store(("changes", order[-1], location))
        self._append(rows, DAY_LOG, "days")  # this publishes the days that passed
        for row in rows:
            self.wh.discard(row["branch"])
            if row["outcome"] == REJECTED:
                self._delete(f"{location}/{STEP}={row['step']}")

    def _stage(self, moves: DataFrame, rows: dict[int, int]) -> tuple[DataFrame, str]:
        """Write the rows that each step changes to a folder of its own and read them back.

        A step with many ``rows`` fills several files, dealt by key. Equal rows of a
        step have one key, so they are made net where the file is written.
        """
        location = self._fresh("changes/run=")
        files = [F.lit(n).cast("bigint") for s, size in rows.items() if size > FILE_ROWS for n in (s, -(-size // FILE_ROWS))]
        dealt = F.pmod(F.xxhash64(*self.keys), F.coalesce(F.create_map(*files)[F.col(STEP)], F.lit(1))) if files else F.lit(0)
        changes = moves.withColumn("__file", dealt).repartition(STEP, "__file")
        changes = net(changes, [STEP, "__file", *self.schema().names]).drop("__file")
        changes.write.partitionBy(STEP).parquet(location)
        return self.spark.read.schema(self.schema(COPIES, STEP)).parquet(location), location

    def _open_branch(self, branch: str, location: str | None) -> None:
        """A branch of main that holds the day's staged changes as its table ``<table>_changes``."""
        if self.wh.branch_exists(branch):  # left by a run that stopped
            self.wh.discard(branch)
        self.wh.open_branch(branch)
        if location:
            self.wh.repoint(f"{self.table}_changes", branch, location, self.schema(COPIES))

    def _explain(self, line: Timeline, events: DataFrame, counted: DataFrame | None, published: set[int], rows: list[dict], start: Totals) -> None:
        """Record why days were not published: ambiguous keys and repeated values."""
        day_of = {outcome: [(r["step"], r["batch_date"]) for r in rows if r["outcome"] == outcome] for outcome in (MERGE_FAILED, REJECTED)}
        if failed := day_of[MERGE_FAILED]:
            days = self.spark.createDataFrame(failed, f"{STEP} bigint, `{self.day}` date")
            keys = events.where(AMBIGUOUS).join(F.broadcast(days), STEP)
            keys = keys.select(*self.keys, F.col("m").alias("batch_rows"), F.col("held").alias("target_rows"), self.day)
            keys.write.mode("append").parquet(self.path("log/ambiguous"))
        if not (rejected := day_of[REJECTED]) or not line.unique:
            return
        days = F.broadcast(self.spark.createDataFrame(rejected, f"{STEP} bigint, `{self.day}` date"))
        steps = [step for step, _ in rejected]
        for column in line.unique:
            stuck = [s for s in steps if not published or s < min(published)] if any(start.repeats) else []
            found = line.staged_repeats(column, counted, steps, stuck).join(days, STEP).select(
                self.day, F.lit(column).alias("column_name"), "v", F.col("staged").alias("staged_rows"),
                F.col("batch").alias("batch_rows"), F.col("before").alias("main_rows"), STEP)
            found.write.mode("append").parquet(self.path("log/repeats"))

    # -- afterwards -------------------------------------------------------------------

    def audit_log(self) -> DataFrame:
        """The audit report of every staged day, one row per check."""
        return self.day_log().select(self.day, F.inline("report"))

    def ambiguous_log(self) -> DataFrame:
        """The keys that made a day's merge fail, with their rows in the batch and in main."""
        keys = ", ".join(f"`{k}` {self.schema()[k].dataType.simpleString()}" for k in self.keys)
        return read_written(self.spark, self.path("log/ambiguous"), f"{keys}, batch_rows bigint, target_rows bigint, `{self.day}` date").distinct()

    def archive_rejected(self, changes: DataFrame) -> str:
        """Copy the delivered rows of every rejected or merge-failed day, by day."""
        rejected = [r[0] for r in self.days_run() if r["outcome"] in (REJECTED, MERGE_FAILED)]
        target = self.path("archive")
        (
            changes.where(F.col(self.day).isin(rejected))
            .sortWithinPartitions(self.day)
            .write.mode("overwrite")
            .partitionBy(self.day)
            .parquet(target)
        )
        return target

    def staged_repeats(self, column: str) -> DataFrame:
        """(day, ``column``, staged_rows, batch_rows, main_rows) of each value that a rejected day's staged table repeats.

        They were recorded when the day was audited. Published days passed the
        audit and days whose merge failed staged nothing.
        """
        schema = (f"`{self.day}` date, column_name string, v string, staged_rows bigint, batch_rows bigint, "
                  f"main_rows bigint, {STEP} bigint")
        steps = [r["step"] for r in self.days_run() if r["outcome"] == REJECTED]
        found = read_written(self.spark, self.path("log/repeats"), schema)
        found = found.where((F.col("column_name") == column) & F.col(STEP).isin(steps)).dropDuplicates([STEP, "v"])
        value = F.col("v").cast(self.schema()[column].dataType).alias(column)
        return found.select(self.day, value, "staged_rows", "batch_rows", "main_rows")

    def row_change_log(self) -> DataFrame:
        """Rows each published day added to and removed from main, as they were staged.

        After :meth:`expire_versions` a kept version's day also has the changes of the versions deleted before it.
        """
        published = [(r["step"], r[0]) for r in self.days_run() if r["outcome"] == PUBLISHED]
        days = self.spark.createDataFrame(published, f"{STEP} bigint, `{self.day}` date")
        changes = self._changes([s for s, _ in published]).join(F.broadcast(days), STEP)
        side = F.when(F.col(COPIES) > 0, F.lit("added")).otherwise(F.lit("removed")).alias("side")
        return changes.select(self.day, *self.schema().names, side, F.abs(COPIES).alias("copies"))

    def row_history(self, initial: DataFrame) -> DataFrame:
        """Distinct rows with the spans in which main held them: ``valid_from`` and ``valid_to`` are published days.

        ``initial`` is main before the first day. ``valid_from`` is null for its
        rows, ``valid_to`` for rows that main still holds. Rows of keys that never
        changed are only made distinct; for the others the copies are summed over
        the recorded changes, at most one row for each day.
        """
        columns = initial.columns
        changes = self.row_change_log()
        touched = changes.select(*self.keys).distinct()
        never = F.lit(None).cast("date")
        still = initial.join(touched, self.keys, "left_anti").select(columns).distinct()
        copies = F.when(F.col("side") == "added", F.col("copies")).otherwise(-F.col("copies"))
        moved = net(weighted(initial.join(touched, self.keys, "left_semi").select(columns)), columns)
        moved = moved.withColumn("__day", never).unionByName(
            changes.select(*columns, copies.alias(COPIES), F.col(self.day).alias("__day")))
        in_order = Window.partitionBy(*columns).orderBy(F.col("__day").asc_nulls_first())
        held = F.sum(COPIES).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        moved = moved.withColumn("__held", held)
        # Only days on which a row comes or goes bound a span; another copy more or less doesn't.
        turns = moved.where((F.col("__held") == 0) | (F.col("__held") == F.col(COPIES)))
        spans = turns.withColumn("valid_to", F.lead("__day").over(in_order)).where("__held > 0")
        return still.select(*columns, never.alias("valid_from"), never.alias("valid_to")).unionByName(
            spans.select(*columns, F.col("__day").alias("valid_from"), "valid_to"))

    def expire_versions(self, window: int = 30) -> DataFrame:
        """Delete the versions of main that no report needs.

        Main as of each of the last ``window`` days and of each month end stays
        (:func:`report_days`), and so does the current main. The changes between
        two kept versions become one, and so does main's first whole copy with the
        changes up to the first kept version; what they were made of is deleted,
        if this object wrote it. Returns one row per version (0 is the table before
        the first day): ``version``, the day that published it, ``kept``, and the
        ``row_count`` read from it, null if it is gone. Reading main as of a day
        whose version is gone raises :class:`VersionExpired`.
        """
        self.merge()
        log = self.days_run()
        versions = [(BEFORE, None), *((r["step"], r[0]) for r in log if r["outcome"] == PUBLISHED)]
        gone = {r["step"] for r in self.stored() if r["kind"] == "expired"}
        needed = {versions[-1][0]}
        days = [r[0] for r in log]
        needed.update(self._version_at(d) for d in (report_days(min(days), max(days), window) if log else []))
        kept = [s for s, _ in versions if s in needed and s not in gone]
        drop = [s for s, _ in versions if s not in needed and s not in gone]
        if drop:
            self._squash(kept, drop)
        counts = self._row_counts(kept)
        rows = [(n, day, step in kept, counts.get(step)) for n, (step, day) in enumerate(versions)]
        return self.spark.createDataFrame(rows, f"version int, `{self.day}` date, kept boolean, row_count bigint")

    def _squash(self, kept: list[int], drop: list[int]) -> None:
        """Keep only what the ``kept`` versions need: the first one whole, and the net changes from each to the next."""
        current = max(self._places("main"))
        old = [place for place in self._places("main") + self._places("changes") if place != current]
        entries, first = [], kept[0]
        if first != current[0]:
            location = self._fresh("main/")
            self.wh.write_files(self.table, self._main(first), location)
            entries.append(("main", first, location))
        if later := self._published(first):
            to = self.spark.createDataFrame([(s, min(k for k in kept if k >= s)) for s in later], f"{STEP} bigint, __to bigint")
            changes = self._changes(later).join(F.broadcast(to), STEP).drop(STEP).withColumnRenamed("__to", STEP)
            sizes = dict(changes.groupBy(STEP).count().collect())
            entries.append(("changes", later[-1], self._stage(changes, sizes)[1]))
        self._store(*entries, *(("deleted", s, at) for s, at in old), *(("expired", s, None) for s in drop))
        for _, location in old:
            if location in self._written:
                self._delete(location)
                self._written.remove(location)

    def _row_counts(self, steps: list[int]) -> dict[int, int]:
        """Rows of main after each of these steps, read from its first whole copy and the changes since."""
        first = self._main(steps[0]).count()
        moved = dict(self._changes(self._published(steps[0])).groupBy(STEP).agg(F.sum(COPIES)).collect())
        return {s: first + sum(n for at, n in moved.items() if at <= s) for s in steps}


def apply_dated(
    spark: SparkSession,
    folder: str,
    table: str,
    initial: DataFrame,
    changes: DataFrame,
    keys: list[str],
    suite: Suite,
    day: str = "batch_date",
) -> DatedRun:
    """Run every day of ``changes`` through write-audit-publish on top of ``initial``.

    ``folder`` is the run's own folder on shared storage; the returned run
    gives its day log, main's final table and its history. Calling again on
    the same folder runs the days that its log doesn't have yet.
    """
    run = DatedRun(spark, folder, table, keys, suite, day=day)
    if not run.seeded():
        run.seed_main(initial)
    run.run(changes)
    return run
