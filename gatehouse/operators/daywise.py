"""What upserting each day's batch *alone* into one fixed target would do.

Answering "would day D's merge fail, and would its staged table pass the
suite?" for every day by staging 182 copies of the target costs days x table.
Here the rows that the batches touch are worked out once for all days and
stored (a :class:`~gatehouse.operators.timeline.Timeline` of which no step is
published); every per-day figure is then derived from that table. The work is
proportional to target + changes.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.operators.audit import CUSTOMER_CORE, Suite, _stat_names
from gatehouse.operators.merge import conform
from gatehouse.operators.timeline import BEFORE, COPIES, STEP, Timeline, weighted
from gatehouse.session import new_workspace

#: Days that are judged before all others when only the first day with some verdict is wanted.
EARLY = 16


class DayWise:
    """Per-day merge analysis of ``changes`` (one batch per ``day`` value) against ``target``."""

    def __init__(
        self, target: DataFrame, changes: DataFrame, key: str = "id", day: str = "batch_date", suite: Suite = CUSTOMER_CORE
    ) -> None:
        self.key = key
        self.day = day
        self.columns = target.columns
        self.suite = suite
        self.target = target
        self.batch = changes.select(day, *[F.col(c) for c in self.columns])
        conform(self.batch.drop(day), target.schema)  # fail early on missing or unsafe columns

    # -- keys -------------------------------------------------------------------------

    def target_keys(self) -> DataFrame:
        """(key, target_rows) for non-null target keys."""
        return (
            self.target.where(F.col(self.key).isNotNull())
            .groupBy(self.key)
            .agg(F.count(F.lit(1)).alias("target_rows"))
        )

    def key_counts(self) -> DataFrame:
        """(day, key, batch_rows, target_rows) for non-null batch keys; target_rows 0 if new."""
        per_day = (
            self.batch.where(F.col(self.key).isNotNull())
            .groupBy(self.day, self.key)
            .agg(F.count(F.lit(1)).alias("batch_rows"))
        )
        return per_day.join(self.target_keys(), self.key, "left").select(
            self.day, self.key, "batch_rows", F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows")
        )

    def ambiguous(self) -> DataFrame:
        """Keys that make a day's merge fail: several batch rows and at least one target row."""
        return self.key_counts().where((F.col("batch_rows") > 1) & (F.col("target_rows") > 0))

    def ambiguous_days(self) -> DataFrame:
        return self.ambiguous().select(self.day).distinct()

    def mergeable_days(self) -> DataFrame:
        return self.batch.select(self.day).distinct().join(self.ambiguous_days(), self.day, "left_anti")

    # -- touched rows -----------------------------------------------------------------

    def _keep(self, df: DataFrame, label: str) -> DataFrame:
        location = new_workspace(df.sparkSession, f"each-day-{label}")
        df.write.parquet(location)
        return df.sparkSession.read.schema(df.schema).parquet(location)

    @cached_property
    def days(self) -> list:
        """The batch days in order, one for each step."""
        return sorted(r[0] for r in self.batch.select(self.day).dropna().distinct().collect())

    def _dated(self, rows: DataFrame) -> DataFrame:
        """``rows`` by day instead of step."""
        days = rows.sparkSession.createDataFrame(list(enumerate(self.days)), f"{STEP} bigint, `{self.day}` date")
        return rows.join(F.broadcast(days), STEP).drop(STEP)

    @cached_property
    def line(self) -> Timeline:
        steps = self.batch.sparkSession.createDataFrame(list(enumerate(self.days)), f"{STEP} bigint, `{self.day}` date")
        batches = self.batch.join(F.broadcast(steps), self.day).select(STEP, *self.columns)
        return Timeline(weighted(self.target), batches, [self.key], self.suite, self._keep)

    @cached_property
    def _events(self) -> DataFrame:
        return self._keep(self.line.events(()), "events")

    @cached_property
    def _counted(self) -> DataFrame | None:
        """The repeated values whose count a day alone changes."""
        counted = self.line.value_counts(self.line.moves(self._events, (), self.line.checked), ())
        return counted and self._keep(counted, "value-counts")

    @cached_property
    def _figures(self) -> tuple:
        """The target's figures, and each day's effect and staged figures (None if its merge is ambiguous)."""
        moves = self.line.moves(self._events, (), self.line.checked)
        start, effects = self.line.totals(), self.line.effects(self._events, moves, self._counted)
        steps = range(len(self.days))
        return start, [effects.get(s, self.line.empty_effect()) for s in steps], self.line.outcomes(effects, list(steps), start, ())

    # -- per-day figures --------------------------------------------------------------

    def verdicts(self) -> dict:
        """Per day, whether its staged table passes the suite; None if its merge is ambiguous."""
        _, _, staged = self._figures
        return {self.days[s]: self.line.passes(figures) if figures else None for s, figures in staged.items()}

    def _hopeless(self) -> set:
        """Days whose batch alone shows that they can't pass.

        It lacks a value that must not be null, or gives one that must be unique to
        a key that the target holds more than once, whose rows would all get it.
        """
        not_null, unique = _stat_names(list(self.suite.checks), self.columns)
        double = self.target_keys().where("target_rows > 1").select(self.key, F.lit(True).alias("__double"))
        lacks = [F.col(f"`{c}`").isNull() for c in not_null]
        repeats = [F.col("__double").isNotNull() & F.col(f"`{c}`").isNotNull() for c in unique]
        fails = reduce(lambda x, y: x | y, lacks + repeats, F.lit(False))
        return {r[0] for r in self.batch.join(double, self.key, "left").where(fails).select(self.day).distinct().collect()}

    def first_day(self, passes: bool) -> dt.date | None:
        """The earliest mergeable day whose staged table passes the suite, or fails it; None if there is none.

        Each day is judged alone, so days that can't qualify are left out and the
        first ones go ahead; the others are judged only if none of these qualifies.
        """
        hopeless = self._hopeless() if passes else ()
        days = [d for d in self.days if d not in hopeless]
        for some in filter(None, (days[:EARLY], days[EARLY:])):
            judged = DayWise(self.target, self.batch.where(F.col(self.day).isin(some)), self.key, self.day, self.suite)
            if found := [day for day, passed in judged.verdicts().items() if passed is passes]:
                return min(found)
        return None

    @cached_property
    def _changed(self) -> dict:
        """Target rows that each step gives other values."""
        taken = self.line.changes(self._events, ()).where(F.col(COPIES) < 0)
        return dict(taken.groupBy(STEP).agg(-F.sum(COPIES)).collect())

    def outcome_counts(self) -> DataFrame:
        """Per day: batch_rows, ambiguous, matched_rows, changed_rows, inserted_rows, result_rows."""
        sizes = self.line.entries.where(F.col(STEP) != BEFORE).groupBy(STEP).agg(F.sum(COPIES)).collect()
        _, effects, staged = self._figures
        rows = []
        for step, size in sizes:
            effect, figures = effects[step], staged[step]
            counts = (effect.updated, self._changed.get(step, 0), effect.inserted, figures.rows) if figures else (None,) * 4
            rows.append((self.days[step], size, figures is None, *counts))
        return self.batch.sparkSession.createDataFrame(
            rows, f"`{self.day}` date, batch_rows bigint, ambiguous boolean, matched_rows bigint, changed_rows bigint, "
            "inserted_rows bigint, result_rows bigint")

    def staged_repeats(self, column: str) -> DataFrame:
        """(day, value, staged_rows, batch_rows) for every non-null value held by at
        least two rows of a mergeable day's staged table; batch_rows counts the
        day's batch rows holding it (0 if none)."""
        start, _, staged = self._figures
        steps = [s for s, figures in staged.items() if figures]
        untouched = steps if start.repeats[self.line.unique.index(column)] else []
        found = self.line.staged_repeats(column, self._counted, steps, untouched)
        value = F.col("v").cast(self.target.schema[column].dataType).alias("value")
        return self._dated(found).select(self.day, value, F.col("staged").alias("staged_rows"), F.col("batch").alias("batch_rows"))

    def audit_reports(self) -> DataFrame:
        """Per mergeable day, the suite's report over that day's staged table, one row per check."""
        _, _, staged = self._figures
        rows = [(self.days[s], *line.values()) for s, figures in staged.items() if figures for line in self.line.report(figures)]
        return self.batch.sparkSession.createDataFrame(
            rows, f"`{self.day}` date, suite string, check_index int, check_type string, column_name string, success boolean, "
            "row_count bigint, unexpected_count bigint")
