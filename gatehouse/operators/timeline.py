"""A series of upserts, each gated by an audit, worked out for all of them at once.

Running many batches one after the other costs a pass over the table for each.
What a batch finds in the table, though, depends only on which earlier batches
were published. So given that set, every batch's merge and audit follow from
the rows that the batches touch:

* per key, the last published batch before a step holds the rows that the
  step's own row replaces (windows over (key, step) pairs);
* per checked value that may be repeated, the table's count plus the published
  changes so far say how often a staged table holds it (windows over (value,
  step) pairs). A value that only ever one row can hold is not counted.

:meth:`Timeline.settle` starts from a guess of the published set and repeats
until the outcomes agree with it, or for a number of rounds. Each round fixes at
least the first step that was wrong, usually nearly all of them. With an empty
set, the figures are those of each batch alone against the unchanged table.

The table is read once for its touched rows and once for each uniqueness check,
however many steps there are. Windows see one row for each key or value and
step, counted before the shuffle, so a hot key or value costs no more than the
number of steps.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.operators.audit import ColumnsMatch, Suite, Unique, _stat_names
from gatehouse.operators.merge import _all_not_null, _hint

STEP = "__step"
COPIES = "__copies"
#: The step of rows that the table held before the first batch.
BEFORE = -1
#: An event whose several batch rows match rows of the table.
AMBIGUOUS = "m > 1 AND held > 0"


@dataclass
class Effect:
    """What one step does: merge counts, and how its audit figures differ from the table before it."""

    ambiguous_rows: int = 0
    inserted: int = 0
    updated: int = 0
    changed: int = 0
    removed: int = 0
    rows: int = 0
    nulls: tuple[int, ...] = ()
    repeats: tuple[int, ...] = ()


@dataclass
class Totals:
    """A table's rows, its null rows for each not-null check and its repeated rows for each uniqueness check."""

    rows: int
    nulls: tuple[int, ...]
    repeats: tuple[int, ...]

    def after(self, effect: Effect) -> Totals:
        return Totals(
            self.rows + effect.rows,
            tuple(a + b for a, b in zip(self.nulls, effect.nulls, strict=True)),
            tuple(a + b for a, b in zip(self.repeats, effect.repeats, strict=True)),
        )


def weighted(table: DataFrame) -> DataFrame:
    """``table`` with a count of 1 for each row."""
    return table.withColumn(COPIES, F.lit(1).cast("bigint"))


def net(rows: DataFrame, by: list[str]) -> DataFrame:
    """Equal rows as one, with their copies summed; rows that cancel out are left out."""
    return rows.groupBy(*by).agg(F.sum(COPIES).alias(COPIES)).where(F.col(COPIES) != 0)


class Timeline:
    """The upserts of ``batches`` into ``table``, in the order of their column ``__step`` (0 and up).

    ``table`` has a column ``__copies``: how often each row counts, negative to
    take rows back. ``removals`` (``__step`` and the keys, distinct and not null)
    names rows that a step deletes after its upsert. ``keep`` stores a DataFrame
    that several jobs read; ``batches`` are read several times too, where they
    are. ``small`` says that the batches' keys and values were measured and can
    be broadcast, so that the table isn't shuffled.
    """

    def __init__(
        self, table: DataFrame, batches: DataFrame, keys: list[str], suite: Suite,
        keep: Callable[[DataFrame, str], DataFrame], removals: DataFrame | None = None, small: bool = False,
    ) -> None:
        self.keys, self.suite, self.keep = keys, suite, keep
        self.columns = [c for c in table.columns if c != COPIES]
        self.table, self.removals, self.small = table, removals, small
        self.not_null, self.unique = _stat_names(list(suite.checks), self.columns)
        #: The columns that outcomes depend on.
        self.checked = list(dict.fromkeys([*keys, *self.not_null, *self.unique]))
        named = batches.select(*keys)
        if removals is not None:
            named = named.unionByName(removals.select(*keys))
        named = named.where(_all_not_null(keys)).distinct()
        old = keep(net(table.join(_hint(named, small), keys, "left_semi"), self.columns), "touched-rows")
        old = old.withColumn(STEP, F.lit(BEFORE).cast("bigint"))
        #: Every batch row and every table row whose key a batch names.
        self.entries = old.unionByName(weighted(batches.select(STEP, *self.columns)))
        self.held = keep(self._held(), "held") if self.unique else None

    def _named(self) -> DataFrame:
        """One row for each key and step that names it: ``m``, its rows there, and ``gone``, whether the step removes it."""
        named = self.entries.where(_all_not_null(self.keys)).select(STEP, *self.keys, COPIES, F.lit(False).alias("gone"))
        if self.removals is not None:
            removals = self.removals.select(STEP, *self.keys, F.lit(0).cast("bigint").alias(COPIES), F.lit(True).alias("gone"))
            named = named.unionByName(removals)
        return named.groupBy(*self.keys, STEP).agg(F.sum(COPIES).alias("m"), F.max("gone").alias("gone"))

    def _held(self) -> DataFrame:
        """(check, value, copies in the table) of each value that a staged table may hold more than once.

        A key has one row at a time unless the table or a batch gives it several.
        So a value can only be repeated if rows of different keys, of such a key or
        without a key hold it. These are few as a rule.
        """
        several = self.keep(self._named().where("m > 1").select(*self.keys).distinct(), "keys-of-several")
        parts = []
        for k, column in enumerate(self.unique):
            value = F.col(f"`{column}`").alias("v")
            if [column] == self.keys:
                before = F.sum(F.when(F.col(STEP) == BEFORE, F.col(COPIES)).otherwise(0)).alias(COPIES)
                counted = self.entries.join(several, self.keys, "left_semi").groupBy(value).agg(before)
            else:
                counted = self._shared(value, several)
            parts.append(counted.select(F.lit(k).alias("k"), F.col("v").cast("string").alias("v"), COPIES))
        return reduce(DataFrame.unionByName, parts)

    def _shared(self, value: Column, several: DataFrame) -> DataFrame:
        """(``v``, copies in the table) of the values that may be repeated, and of those that the table repeats."""
        keys = [F.col(f"`{c}`").alias(f"key_{i}") for i, c in enumerate(self.keys)]
        none = F.lit(0).cast("bigint").alias(COPIES)
        table = self.table.select(value, *keys, COPIES)
        if self.small:
            table = table.join(F.broadcast(self.entries.select(value).where("v IS NOT NULL").distinct()), "v", "left_semi")
        brought = self.entries.where(F.col(STEP) != BEFORE).select(value, *keys, none)
        # Without its key, a value of a key with several rows counts as one that may be repeated.
        keyless = [F.lit(None).cast(brought.schema[f"key_{i}"].dataType).alias(f"key_{i}") for i in range(len(keys))]
        repeated = self.entries.join(several, self.keys, "left_semi").select(value, *keyless, none)
        rows = table.unionByName(brought).unionByName(repeated).where("v IS NOT NULL")
        names = [f"key_{i}" for i in range(len(keys))]
        found = rows.groupBy("v").agg(
            F.sum(COPIES).alias(COPIES), F.max(~_all_not_null(names)).alias("keyless"),
            *[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)])
        differ = reduce(lambda a, b: a | b, [F.col(f"min_{n}") != F.col(f"max_{n}") for n in names])
        return found.where(F.col("keyless") | differ | (F.col(COPIES) > 1)).select("v", COPIES)

    def totals(self, clean: bool = False) -> Totals:
        """The table's own figures; ``clean`` says that it passed the suite, so only its rows are counted."""
        rows = [F.coalesce(F.sum(COPIES), F.lit(0)).alias("rows")]
        rows += [F.coalesce(F.sum(F.when(F.col(f"`{c}`").isNull(), F.col(COPIES))), F.lit(0)) for c in self.not_null]
        if clean:
            return Totals(self.table.agg(rows[0]).first()[0], (0,) * len(self.not_null), (0,) * len(self.unique))
        count, *nulls = self.table.agg(*rows).first()
        repeats = tuple(self.repeated(c).agg(F.coalesce(F.sum(COPIES), F.lit(0))).first()[0] for c in self.unique)
        return Totals(count, tuple(nulls), repeats)

    def repeated(self, column: str) -> DataFrame:
        """(``v``, copies) of the values of ``column`` that the table holds more than once."""
        if not self.small and [column] != self.keys:  # counted with the values that may be repeated
            return self.held.where((F.col("k") == self.unique.index(column)) & (F.col(COPIES) > 1)).select("v", COPIES)
        rows = self.table.select(F.col(f"`{column}`").alias("v"), COPIES).where("v IS NOT NULL")
        return net(rows, ["v"]).where(F.col(COPIES) > 1)

    # -- merges -----------------------------------------------------------------------

    def events(self, published: Collection[int]) -> DataFrame:
        """One row for each step and key it names, given the earlier steps that were published.

        ``m`` is the step's rows with the key and ``gone`` whether it removes it;
        ``held`` counts the table's rows with the key before the step, which came
        from step ``came`` and its ``came_m`` rows.
        """
        steps = self._named()
        counts = F.col(STEP).isin(BEFORE, *published)
        # A published removal empties the key, so what the table holds restarts after it.
        earlier = Window.partitionBy(*self.keys).orderBy(STEP).rowsBetween(Window.unboundedPreceding, -1)
        if self.removals is not None:
            life = F.coalesce(F.sum(F.when(counts & F.col("gone"), 1)).over(earlier), F.lit(0))
            steps = steps.withColumn("life", life)
            earlier = Window.partitionBy(*self.keys, "life").orderBy(STEP).rowsBetween(Window.unboundedPreceding, -1)
        stored = F.when(counts & (F.col("m") > 0) & ~F.col("gone"), F.struct(F.col(STEP).alias("s"), "m"))
        found = steps.select(
            STEP, *self.keys, "m", "gone",
            F.first(stored, ignorenulls=True).over(earlier).alias("first"),
            F.last(stored, ignorenulls=True).over(earlier).alias("last"),
        ).where(F.col(STEP) != BEFORE)
        return found.select(
            STEP, *self.keys, "m", "gone", F.coalesce("first.m", F.lit(0)).alias("held"),
            F.col("last.s").alias("came"), F.col("last.m").alias("came_m"),
        )

    def changes(self, events: DataFrame, published: Collection[int]) -> DataFrame:
        """The rows that each step adds to the table and takes from it (``__copies`` below 0), net of equal ones."""
        return net(self.moves(events, published), [STEP, *self.columns])

    def moves(self, events: DataFrame, published: Collection[int], columns: list[str] | None = None) -> DataFrame:
        """The rows that each step puts into the table and takes from it (``__copies`` below 0).

        A row that is replaced by an equal one is both taken and put. A step whose
        merge is ambiguous writes nothing.
        """
        columns = columns or self.columns
        ambiguous = F.broadcast(events.where(AMBIGUOUS).select(STEP).distinct())  # at most one row a step
        rows = self.entries.select(STEP, *dict.fromkeys([*self.keys, *columns]), COPIES)
        events = events.join(ambiguous, STEP, "left_anti")
        # A batch row is put once, unless its step removes it or it replaces several rows of its key. Such keys are
        # few as a rule; stored, they have a size by which Spark can choose to broadcast them.
        times = F.when(F.col("gone"), 0).otherwise(F.col("held")).alias("__times")
        apart = self.keep(events.where("m > 0 AND (gone OR m = 1 AND held > 1)").select(STEP, *self.keys, times), "apart")
        batch = rows.where(F.col(STEP) != BEFORE).join(ambiguous, STEP, "left_anti")
        put = batch.join(apart, [STEP, *self.keys], "left").select(
            STEP, *columns, (F.col(COPIES) * F.coalesce("__times", F.lit(1))).alias(COPIES)).where(F.col(COPIES) != 0)
        # What a step takes was in the table before the first step or came with a published one.
        taken = events.where("held > 0").select(
            F.col(STEP).alias("__for"), *self.keys, F.col("came").alias(STEP), F.when(F.col("came_m") == 1, F.col("held")).alias("__all"))
        taken = rows.where(F.col(STEP).isin(BEFORE, *published)).join(taken, [STEP, *self.keys]).select(
            F.col("__for").alias(STEP), *columns, (-F.coalesce("__all", COPIES)).alias(COPIES))
        return put.unionByName(taken)

    # -- audits -----------------------------------------------------------------------

    def value_counts(self, changes: DataFrame, published: Collection[int]) -> DataFrame | None:
        """How often the table before a step (``before``) and the step's staged table (``staged``) hold a value.

        One row for each step, uniqueness check ``k`` and value ``v`` whose count the step
        changes, of the values that are repeated before or after.
        """
        if not self.unique:
            return None
        entries = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"`{c}`").cast("string").alias("v")) for k, c in enumerate(self.unique)])
        moved = changes.select(STEP, COPIES, F.inline(entries)).join(self.held.select("k", "v"), ["k", "v"], "left_semi")
        moved = net(moved, [STEP, "k", "v"]).unionByName(self.held.select(F.lit(BEFORE).alias(STEP), "k", "v", COPIES))
        earlier = Window.partitionBy("k", "v").orderBy(STEP).rowsBetween(Window.unboundedPreceding, -1)
        stays = F.when(F.col(STEP).isin(BEFORE, *published), F.col(COPIES))
        counted = moved.withColumn("before", F.coalesce(F.sum(stays).over(earlier), F.lit(0)))
        counted = counted.withColumn("staged", F.col("before") + F.col(COPIES))
        return counted.where((F.col(STEP) != BEFORE) & F.expr("before > 1 OR staged > 1")).select(STEP, "k", "v", "before", "staged")

    def staged_repeats(self, column: str, counted: DataFrame, steps: list[int], untouched: list[int]) -> DataFrame:
        """(``__step``, ``v``, ``staged``, ``batch``, ``before``) of each value of ``column`` that a step's staged table repeats.

        The last three count the rows that hold it: staged, in the batch, and in the
        table before. ``counted`` are the stored :meth:`value_counts`. Only ``steps`` are looked at. ``untouched`` are those before which
        the table still is as at the start and had repeated values, which stay repeated.
        """
        found = counted.where((F.col("k") == self.unique.index(column)) & F.col(STEP).isin(steps))
        found = found.select(STEP, "v", "staged", "before")
        if untouched:
            each = F.explode(F.array(*[F.lit(s).cast("bigint") for s in untouched])).alias(STEP)
            kept = self.repeated(column).select(each, F.col("v").cast("string").alias("v"), F.col(COPIES).alias("staged"))
            kept = kept.join(found, [STEP, "v"], "left_anti").withColumn("before", F.col("staged"))
            found = found.unionByName(kept)
        found = found.where("staged > 1")
        batch = self.entries.where(F.col(STEP).isin(steps)).select(STEP, F.col(f"`{column}`").cast("string").alias("v"), COPIES)
        batch = batch.join(found.select(STEP, "v"), [STEP, "v"], "left_semi").groupBy(STEP, "v").agg(F.sum(COPIES).alias("batch"))
        found = found.join(batch, [STEP, "v"], "left")
        return found.select(STEP, "v", "staged", F.coalesce("batch", F.lit(0)).alias("batch"), "before")

    def effects(self, events: DataFrame, changes: DataFrame, counted: DataFrame | None) -> dict[int, Effect]:
        """Every step's :class:`Effect`, from ``changes`` as computed or as written and read back, and their :meth:`value_counts`.

        :meth:`moves` of the checked columns will do, but then ``changed`` also counts rows that stay the same.
        """
        none = F.lit(0).cast("bigint")

        def summed(source: DataFrame, **sums: Column) -> DataFrame:
            names = ["ambiguous", "inserted", "updated", "changed", "removed", "rows",
                     *[f"null_{i}" for i in range(len(self.not_null))], *[f"repeat_{i}" for i in range(len(self.unique))]]
            return source.groupBy(STEP).agg(*[F.sum(sums.get(n, none)).alias(n) for n in names])

        m, held = F.col("m"), F.col("held")
        stays = ~F.col("gone") & ~F.expr(AMBIGUOUS)
        parts = [summed(
            events,
            ambiguous=F.when(F.expr(AMBIGUOUS), held),
            inserted=F.when(stays & (held == 0), m),
            updated=F.when(stays & (held > 0), held),
            removed=F.when(F.col("gone"), F.when(held > 0, held).otherwise(m)),
            changed=F.when(F.col("gone"), -held),  # rows that a removal takes were not changed by the upsert
        )]
        unkeyed = ~_all_not_null(self.keys)
        parts.append(summed(
            changes,
            inserted=F.when(unkeyed, F.col(COPIES)),
            changed=F.when(F.col(COPIES) < 0, -F.col(COPIES)),
            rows=F.col(COPIES),
            **{f"null_{i}": F.when(F.col(f"`{c}`").isNull(), F.col(COPIES)) for i, c in enumerate(self.not_null)},
        ))
        if counted is not None:
            repeats = [F.when(F.col(c) > 1, F.col(c)).otherwise(none) for c in ("staged", "before")]
            parts.append(summed(
                counted,
                **{f"repeat_{k}": F.when(F.col("k") == k, repeats[0] - repeats[1]) for k in range(len(self.unique))},
            ))
        stacked = reduce(DataFrame.unionByName, parts)
        sums = [F.coalesce(F.sum(c), none).alias(c) for c in stacked.columns if c != STEP]
        effects = {}
        for step, *counts in stacked.groupBy(STEP).agg(*sums).collect():
            merge, checks = counts[:6], counts[6:]
            effects[step] = Effect(*merge, tuple(checks[: len(self.not_null)]), tuple(checks[len(self.not_null) :]))
        return effects

    def empty_effect(self) -> Effect:
        return Effect(nulls=(0,) * len(self.not_null), repeats=(0,) * len(self.unique))

    def report(self, totals: Totals) -> list[dict]:
        """The suite's report on a table with these figures, one row per check."""
        rows = []
        for index, check in enumerate(self.suite.checks):
            if isinstance(check, ColumnsMatch):
                bad = len(check.position_mismatches(self.columns))
            elif check.column not in self.columns:
                bad = None
            elif isinstance(check, Unique):
                bad = totals.repeats[self.unique.index(check.column)]
            else:
                bad = totals.nulls[self.not_null.index(check.column)]
            rows.append({
                "suite": self.suite.name, "check_index": index, "check_type": check.check_type, "column_name": check.column,
                "success": bad == 0, "row_count": totals.rows, "unexpected_count": bad,
            })
        return rows

    def passes(self, totals: Totals) -> bool:
        return all(row["success"] for row in self.report(totals))

    def outcomes(self, effects: dict[int, Effect], steps: list[int], start: Totals, published: Collection[int]) -> dict[int, Totals | None]:
        """Each step's staged figures, None if its merge is ambiguous, where ``published`` are the steps that moved the table."""
        staged, now = {}, start
        for step in steps:
            effect = effects.get(step, self.empty_effect())
            staged[step] = None if effect.ambiguous_rows else now.after(effect)
            if step in published:
                now = now.after(effect)
        return staged

    def expected(self, effects: dict[int, Effect], steps: list[int], start: Totals, published: Collection[int]) -> set[int]:
        """The steps that pass by their ``effects``, which were worked out for the steps ``published``."""
        if self.passes(start):
            # Judged by what the step itself adds, one wrong guess doesn't spoil all later steps.
            return {s for s in steps if _adds_no_fault(effects.get(s))}
        staged = self.outcomes(effects, steps, start, published)
        return {s for s in steps if staged[s] and self.passes(staged[s])}

    def settle(
        self, steps: list[int], start: Totals, guess: Collection[int] = (), rounds: int | None = None
    ) -> tuple[set[int], DataFrame | None]:
        """The steps that get published when each is merged and audited in order, and the :meth:`events` that follow.

        ``guess`` is the set to start from. After ``rounds`` the steps expected so
        far are returned, without events if these don't agree with them.
        """
        published = set(guess)
        for _ in range(rounds or len(steps) + 1):
            events = self.keep(self.events(published), "events")
            moves = self.moves(events, published, self.checked)
            effects = self.effects(events, moves, self.value_counts(moves, published))
            fine = self.expected(effects, steps, start, published)
            if fine - {steps[-1]} == published - {steps[-1]}:  # nothing comes after the last step
                return fine, events
            published = fine
        if rounds:
            return published, None
        raise RuntimeError("the outcomes of the batches did not settle")


def _adds_no_fault(effect: Effect | None) -> bool:
    return effect is None or not effect.ambiguous_rows and max((*effect.nulls, *effect.repeats), default=0) <= 0
