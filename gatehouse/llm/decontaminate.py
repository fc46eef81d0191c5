"""Documents that contain benchmark passages, word edits included.

An item leaks into a document if some part of the document is within an edit
distance of a fifth of the item's words (lower-cased, without punctuation), that
is, at least 0.8 alike. Long items are searched for in parts of bounded length:
if a fifth of an item is edited at most, so is a fifth of one of its parts.
Parts are searched for in windows as long as they are:

1. An edit changes at most two word pairs, so a leak keeps more than half of a
   part's pairs. Parts and windows with too few of them are passed over; no leak
   is lost by that.
2. The CGK random walk embeds the other windows and the parts: a walk reads
   words, and a random bit for each step and word says whether it moves on.
   Texts a few edits apart soon walk in step, so edit distance becomes Hamming
   distance.
3. Bit-sampling LSH compares a few sampled steps at a time. Each length has as
   many walks as find ``RECALL`` of its own parts after the most edits allowed.
4. The exact edit distance of the whole item decides each candidate.

The benchmark is the stated query set. It is sent to the executors in blocks of
at most ``BLOCK`` items, each searched for in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import separate_words

#: Items sent to the executors at a time.
BLOCK = 20_000
#: Share of an item's words that may be edited.
EDITED = 0.2
#: Items of fewer words may have no edits; they are searched for as they are.
LEAST_WORDS = 5
#: Words in a part of an item, at most.
PART = 40
#: Sampled sets of steps for each walk, and steps in a set.
SAMPLES, STEPS = 24, 4
#: Share of a length's parts that its walks find after the most edits allowed, the edited copies it is measured on, and walks at most.
RECALL, TRIALS, WALKS = 0.99, 1000, 64


def best_distance(item: np.ndarray, part: np.ndarray) -> int:
    """Least edit distance between the item and any span of ``part`` (bit-parallel, one step a word)."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best = now
    for word in part.tolist():
        same = places.get(word, 0)
        flat = (((same & up) + up) ^ up) | same | down
        right, left = down | (full & ~(flat | up)), up & flat
        now += bool(right & last) - bool(left & last)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | (full & ~(flat | down | right)), right & (flat | down)
        best = min(best, now)
    return best


def mixed(windows: np.ndarray) -> np.ndarray:
    """One number for each row; rows that differ seldom share it."""
    out = np.zeros(len(windows), np.int64)
    for column in windows.T:
        out = out * 1_000_003 + column
    return out


class Benchmark:
    """One block of items, ready to be searched for."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 5):
        words = sorted((i, w) for i, w in ((i, separate_words(t)) for i, t in items) if w)
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, ws in words for w in ws}), 1)}
        self.size = len(self.vocabulary) + 2  # 0: any other word; the last: past the end
        coded = [(i, np.array([self.vocabulary[w] for w in ws])) for i, ws in words]
        self.short: dict[int, dict[tuple, list[int]]] = {}
        for i, ids in coded:
            if len(ids) < LEAST_WORDS:
                self.short.setdefault(len(ids), {}).setdefault(tuple(ids.tolist()), []).append(i)
        self.hashes = {n: mixed(np.array(list(wanted))) for n, wanted in self.short.items()}
        self.items = [(i, ids) for i, ids in coded if len(ids) >= LEAST_WORDS]
        self.parts = []  # item, its words before the part, the part
        for k, (_, ids) in enumerate(self.items):
            count = -(-len(ids) // PART)
            cuts = [len(ids) * c // count for c in range(count + 1)]
            self.parts += [(k, at, ids[at:end]) for at, end in zip(cuts, cuts[1:], strict=False)]
        own = [np.unique(self.pair(w)) for *_, w in self.parts]
        self.pairs, of_part = np.unique(np.concatenate([np.empty(0, np.int64), *own]), return_inverse=True)
        counts = np.array([len(p) for p in own], np.int64)
        holders = np.repeat(np.arange(len(own)), counts)[np.argsort(of_part, kind="stable")]
        self.holders = np.split(holders, np.cumsum(np.bincount(of_part))[:-1])
        self.needed = counts - np.array([2 * int(EDITED * len(w)) for *_, w in self.parts], np.int64)
        self.random = np.random.default_rng(seed)
        self.codes = self.random.integers(0, 2**64, self.size, np.uint64)
        self.turns = self.random.integers(0, 2**63, (WALKS, 2 * PART), np.uint64) * np.uint64(2) + np.uint64(1)
        self.classes = {}
        for n in sorted({len(w) for *_, w in self.parts}):
            members = np.array([p for p, (*_, w) in enumerate(self.parts) if len(w) == n])
            texts = np.stack([self.parts[p][2] for p in members])
            edits = int(EDITED * n)
            steps = self.enough_steps(texts, edits)
            self.classes[n] = (edits, n - 1 - 2 * edits, members, steps, self.keys(texts, steps))
        self.widest = max((n + c[0] for n, c in self.classes.items()), default=0)
        self.fewest = min((c[1] for c in self.classes.values()), default=0)

    def pair(self, ids: np.ndarray) -> np.ndarray:
        return ids[:-1].astype(np.int64) * self.size + ids[1:]

    def edited(self, text: np.ndarray, edits: int) -> np.ndarray:
        """The text after random replacements, insertions and deletions, with other words after it, cut to its length."""
        words = text.tolist()
        for kind, place in zip(self.random.integers(0, 3, edits).tolist(), self.random.random(edits).tolist(), strict=True):
            at = int(place * len(words))
            words[at : at + (kind != 1)] = [0] * (kind != 2)
        return np.array((words + [0] * edits)[: len(text)])

    def enough_steps(self, texts: np.ndarray, edits: int) -> np.ndarray:
        """Sampled steps (walk, sample, step) for texts of one length: as many walks as find ``RECALL`` of edited copies."""
        steps = self.random.integers(0, 2 * texts.shape[1], (WALKS, SAMPLES, STEPS))
        if not edits:
            return steps[:1]
        whole = texts[self.random.integers(0, len(texts), TRIALS)]
        copies = np.stack([self.edited(t, edits) for t in whole])
        missed, walks = np.ones(TRIALS, bool), 0
        while walks < WALKS and missed.mean() > 1 - RECALL:
            part = slice(walks, walks + 1)
            missed &= ~(self.keys(whole, steps[part], walks) == self.keys(copies, steps[part], walks)).any(axis=0)
            walks += 1
        if missed.mean() > 1 - RECALL:
            raise ValueError(f"{WALKS} walks find only {1 - missed.mean():.1%} of edited passages of {texts.shape[1]} words")
        return steps[:walks]

    def keys(self, texts: np.ndarray, steps: np.ndarray, first: int = 0) -> np.ndarray:
        """LSH keys, by walk (from the ``first`` on) and sample, of texts of one length."""
        (count, n), walks = texts.shape, len(steps)
        padded = np.concatenate((texts, np.full((count, 1), self.size - 1)), axis=1)
        codes, rows = self.codes[padded], np.arange(count)
        at, read = np.zeros((walks, count), np.int64), np.empty((2 * n, walks, count), np.int64)
        for step in range(2 * n):
            read[step] = padded[rows, at]
            moves = (codes[rows, at] * self.turns[first : first + walks, step, None]) >> np.uint64(63)
            at = np.minimum(at + moves.astype(np.int64), n)
        keys = np.zeros((walks, SAMPLES, count), np.int64)
        for k in range(STEPS):
            keys = keys * 1_000_003 + read[steps[:, :, k], np.arange(walks)[:, None]]
        return keys.reshape(-1, count)

    def leaks(self, text: str | None) -> list[tuple[int, int]]:
        """(item, edits) of each item that leaks into the text."""
        words = separate_words(text)
        ids = np.fromiter(map(self.vocabulary.get, words, [0] * len(words)), np.int64, len(words))
        out = dict.fromkeys(self.short_items(ids), 0)
        for k, starts in self.candidates(ids).items():
            item, wanted = self.items[k]
            edits = int(EDITED * len(wanted))
            reach = -len(wanted) - edits
            for start in sorted(starts):
                if start > reach:
                    reach = start + edits // 2
                    distance = best_distance(wanted, ids[max(0, start - edits) : max(0, reach + len(wanted) + edits)])
                    if distance <= edits:
                        out[item] = min(distance, out.get(item, distance))
        return sorted(out.items())

    def short_items(self, ids: np.ndarray) -> set[int]:
        """Items too short for edits that the text holds word for word."""
        found = set()
        for n, wanted in self.short.items():
            if len(ids) >= n:
                windows = np.lib.stride_tricks.sliding_window_view(ids, n)
                for window in set(map(tuple, windows[np.isin(mixed(windows), self.hashes[n])].tolist())):
                    found.update(wanted.get(window, ()))
        return found

    def candidates(self, ids: np.ndarray) -> dict[int, set[int]]:
        """Where items may begin in the text, judged by one of their parts."""
        if not self.parts or len(ids) < LEAST_WORDS - 1:
            return {}
        known = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        pairs = ids[known] * self.size + ids[known + 1]
        places = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        found = self.pairs[places] == pairs
        sums = np.zeros(len(ids) + self.widest + 1, np.int64)
        sums[known[found] + 1] = 1
        sums = np.cumsum(sums)
        if (sums[self.widest :] - sums[: -self.widest]).max() < self.fewest:
            return {}
        held = [self.holders[p] for p in np.unique(places[found])]
        possible = np.bincount(np.concatenate([np.empty(0, np.int64), *held]), minlength=len(self.parts)) >= self.needed
        # A part can begin before the text does, if its first words are cut off.
        lead = int(self.widest * EDITED) + 1
        ids = np.concatenate((np.zeros(lead, np.int64), ids, np.zeros(self.widest, np.int64)))
        sums = np.concatenate((np.zeros(lead, np.int64), sums, np.full(self.widest, sums[-1])))
        out: dict[int, set[int]] = {}
        for n, (edits, least, members, steps, wanted) in self.classes.items():
            chosen = np.flatnonzero(possible[members])
            if not len(chosen):
                continue
            wide = n + edits
            starts = np.flatnonzero(sums[wide : len(ids)] - sums[: len(ids) - wide] >= least)
            windows = np.lib.stride_tricks.sliding_window_view(ids, n)
            for i in range(0, len(starts), 4096):
                part = starts[i : i + 4096]
                keys = self.keys(windows[part], steps)
                for c in chosen.tolist():
                    item, before, _ = self.parts[members[c]]
                    hits = part[(keys == wanted[:, c, None]).any(axis=0)]
                    if len(hits):
                        out.setdefault(item, set()).update((hits - lead - before).tolist())
        return out


def blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size."""
    items = benchmark.where(f"{id_col} is not null and {text_col} is not null").select(id_col, text_col).distinct()
    count = -(-items.count() // (BLOCK // 2))
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64(id_col), F.lit(count)) == block).limit(BLOCK + 1).collect()
        if len(rows) > BLOCK:
            raise ValueError(f"item ids repeat too often: over {BLOCK} items in a block")
        yield Benchmark([tuple(r) for r in rows])


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(id_col, ``item_id``, ``edits``) for each benchmark item that leaks into a row of ``docs``.

    Items of fewer than five words leak only word for word. Items without a word
    or without an id are not searched for. Null and empty texts have no leaks.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id long, edits long"

    def search(block: Benchmark) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, *leak) for i, t in enumerate(batch.column(1)) for leak in sent.value.leaks(t.as_py())]
                at, items, edits = ([f[k] for f in found] for k in range(3))
                ids = batch.column(0).take(pa.array(at, pa.int64()))
                columns = [ids, pa.array(items, pa.int64()), pa.array(edits, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item_id", "edits"])

        return rows.mapInArrow(run, schema)

    found = [search(b) for b in blocks(benchmark, item_col, item_text)]
    none = docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found, none).withColumnRenamed("id", id_col)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that a benchmark item leaks into, all columns unchanged."""
    at = docs.columns.index(text_col)
    for block in blocks(benchmark, "item_id", "text"):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not sent.value.leaks(t.as_py()) for t in batch.column(at)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
