"""Removing long passages that an earlier document already holds.

A window is ``length`` consecutive words. A window goes if the same words also
start in a document with a smaller id; every word it covers is removed.

Seeds are winnowed anchors: of the ``SEED``-word shingles in a window, the one
with the least hash. Equal windows have the same anchor at the same place, so
documents that share a window always meet at an anchor. Neighbouring windows
with one anchor form a run, about twenty windows long.

1. Documents are joined on anchors. Anchors of one document alone end here.
2. A run whose words are all equal to an earlier document's extends over its
   whole length at once; that settles copies and the inside of passages.
3. Where documents share an anchor but not the run (at the ends of a passage or
   around an edit), the seed is extended both ways window by window, in the
   first document of each different run.

Extents are compared by two 64-bit hashes and the earliest document holding each
is found by aggregation, so a passage in very many documents makes no pairs.
Overlapping extents merge into maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored, whole_text

#: Words in a seed.
SEED = 8
#: An odd multiplier for hashes of word sequences, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` with every bit spread over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ (x >> np.uint64(29))


class Spans:
    """Hashes of any span of a document's words, in constant time each."""

    def __init__(self, words: list[bytes]):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        self.inverse = self.powers(INVERSE, len(words) + 1)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * self.powers(BASE, len(words)), dtype=np.uint64)))

    @staticmethod
    def powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.cumprod(out, dtype=np.uint64)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def least_positions(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the position of its least, the first of equals."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = at[:-step], at[step:]
        at, size = np.where(values[left] <= values[right], left, right), size + step
    return at


def anchored_runs(spans: Spans, n_words: int, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, hash of all words, first window and window after the last, of each run of windows."""
    starts = np.arange(n_words - SEED + 1)
    seeds = spans.hash(starts, starts + SEED)
    anchor = least_positions(seeds, length - SEED + 1)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    after = np.append(first[1:], len(anchor))
    return seeds[anchor[first]], spans.hash(first, after - 1 + length), first, after


def row_batch(ids: pa.Array, rows: list[int], columns: dict[str, list[np.ndarray]]) -> pa.RecordBatch:
    """A batch with the rows' ids and, for each name, the rows' arrays one after the other."""
    counts = [len(a) for a in next(iter(columns.values()))]
    flat = {k: np.concatenate([np.empty(0, np.int64), *[a.view(np.int64) for a in v]]) for k, v in columns.items()}
    return pa.RecordBatch.from_pydict({"id": ids.take(pa.array(np.repeat(rows, counts).astype(np.int64))), **flat})


def runs_of(rows: DataFrame, length: int, id_type: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, out = [], {k: [] for k in ("raw", "anchor", "run", "first", "after")}
            for i, (raw, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), strict=True)):
                words = split_words(text.as_py())
                if len(words) >= length:
                    found = anchored_runs(Spans(words), len(words), length)
                    at.append(i)
                    for k, v in zip(out, (np.full(len(found[0]), raw, np.int64), *found), strict=True):
                        out[k].append(v)
            yield row_batch(batch.column(0), at, out)

    return rows.mapInArrow(run, f"id {id_type}, raw long, anchor long, run long, first long, after long")


def windows_of(rows: DataFrame, length: int, id_type: str) -> DataFrame:
    """The windows of the wanted runs of each row, by anchor and hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("raw", "anchor", "window", "first")}
            for raw, text, wanted in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                anchors, first, after = (np.array([w[k] for w in wanted.as_py()]) for k in ("anchor", "first", "after"))
                counts = after - first
                starts = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                hashes = Spans(split_words(text.as_py())).hash(starts, starts + length)
                values = (np.full(len(starts), raw, np.int64), np.repeat(anchors, counts), hashes, starts)
                for k, v in zip(out, values, strict=True):
                    out[k].append(v)
            yield row_batch(batch.column(0), list(range(len(batch))), out)

    return rows.mapInArrow(run, f"id {id_type}, raw long, anchor long, window long, first long")


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """(``id``, ``raw``, ``first``, ``end``): spans of words that an earlier document also holds."""
    id_type = rows.schema["id"].dataType.simpleString()
    runs = stored(runs_of(rows, length, id_type), "anchored-runs")
    shared = runs.groupBy("anchor").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    # Stored before the join, so that Spark can split a partition with a very common anchor.
    shared = stored(shared.select("anchor"), "shared-anchors")
    runs = stored(runs.join(shared, "anchor", "left_semi"), "shared-runs")

    earliest = runs.groupBy("anchor", "run").agg(F.min("id").alias("origin"))
    earliest = stored(earliest, "first-runs")
    placed = runs.join(earliest, ["anchor", "run"])
    copied = placed.where("id > origin").select("id", "raw", "first", (F.col("after") - 1 + length).alias("end"))

    unlike = earliest.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    unlike = stored(unlike.select("anchor"), "unlike-anchors")
    wanted = placed.where("id = origin").join(unlike, "anchor", "left_semi")
    wanted = wanted.groupBy("id", "raw").agg(F.collect_set(F.struct("anchor", "first", "after")).alias("wanted"))
    wanted = wanted.withColumnsRenamed({"id": "i", "raw": "r"})
    # Rows repeated in full give the same windows; the comparison below is between ids.
    texts = rows.join(wanted, (F.col("id") == F.col("i")) & (F.col("raw") == F.col("r")))
    windows = stored(windows_of(texts.select("id", "raw", "text", "wanted"), length, id_type), "windows")
    holders = windows.groupBy("anchor", "window").agg(F.min("id").alias("holder"), F.max("id").alias("last"))
    holders = stored(holders.where("holder < last"), "window-holders")
    extended = windows.join(holders, ["anchor", "window"]).where("id > holder")
    return copied.unionByName(extended.select("id", "raw", "first", (F.col("first") + length).alias("end")))


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, keep_text: bool = True
) -> DataFrame:
    """One row per row of ``docs`` without the passages that a document with a smaller id holds.

    Returns id_col, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept
    words joined by single spaces) and, with ``keep_text``, ``kept_text``.
    Windows are judged on the input, not on what is left. Documents shorter than
    a window, null texts and rows without an id stay whole. Rows that share an
    id are one document: neither removes words from the other.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    rows = rows.select("id", F.xxhash64("text").alias("raw"), "text")
    spans = repeated_spans(rows, length).groupBy("id", "raw").agg(F.collect_set(F.struct("first", "end")).alias("gone"))
    spans = spans.withColumnsRenamed({"id": "i", "raw": "r"})
    marked = rows.join(spans, (F.col("id") == F.col("i")) & (F.col("raw") == F.col("r")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_words", "n_removed", "kept_sha256", "kept_text"][: 4 + keep_text]
        for batch in batches:
            out = []
            for text, gone in zip(batch.column(1), batch.column(2), strict=True):
                words, gone = split_words(text.as_py()), gone.as_py() or []
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, [g["first"] for g in gone], 1)
                np.add.at(edges, [g["end"] for g in gone], -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)] if gone else words
                body = b" ".join(kept)
                row = (len(words), len(words) - len(kept), hashlib.sha256(body).hexdigest())
                out.append((*row, body.decode("utf-8", "surrogatepass"))[: 3 + keep_text])
            columns = [pa.array(c) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text
    return marked.select("id", "text", "gone").mapInArrow(run, schema).withColumnRenamed("id", id_col)
