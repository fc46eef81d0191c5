"""Vectors compressed to one byte for each part, with exact nearest codebook entries.

Components become integers, vectors are cut into equal parts, and each part is
replaced by the number of the nearest entry of its position's codebook. The
codebooks come from a few rounds of k-means in whole numbers, so every run and
every partitioning gives the same codes.

The nearest entry is found with bitmasks. In each dimension the entries are
sorted, and entry masks of every prefix of that order are kept, one bit for each
of up to 64 entries. The entries within a radius of a component are a range of
the order: two prefix masks, one taken from the other. The ranges of all
dimensions, ANDed, leave the few entries in the box around the part. If one of
them is within the radius, the nearest is among them, and their exact distances
decide. Parts without such an entry are searched again with twice the radius.

Tasks hold one batch of vectors and the codebooks, and send one sum and count for
each entry; only those reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored, with_values

#: Whole numbers stay in between, so that squared distances fit 64 bits.
LARGEST = 2**20


class Codebook:
    """Up to 64 entries for the part at one position, with their order and prefix masks in each dimension."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.prefixes = np.concatenate((np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)))
        # Half of the entries have a neighbour within the first radius.
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        nearest = np.sort(apart, axis=1)[:, min(1, len(entries) - 1)]
        self.radius = max(1, int(np.sqrt(np.median(nearest))))

    def within(self, parts: np.ndarray, radius: int) -> np.ndarray:
        """A mask of the entries whose every component is within ``radius`` of the part's."""
        masks = []
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            masks.append(self.prefixes[high, d] ^ self.prefixes[low, d])
        return reduce(np.bitwise_and, masks)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each part's nearest entry, the lower number on a tie."""
        found, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        left, radius = np.arange(len(parts)), self.radius
        while len(left):
            masks, at = self.within(parts[left], radius), left
            while True:
                some = masks != 0
                masks, at = masks[some], at[some]
                if not len(at):
                    break
                lowest = masks & (~masks + np.uint64(1))
                entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
                distance = ((parts[at] - self.entries[entry]) ** 2).sum(axis=1)
                nearer = (distance < best[at]) | ((distance == best[at]) & (entry < found[at]))
                found[at[nearer]], best[at[nearer]] = entry[nearer], distance[nearer]
                masks = masks ^ lowest
            left = left[best[left] > radius * radius]
            radius *= 2
        return found, best


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int) -> DataFrame:
    """(``id``, ``label``, ``size``, ``whole``): finite vectors as whole numbers, 4 bytes each."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.size("vector") >= parts).where(F.size("vector") % parts == 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            flat = batch.column(2).flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
            ends = np.cumsum(sizes)
            fine = np.add.reduceat(~np.isfinite(flat), ends - sizes) == 0 if len(sizes) else np.zeros(0, bool)
            with np.errstate(invalid="ignore", over="ignore"):
                whole = np.nan_to_num(np.clip(np.floor(flat * 256), -LARGEST, LARGEST)).astype("<i4").tobytes()
            cut = [whole[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
            done = [batch.column(0), batch.column(1), pa.array(sizes, pa.int32()), pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays(done, ["id", "label", "size", "whole"]).filter(pa.array(fine))

    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", "label"))
    return rows.mapInArrow(run, f"{types}, size int, whole binary")


def split(column: pa.Array, parts: int) -> np.ndarray:
    """A batch's vectors as (part, vector, component)."""
    values = np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64)
    return values.reshape(len(column), parts, -1).transpose(1, 0, 2)


def improved(rows: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry is the floored mean of its parts; entries without any stay."""
    parts, (count, width) = len(books), books[0].shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(b) for b in books]
        sums, counts = np.zeros((parts, count, width), np.int64), np.zeros((parts, count), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            for part, values in enumerate(split(batch.column(0), parts)):
                entry, _ = search[part].nearest(values)
                np.add.at(sums[part], entry, values)
                counts[part] += np.bincount(entry, minlength=count)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "entry", "n", *[f"s{d}" for d in range(width)]]
    sums = rows.select("whole").mapInArrow(run, ", ".join(f"{n} long" for n in names))
    books = [b.copy() for b in books]
    for part, entry, n, *total in sums.groupBy("part", "entry").agg(*[F.sum(c) for c in names[2:]]).collect():
        books[part][entry] = [t // n for t in total]
    return books


def learn_codebooks(rows: DataFrame, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """Codebooks by part position, started from the vectors with the smallest ids."""
    first = rows.orderBy(F.col("id").asc_nulls_last(), "whole").select("whole").limit(entries).collect()
    start = split(pa.array([bytes(r[0]) for r in first], pa.binary()), parts)
    books = [np.ascontiguousarray(b) for b in start]
    for _ in range(rounds):
        books = improved(rows, books)
    return books


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 16, entries: int = 64, rounds: int = 2,
) -> DataFrame:
    """Each vector's code, with how far it is from what the code stands for.

    A component x counts as floor(256 * x), held between -2**20 and 2**20. Left out
    are null vectors, those with null or non-finite components and those of
    another length than the usable vector with the smallest id; lengths must be
    multiples of ``parts``. Rows that share an id each get a code. ``entries`` is
    at most 64; with fewer vectors, a codebook has an entry for each.

    Returns id_col, ``code`` (two hex digits for each part), ``error`` (squared
    distances summed over parts), ``label_error`` (errors summed over equal labels,
    nulls together) and ``codebooks_sha256`` (a digest of all entries).
    """
    if not 1 <= entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries, one for each bit of a mask")
    rows = stored(whole_vectors(vectors, id_col, vector_col, label_col, parts), "whole-vectors")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "whole").select("size").first()
    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))
    if first is None:
        return vectors.sparkSession.createDataFrame(
            [], f"`{id_col}` {id_type}, code string, error long, label_error long, codebooks_sha256 string")
    rows = rows.where(F.col("size") == first["size"])
    books = learn_codebooks(rows, parts, entries, rounds)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(b) for b in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [s.nearest(v) for s, v in zip(search, split(batch.column(2), parts), strict=True)]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
            error = np.sum([f[1] for f in found], axis=0)
            columns = [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    coded = stored(rows.select("id", "label", "whole").mapInArrow(run, f"id {id_type}, label {label_type}, code string, error long"), "vector-codes")
    by_label = coded.groupBy("label").agg(F.count("*").alias("n"), F.sum("error").alias("label_error"))
    return with_values(coded, by_label, ["label"]).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
