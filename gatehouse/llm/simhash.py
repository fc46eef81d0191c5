"""Near-duplicate groups from 64-bit SimHash fingerprints.

Fingerprints within a few bits of each other are found by multi-index hashing.
A fingerprint is cut into two halves; if two differ in at most ``distance`` bits,
then in one half they differ in at most ``distance // 2``. So each distinct
fingerprint is entered under its own halves and looks up every value in the small
Hamming ball around them; whole distances are then verified. A half that very many
unlike fingerprints share is divided by blocks of the other half, over many tasks.

Copies share a fingerprint and are one entry. A dense group of near copies
meets under the same few values; there each fingerprint is linked to one
neighbour it was reached from instead of to all, which keeps the group connected
with fewer links than entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.components import components
from gatehouse.llm.tables import stored

#: Bits of half a fingerprint.
HALF = 32
#: A half that more distinct fingerprints share is divided by the other half.
CROWD = 1000
#: Runs of up to so many entries are linked pair by pair.
SMALL = 8
#: Runs of up to so many entries are searched together for any link.
LONG = 64


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash over the text's word shingles, as an unsigned 64-bit number.

    A to Z are lower-cased and words are split at white space. A bit is set if
    more than half of the shingles' XXH64 values (seed 42) have it. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    pairs = zip(starts[: 1 - shingle].tolist(), ends[shingle - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in pairs], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(``id``, ``fingerprint``) of each row, the fingerprint as a signed long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def spanning(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what pairs within ``distance`` bits connect, at most one for each entry."""
    links, left = [], prints
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found, left = left[near], left[~near]
                links.append((np.full(len(found), at), found))
                queue.extend(found)
    return links


def link_entries(keys: np.ndarray, cells: np.ndarray, prints: np.ndarray, distance: int) -> list[np.ndarray]:
    """Verified links among entries, given sorted by key and cell; a link needs one entry that is there by its own half."""
    own = (prints.view(np.uint64) >> ((keys >> HALF) * HALF).astype(np.uint64)).astype(np.uint32) == keys.astype(np.uint32)
    starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (cells[1:] != cells[:-1]))))
    sizes = np.diff(np.append(starts, len(keys)))
    run = np.repeat(np.arange(len(sizes)), sizes)

    def linked(rows: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = rows[:-lag], rows[lag:]
        same = (run[a] == run[b]) & (own[a] | own[b])
        a, b = a[same], b[same]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        return a[near], b[near]

    small = np.flatnonzero((sizes[run] <= SMALL) & (sizes[run] > 1))
    links = [np.stack([prints[i] for i in linked(small, lag)]) for lag in range(1, SMALL)]
    # Most longer runs hold no link at all, which is found for all of them together.
    longer = np.flatnonzero((sizes[run] > SMALL) & (sizes[run] <= LONG))
    hold = [run[linked(longer, lag)[0]] for lag in range(1, int(sizes[run[longer]].max(initial=0)))]
    for i in np.unique(np.concatenate([np.flatnonzero(sizes > LONG), *hold])):
        rows = slice(starts[i], starts[i] + sizes[i])
        if own[rows].any():
            links += map(np.stack, spanning(prints[rows], distance))
    return links


def index_entries(prints: DataFrame, distance: int, crowd: int) -> DataFrame:
    """(``key``, ``cell``, ``fingerprint``): where each fingerprint is entered and looks others up.

    The key is a half's number and a value around the fingerprint's own. Halves
    that more than ``crowd`` fingerprints share are cut into cells by the other
    half: of its ``2 * distance`` blocks, two near fingerprints have ``distance``
    in common, so there is a cell for each choice of blocks. Fingerprints with
    such a half are looked up by those around them and need not look those up.
    """
    spark, low = prints.sparkSession, 2**HALF - 1
    ball = [sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(HALF), n)]
    ends = [HALF * i // (2 * distance) for i in range(2 * distance + 1)] if distance else [0, HALF]
    blocks = [2**j - 2**i for i, j in pairwise(ends)]
    masks = [sum(kept) for kept in combinations(blocks, max(distance, 1))]

    # Each fingerprint becomes many entries: a fixed number of tasks, as Spark would plan for the few bytes before that.
    prints = prints.select("fingerprint").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    upper = F.shiftrightunsigned("fingerprint", HALF)
    halves = F.array(F.col("fingerprint").bitwiseAND(F.lit(low)), upper + F.lit(1 << HALF))
    own = prints.select("fingerprint", F.explode(halves).alias("half"))
    crowded = own.groupBy(F.col("half").alias("shared")).count().where(F.col("count") > crowd).select("shared")
    crowded = stored(crowded, "crowded-halves")
    own = own.join(crowded, F.col("half") == F.col("shared"), "left")
    around = F.explode(F.array(*[F.col("half").bitwiseXOR(F.lit(flip)) for flip in ball]))
    entries = own.select("fingerprint", F.col("shared").isNotNull().alias("in_crowd"), around.alias("key"))
    entries = entries.join(crowded, F.col("key") == F.col("shared"), "left").where("shared is not null or not in_crowd")
    other = F.when(F.col("key") > low, F.col("fingerprint").bitwiseAND(F.lit(low))).otherwise(upper)
    cells = F.array(*[other.bitwiseAND(F.lit(mask)) + F.lit((n + 1) << HALF) for n, mask in enumerate(masks)])
    cells = F.when(F.col("shared").isNull(), F.array(F.lit(0).cast("long"))).otherwise(cells)
    return entries.select("key", F.explode(cells).alias("cell"), "fingerprint")


def near_links(prints: DataFrame, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """Pairs (``a``, ``b``) of the distinct fingerprints in ``prints`` that connect those within ``distance`` bits."""
    entries = index_entries(prints, distance, crowd).repartition("key", "cell").sortWithinPartitions("key", "cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3

        def links() -> Iterator[np.ndarray]:
            nonlocal held
            for batch in batches:
                held = [np.concatenate((h, batch.column(i).to_numpy())) for i, h in enumerate(held)]
                keys, cells, _ = held
                ended = np.flatnonzero((keys != keys[-1:]) | (cells != cells[-1:]))
                if len(ended):  # the last run's entries may go on in the next batch
                    yield from link_entries(*[h[: ended[-1] + 1] for h in held], distance)
                    held = [h[ended[-1] + 1 :] for h in held]
            if len(held[0]):
                yield from link_entries(*held, distance)

        for found in links():
            if found.size:
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])

    return entries.mapInArrow(run, "a long, b long")


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """One row per row of ``docs``: id_col, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` bits, the row's own included; null ids are passed over, and a
    component of null ids alone has none. Null and empty texts have fingerprint
    zero, which is linked like any other.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = components(near_links(prints, distance))
    prints = prints.join(groups, F.col("fingerprint") == F.col("node"), "left")
    prints = prints.withColumn("component", F.coalesce("component", "fingerprint")).select(
        F.col("fingerprint").alias("print"), "first", "component"
    )
    smallest = prints.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("component_id"))
    prints = prints.join(smallest, F.col("component") == F.col("c")).select("print", "component_id")
    return rows.join(prints, F.col("fingerprint") == F.col("print")).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: int) -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest id of each group stays, columns unchanged.

    Rows that share an id are one document. Rows without an id can't be named by a group and stay.
    """
    groups = near_groups(docs.select(id_col, text_col), id_col, text_col, **settings)
    copies = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("copy")).distinct()
    copies = stored(copies, "near-copies")
    return docs.join(copies, docs[id_col] == copies["copy"], "left_anti")
