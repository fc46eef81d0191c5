"""Near-duplicate groups of documents whose word shingles overlap by 80% or more.

MinHash proposes pairs and the full shingle sets decide:

1. Each text becomes the set of its hashed shingles. Documents with equal sets
   are one node from here on, however many there are.
2. A node's signature is the minima of many universal hash functions over its
   set. They are cut into bands; nodes that agree in a whole band may be near
   duplicates. Two sets with a Jaccard similarity of 0.8 miss each other in
   every band once in ten million pairs.
3. In each group of a band, all nodes are compared with the most typical one: the
   one with the smallest share of shingles that no other node has. What is linked
   by then needs no more comparisons, so a group of thousands of near copies costs
   about as many pairs as it has nodes.
4. Nodes of one group that are still apart are compared with each other, unless
   their sizes and shingles of their own already rule a link out. Very large
   groups are first split by the other bands, which near duplicates also share.
5. A pair is dropped if its signatures agree too little for a similarity of 0.8,
   and otherwise decided by its full sets.
6. Alternating large-star and small-star rounds turn links into groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.components import components
from gatehouse.llm.tables import stored, whole_text

BANDS, ROWS = 40, 5
#: Odd multipliers of the universal hash functions, one for each minimum, from a fixed seed.
MULTIPLIERS = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
#: Odd multipliers that make a shingle's hash depend on the order of its words, and a band's key on that of its minima.
PLACES = np.random.default_rng(12).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
#: Signatures of a pair at the wanted similarity agree less than this many standard deviations below it once in millions.
DEVIATIONS = 5
#: A group whose open pairs are up to so many times its nodes is compared pair by pair.
OPEN_PAIRS = 2000
#: Times that a group is split before its open pairs are compared whatever their number.
SPLITS = 4


class WordHashes(dict):
    """XXH64 of words, remembered for the words of a task; emptied when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word, 7)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, shingle: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles. A to Z are lower-cased, words end at white space.

    A text with fewer words is one shingle, one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(hashes) > 1_000_000:
        hashes.clear()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(shingle, len(words))
    if not size:
        return values
    joined = np.zeros(len(words) - size + 1, np.uint64)
    for place in range(size):
        joined += values[place : place + len(joined)] * PLACES[place]
    return np.unique(mixed(joined))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set, as 32-bit numbers."""
    least = np.full(len(MULTIPLIERS), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (shingles[i : i + 512] * MULTIPLIERS[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def band_keys(least: np.ndarray) -> np.ndarray:
    bands = least.reshape(BANDS, ROWS).astype(np.uint64) * PLACES[:ROWS]
    return mixed(bands.sum(axis=1, dtype=np.uint64) + PLACES[-BANDS:]).view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(``id``, ``raw``, ``n``, ``node``, ``bands``, ``sketch``) of each row.

    ``raw`` is a hash of the text, ``n`` its number of shingles and ``node`` a
    hash of their set, null if it is empty. ``sketch`` has a byte of each minimum.
    """
    text = whole_text(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("raw"), text.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), shingle, hashes)
                if not len(shingles):
                    found.append((0, None, None, None))
                    continue
                least = minima(shingles)
                node = int(np.int64(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes()))))
                found.append((len(shingles), node, band_keys(least), least.astype(np.uint8).tobytes()))
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = [pa.array(list(c), t) for c, t in zip(zip(*found, strict=True) if found else [[]] * 4, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names)

    names = ["id", "raw", "n", "node", "bands", "sketch"]
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, raw long, n long, node long, bands array<long>, sketch binary")


def alike(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose signatures leave the similarity possible."""
    least = similarity - DEVIATIONS * (similarity * (1 - similarity) / len(MULTIPLIERS)) ** 0.5
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, len(MULTIPLIERS)) for i in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((a == b).mean(axis=1) >= least))

    return pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(run, "a long, b long")


def texts_of(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(``node``, ``__text``): the text of one document of each of the ``nodes``."""
    wanted = nodes.select("node", "doc.*")

    def pick(rows: DataFrame) -> DataFrame:
        same = F.xxhash64(whole_text(docs[text_col])).eqNullSafe(rows["raw"]) & docs[id_col].eqNullSafe(rows["id"])
        return docs.join(rows, same).select("node", whole_text(docs[text_col]).alias("__text"))

    # Only rows repeated as a whole give a text twice.
    return pick(wanted.where("rows = 1")).unionByName(pick(wanted.where("rows > 1")).dropDuplicates(["node"]))


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets overlap by ``percent`` of their union."""
    pairs = pairs.join(texts.select(F.col("node").alias("b"), F.col("__text").alias("text_b")), "b")
    pairs = pairs.join(texts.select(F.col("node").alias("a"), F.col("__text").alias("text_a")), "a")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last, first = WordHashes(), None, np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if a != last:  # the join leaves pairs with the same first node together
                    last, first = a, shingle_set(text_a.as_py(), shingle, hashes)
                second = shingle_set(text_b.as_py(), shingle, hashes)
                common = len(np.intersect1d(first, second, assume_unique=True))
                keep.append(100 * common >= percent * (len(first) + len(second) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def with_own_shingles(nodes: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """``nodes`` (``node``, ``n``) with ``own``, the number of their shingles that no other of these nodes has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingle_set(text.as_py(), shingle, hashes).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), node)), pa.array(found)], ["node", "shingle"])

    held = texts.select("node", "__text").mapInArrow(run, "node long, shingle long")
    own = held.groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("holders")).where("holders = 1")
    own = own.groupBy("node").agg(F.count("*").alias("own"))
    return nodes.join(own, "node", "left").select("node", "n", F.coalesce("own", F.lit(0)).alias("own"))


def possible(percent: int) -> Column:
    """Whether nodes a and b can overlap enough: neither shares its own shingles, so the common ones are at most the rest."""
    common = F.least(F.col("n_a") - F.col("own_a"), F.col("n_b") - F.col("own_b"))
    return 100 * common >= percent * (F.col("n_a") + F.col("n_b") - common)


def open_pairs(entries: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a key in ``entries``, are in different ``groups`` and can overlap enough."""
    group = F.coalesce("component", "node").alias("group")
    # A node with too many shingles of its own can't be linked to any other.
    entries = entries.where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n"))
    entries = entries.join(groups, "node", "left").select("key", "node", "n", "own", group)
    found = []
    for split in range(SPLITS + 1):
        sizes = entries.groupBy("key", "group").agg(F.count("*").alias("c")).groupBy("key").agg(
            F.sum("c").alias("nodes"), ((F.sum("c") ** 2 - F.sum(F.col("c") ** 2)) / 2).alias("open"))
        entries = stored(entries.join(sizes.where("open > 0"), "key"), "minhash-open")
        few = F.lit(split == SPLITS) | (F.col("open") <= OPEN_PAIRS * F.col("nodes"))
        sides = [entries.where(few).select("key", *[F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "own", "group")]) for side in "ab"]
        apart = (F.col("group_a") < F.col("group_b")) & possible(percent)
        found.append(sides[0].withColumnRenamed("key", "key_a").join(sides[1], (F.col("key_a") == F.col("key")) & apart).select(
            F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")))
        many = entries.where(~few)
        if split == SPLITS or many.isEmpty():
            break
        many = many.join(nodes.select("node", "bands"), "node")
        entries = many.select(F.explode("bands").alias("band"), "key", "node", "n", "own", "group").where("band != key")
        entries = entries.select(F.xxhash64("key", "band").alias("key"), "node", "n", "own", "group")
    return reduce(DataFrame.unionByName, found).distinct()


def shingle_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: id_col, ``n_shingles`` and ``component_id``.

    Documents are linked if their sets of distinct ``shingle``-word shingles have
    ``percent`` of their union in common; ``percent`` is 80 or more, for which the
    bands are made. ``component_id`` is the smallest id reachable over links, the
    row's own included; null ids are passed over, and a component of null ids
    alone has none. Null, empty and blank texts have no shingles and no links.
    Other columns are not read.
    """
    if percent < 80:
        raise ValueError("the bands find overlaps of 80% or more")
    rows = stored(signatures(docs, id_col, text_col, shingle), "minhash")
    one = rows.where("node IS NOT NULL").groupBy("node", "id", "raw").agg(F.count("*").alias("rows"), F.any_value(F.struct("n", "bands", "sketch")).alias("s"))
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "raw")
    nodes = one.groupBy("node").agg(F.min("id").alias("least"), F.min_by(F.struct("id", "raw", "rows"), first).alias("doc"), F.any_value("s").alias("s"))
    nodes = stored(nodes.select("node", "least", "doc", "s.*"), "minhash-nodes")

    entries = nodes.select(F.explode("bands").alias("key"), "node")
    shared = entries.groupBy("key").agg(F.count("*").alias("nodes")).where("nodes > 1")
    entries = stored(entries.join(shared.select("key"), "key"), "minhash-entries")
    near = nodes.join(entries.select("node").distinct(), "node", "left_semi")
    texts = stored(texts_of(docs.select(id_col, text_col), near, id_col, text_col), "minhash-texts")
    sizes = stored(with_own_shingles(near.select("node", "n"), texts, shingle), "minhash-own")
    entries = stored(entries.join(sizes, "node"), "minhash-entries")

    def links(pairs: DataFrame) -> DataFrame:
        pairs = stored(alike(pairs, nodes, percent / 100), "minhash-pairs")
        return stored(confirmed(pairs, texts, shingle, percent), "minhash-links")

    typical = entries.groupBy("key").agg(F.min(F.struct((F.col("own") / F.col("n")).alias("share"), "node", "n", "own")).alias("t"))
    stars = entries.select("key", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("own").alias("own_b")).join(
        typical.select("key", F.col("t.node").alias("a"), F.col("t.n").alias("n_a"), F.col("t.own").alias("own_a")), "key")
    stars = links(stars.where((F.col("a") != F.col("b")) & possible(percent)).select("a", "b").distinct())
    rest = links(open_pairs(entries, nodes, components(stars), percent))
    groups = components(stars.unionByName(rest))
    members = nodes.join(groups, "node", "left").select("node", "least", F.coalesce("component", "node").alias("group"))
    smallest = members.groupBy("group").agg(F.min("least").alias("component_id"))
    members = members.join(smallest, "group").select("node", "component_id")
    return rows.join(members, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
