"""The tree of shared beginnings of conversations, with totals over every subtree.

Conversations that begin with the same turns share nodes, as their tokens would
share a cache. A node is known by its depth and the hashes of its turns and
their places, combined by XOR, so that running totals over a conversation's rows
give all its nodes at once.

Totals over subtrees come from parallel tree contraction. Each round rakes all
leaves into their parents and compresses chains of nodes with a single child:
nodes that aren't neighbours are taken out and their child is hung below their
parent. This takes a number of rounds that grows with the logarithm of the tree,
not with its depth. At the end, nodes taken out of chains get their totals from
the node that was below them.

Joins and windows have one row for each key, or are split where a conversation
or a node's children can be a large share of all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored, with_values

#: The id of the node without turns.
ROOT = -1
RESULT = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def numbered(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """(``conv``, ``block``, ``place``, ``role``, ``text``): each conversation's turns, counted from 1.

    They are ordered by ``turn``, null first, then role and a hash of the text.
    Null roles and texts become empty. ``block`` numbers ranges of rows in that
    order, so that a very long conversation can be worked on in parts.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col(conv_col).alias("conv"), "turn", role, text)
    rows = rows.withColumn("tie", F.xxhash64("text")).repartitionByRange("conv", "turn", "role", "tie")
    rows = stored(rows.withColumn("block", F.spark_partition_id()), "turns")
    rows = running(rows, ["turn", "role", "tie"], {"place": (F.count("*"), F.sum)})
    return rows.select("conv", "block", F.col("place").cast("long"), "role", "text")


def running(rows: DataFrame, order: list[str], totals: dict[str, tuple[Column, object]]) -> DataFrame:
    """``rows`` with running totals over their conversation: first inside each block, then over the blocks before it.

    ``totals`` maps a column to the aggregate of a block's rows and the function that combines blocks.
    """
    inside = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", "block").agg(*[total.alias(name) for name, (total, _) in totals.items()])
    blocks = blocks.select(
        F.col("conv").alias("__conv"), F.col("block").alias("__block"),
        *[combine(name).over(before).alias(f"__{name}") for name, (_, combine) in totals.items()])
    rows = rows.withColumns({name: total.over(inside) for name, (total, _) in totals.items()})
    rows = rows.join(blocks, F.col("conv").eqNullSafe(F.col("__conv")) & (F.col("block") == F.col("__block")))

    def joined(name: str) -> Column:
        earlier = F.coalesce(f"__{name}", F.lit(0))
        return F.col(name) + earlier if totals[name][1] is F.sum else F.col(name).bitwiseXOR(earlier)

    return rows.withColumns({name: joined(name) for name in totals}).drop("__conv", "__block", *[f"__{n}" for n in totals])


def contract(tree: DataFrame) -> DataFrame:
    """(``id``, ``saved``, ``leaves``) over the subtree of each node.

    ``tree`` has each node's ``id``, ``parent`` (null for the root), ``depth``,
    number of children ``kids`` and own values ``saved`` and ``leaves``.
    """
    # up_*: what chain nodes taken out between a node and its parent add on the way up.
    zero = F.lit(0).cast("long")
    tree = stored(tree.select("id", "parent", "depth", "kids", "saved", "leaves", zero.alias("up_saved"), zero.alias("up_leaves"),
                              *[F.lit(None).cast("long").alias(c) for c in ("took", "took_saved", "took_leaves")]), "trie")
    rounds = []
    while not tree.isEmpty():
        rounds.append(tree)
        leaf = F.col("kids") == 0
        raked = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("at")).agg(
            *[F.sum(F.when(leaf, F.col(c) + F.col(f"up_{c}")).otherwise(0)).alias(f"more_{c}") for c in ("saved", "leaves")],
            F.count_if(leaf).alias("fewer"), F.min(F.when(~leaf, F.col("id"))).alias("child"))
        left = tree.where(~leaf).join(raked, F.col("id") == F.col("at")).select(
            "id", "parent", "depth", (F.col("kids") - F.col("fewer")).alias("kids"), "child", "up_saved", "up_leaves",
            *[(F.col(c) + F.col(f"more_{c}")).alias(c) for c in ("saved", "leaves")])
        left = stored(left, "trie-raked")

        # Of neighbours in a chain, the one at the odd, then the less even depth goes: fresh chains halve each round.
        chain = left.where("kids = 1 AND parent IS NOT NULL").withColumn(
            "rank", F.struct(F.expr("depth & -depth").alias("even"), F.xxhash64("id").alias("tie"), "id"))
        told = chain.select(F.inline(F.array(*[F.struct(F.col(to).alias("at"), F.col("rank").alias("other")) for to in ("child", "parent")])))
        # A node with one child hears from that child and from its parent, if they are in a chain too.
        least = told.groupBy("at").agg(F.min("other").alias("other"))
        out = chain.join(least, F.col("id") == F.col("at"), "left").where("other IS NULL OR rank < other")
        out = stored(out.select("id", "parent", "child", *[F.col(c) for c in ("saved", "leaves", "up_saved", "up_leaves")]), "trie-out")
        gone = out.select(
            F.col("child").alias("below"), F.col("id").alias("took"), F.col("parent").alias("above"),
            *[F.col(c).alias(f"own_{c}") for c in ("saved", "leaves")], *[F.col(f"up_{c}").alias(f"over_{c}") for c in ("saved", "leaves")])
        left = left.join(out.select("id"), "id", "left_anti").join(gone, F.col("id") == F.col("below"), "left")
        taken = F.col("took").isNotNull()
        tree = stored(left.select(
            "id", F.when(taken, F.col("above")).otherwise(F.col("parent")).alias("parent"), "depth", "kids", "saved", "leaves",
            *[F.when(taken, F.col(f"up_{c}") + F.col(f"own_{c}") + F.col(f"over_{c}")).otherwise(F.col(f"up_{c}")).alias(f"up_{c}")
              for c in ("saved", "leaves")],
            "took", *[(F.col(f"own_{c}") + F.col(f"up_{c}")).alias(f"took_{c}") for c in ("saved", "leaves")]), "trie")
    return expanded(rounds)


def expanded(rounds: list[DataFrame]) -> DataFrame:
    """Every node's totals from the rounds of a contraction: leaves have theirs, chain nodes follow the node below them."""
    known, followed = None, None
    for tree in rounds:
        leaves = tree.where("kids = 0").select("id", F.lit(None).cast("long").alias("next"), "saved", "leaves")
        chain = tree.where("took IS NOT NULL").select(
            F.col("took").alias("id"), F.col("id").alias("next"), F.col("took_saved").alias("saved"), F.col("took_leaves").alias("leaves"))
        known = leaves if known is None else known.unionByName(leaves)
        followed = chain if followed is None else followed.unionByName(chain)
    totals = stored(known.unionByName(followed), "trie-totals")
    while not totals.where("next IS NOT NULL").isEmpty():  # each round doubles the distance covered
        below = totals.select(F.col("id").alias("at"), F.col("next").alias("after"), F.col("saved").alias("s"), F.col("leaves").alias("l"))
        moved = totals.where("next IS NOT NULL").join(below, F.col("next") == F.col("at")).select(
            "id", F.col("after").alias("next"), (F.col("saved") + F.col("s")).alias("saved"), (F.col("leaves") + F.col("l")).alias("leaves"))
        totals = stored(totals.where("next IS NULL").unionByName(moved), "trie-totals")
    return totals.drop("next")


def id_digests(ends: DataFrame) -> DataFrame:
    """(``id``, ``ends_sha256``): the digest of each node's ``conv`` ids, ascending and comma-joined.

    A digest can't be put together from parts, so a node's ids stream through one task, which holds one batch of them.
    """
    rows = ends.select("id", "conv").repartition("id").sortWithinPartitions("id", "conv")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node != last:
                    if last is not None:
                        done.append((last, digest.hexdigest()))
                    last, digest = node, hashlib.sha256(str(conv).encode())
                else:
                    digest.update(f",{conv}".encode())
            yield finished(done)
        if last is not None:
            yield finished([(last, digest.hexdigest())])

    def finished(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())], ["id", "ends_sha256"])

    return rows.mapInArrow(run, "id long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Two conversations share a node of depth d if their first d turns have equal
    roles and texts; see :func:`numbered` for their order, nulls and ties. The root
    has depth 0. ``conversations`` (``conv_id``) may name more conversations,
    which have no turns and end at the root. Rows without a conv_id are left out;
    without any conversation there is no node. Other columns are not read.

    Returns ``conv_id`` (the smallest that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in the subtree, which includes the node), ``saved_tokens`` (over the subtree:
    the UTF-8 bytes of each node's text that a shared cache needn't read again)
    and ``ends_sha256`` (a digest of the ids of conversations that end there).
    """
    turns = turns.where("conv_id IS NOT NULL")
    rows = numbered(turns)
    own = {"one": F.xxhash64("place", "role", "text"), "two": F.xxhash64(F.lit("two"), "place", "role", "text")}
    rows = rows.select("conv", "block", "place", F.octet_length("text").cast("long").alias("size"), *[h.alias(f"own_{n}") for n, h in own.items()])
    rows = running(stored(rows, "turn-hashes"), ["place"], {n: (F.bit_xor(f"own_{n}"), F.bit_xor) for n in own})
    before = [F.col(n).bitwiseXOR(F.col(f"own_{n}")).alias(f"parent_{n}") for n in own]
    rows = stored(rows.select("conv", F.col("place").alias("depth"), "size", *own, *before), "turn-nodes")

    key, above = ["depth", "one", "two"], ["parent_depth", "parent_one", "parent_two"]
    nodes = rows.groupBy(*key).agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), *[F.any_value(c).alias(c) for c in ("size", *above[1:])])
    nodes = stored(nodes.withColumn("id", F.monotonically_increasing_id()).withColumn("parent_depth", F.col("depth") - 1), "trie-nodes")
    everyone = turns.select("conv_id").distinct() if conversations is None else conversations.select("conv_id").dropna().distinct()
    if conversations is not None:
        everyone = everyone.unionByName(turns.select("conv_id")).distinct()
    everyone = stored(everyone, "trie-conversations")
    least, count = everyone.agg(F.min("conv_id"), F.count("*")).first()
    if not count:
        return turns.sparkSession.createDataFrame([], RESULT)
    kids = nodes.groupBy(*above).agg(F.count("*").alias("n"))
    top = kids.where("parent_depth = 0").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    kids = kids.select(*[F.col(a).alias(k) for a, k in zip(above, key, strict=True)], "n")
    nodes = stored(nodes.join(kids, key, "left").withColumn("n_children", F.coalesce("n", F.lit(0))).drop("n"), "trie-nodes")
    parents = nodes.where("n_children > 0").select(
        *[F.col(k).alias(a) for a, k in zip(above, key, strict=True)], F.col("n_children").alias("n"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["id", "conv_id", "depth", "one", "two", "parent", "parent_conv_id", "n_convs", "n_children", "size"]
    first = nodes.where("depth = 1").withColumns({"parent": F.lit(ROOT).cast("long"), "parent_conv_id": F.lit(least)})
    none = F.lit(None).cast("long")
    root = turns.sparkSession.range(1).select(
        F.lit(ROOT).cast("long").alias("id"), F.lit(least).alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        none.alias("one"), none.alias("two"), none.alias("parent"),
        none.alias("parent_conv_id"), F.lit(count).alias("n_convs"), F.lit(top).cast("long").alias("n_children"), F.lit(0).cast("long").alias("size"))
    deeper = with_values(nodes.where("depth > 1"), parents, above)
    nodes = stored(root.unionByName(first.select(columns)).unionByName(deeper.select(columns)), "trie-tree")

    saved = (F.col("n_convs") - 1) * F.col("size")
    totals = contract(nodes.select("id", "parent", "depth", F.col("n_children").alias("kids"), saved.alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaves")))
    last = rows.groupBy("conv").agg(F.max(F.struct(*key)).alias("end")).select("conv", "end.*")
    at = last.groupBy(*key).agg(F.count("*").alias("n")).join(nodes.select("id", *key), key)
    silent = everyone.join(last, F.col("conv_id") == F.col("conv"), "left_anti").select(F.lit(ROOT).cast("long").alias("id"), F.col("conv_id").alias("conv"))
    ends = with_values(last, at, key).select("id", "conv").unionByName(silent)
    nothing = hashlib.sha256().hexdigest()
    return nodes.join(totals, "id").join(id_digests(ends), "id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
