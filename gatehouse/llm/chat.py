"""Reply trees formatted as training conversations.

Messages answer other messages, so a discussion is a tree and each of its leaves
ends one possible conversation. Self-joins that double their reach each time
find every message's ancestors and the score of its whole path, in as many
rounds as the logarithm of the longest path. Branches are ranked by path score
and the chosen ones are written out as conversations.

The template is ``<|role|>``, a line break, the text, ``<|end|>`` and a line
break for each turn. Inside roles and texts a backslash is doubled and the two
characters that open or close a mark are parted by one, so no text can pass for
a mark and the original is read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored

TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|").replace("|>", "|\\>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: Sequence[tuple[str | None, str | None]], learn: str = "assistant") -> tuple[str, list[dict]]:
    """The conversation as one string, and the spans of it that the loss is taken over: the texts of role ``learn``."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"<|{escape(role or '')}|>\n", escape(text or "")
        if role == learn and body:
            mask.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, "<|end|>\n"]
        at += len(head) + len(body) + 8
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that ``format_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def chosen_paths(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """(``tree``, ``leaf``, ``rank``, ``depth``, ``node``): the messages on each tree's best root-to-leaf paths.

    ``nodes`` has ``tree``, ``node``, ``parent`` and ``score``. A path's score is
    the sum of its messages'; of equal ones the longer, then the smaller leaf
    comes first. A message whose parent is missing is a root. Messages that
    answer each other in a circle have no root and are left out.
    """
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    first = nodes.join(known, (F.col("tree").eqNullSafe(F.col("t"))) & (F.col("parent") == F.col("n")), "left")
    hops = [
        stored(
            first.select(
                "tree", "node", F.col("n").alias("up"), F.coalesce("score", F.lit(0.0)).alias("sum"), F.lit(1).alias("depth")
            ),
            "replies",
        )
    ]
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(hops) - 1) <= largest and hops[-1].where("up is not null").limit(1).count():
        low = hops[-1]
        high = low.select(*[F.col(c).alias(f"{c}_") for c in low.columns])
        joined = low.join(high, F.col("tree").eqNullSafe(F.col("tree_")) & (F.col("up") == F.col("node_")), "left")
        longer = joined.select(
            "tree",
            "node",
            F.col("up_").alias("up"),
            (F.col("sum") + F.coalesce("sum_", F.lit(0.0))).alias("sum"),
            (F.col("depth") + F.coalesce("depth_", F.lit(0))).alias("depth"),
        )
        hops.append(stored(longer, "replies"))
    answered = hops[0].where("up is not null").select(F.col("tree").alias("t"), F.col("up").alias("n")).distinct()
    leaves = hops[-1].where("up is null").join(
        answered, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")), "left_anti"
    )
    best = Window.partitionBy("tree").orderBy(F.desc("sum"), F.desc("depth"), "node")
    paths = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    paths = paths.select("tree", F.col("node").alias("leaf"), "rank", "depth", "node")
    for reach in range(len(hops) - 2, -1, -1):
        up = hops[reach].where("up is not null").select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        above = paths.join(up, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
        above = above.select("tree", "leaf", "rank", (F.col("depth") - 2**reach).alias("depth"), F.col("up").alias("node"))
        paths = stored(paths.unionByName(above), "paths")
    return paths


def format_trees(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each reply tree, each as one conversation.

    ``nodes`` has ``tree``, ``node`` (unique in its tree), ``parent``, ``score``,
    ``role`` and ``text``. Returns ``tree``, ``leaf``, ``rank``, ``formatted`` and
    ``loss_mask``, an array of (start, end) in code points over the assistant's
    texts. Null roles and texts are empty.
    """
    messages = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"), "role", "text")
    paths = chosen_paths(nodes.select("tree", "node", "parent", "score"), branches)
    turns = paths.join(messages, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
    turns = turns.groupBy("tree", "leaf", "rank").agg(
        F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column(3)]
            texts, masks = pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], mask_type)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], texts, masks], ["tree", "leaf", "rank", "formatted", "loss_mask"]
            )

    ids = ", ".join(f"{c} {turns.schema[c].dataType.simpleString()}" for c in ("tree", "leaf", "rank"))
    return turns.mapInArrow(run, f"{ids}, formatted string, loss_mask array<struct<start:long,end:long>>")


def linear_trees(turns: DataFrame) -> DataFrame:
    """Conversations of numbered turns (``conv_id``, ``turn``, ``role``, ``text``) as trees of one branch.

    Turns with the same number follow each other by role and text; repeated rows are kept.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nodes = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("node"))
    return nodes.select(
        F.col("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text"
    )
