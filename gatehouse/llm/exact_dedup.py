"""Exact deduplication with a heavy-hitter split.

Texts are equal when they match after every space, tab and line break is
deleted. Copies are found by SHA-256 digest. A few texts can make up a large
share of a crawl, and shuffling such a group by its digest would put it into
one task, so frequent digests are treated apart:

1. A Misra-Gries frequent-items sketch (Spark's ``approx_top_k``) proposes the
   most frequent digests; its size is fixed, whatever the table's.
2. Their exact counts and the row to keep come from a partial aggregation.
   The verified winners, at most ``heavy`` rows, are broadcast, so rows of
   these groups are decided where they lie.
3. All other digests go through an ordinary shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.tables import SPACES, stored, whole_text


def text_digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text without its white space."""
    return F.sha2(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SPACES, whole_text(text)), 256)


def label_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    heavy: int = 1000,
    sketch_items: int = 32768,
) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Of equal texts, the one with the most code points stays, then the smallest
    id (a null id last). A repeated row stays once. A null text equals an empty
    one, and all texts of white space alone are one group. Other columns of
    ``docs`` are not read.

    Returns id_col, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
    ``raw_hash``, a hash of the unchanged text that tells rows of one id apart.
    """
    text = whole_text(F.col(text_col))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.length(text).cast("long").alias("size"),
            text_digest(F.col(text_col)).alias("digest"),
            F.xxhash64(text).alias("raw"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "text-digests",
    )
    rank = F.struct((-F.col("size")).alias("size"), F.col("id").isNull().alias("no_id"), "id", "raw", "row")
    frequent = rows.agg(F.expr(f"approx_top_k(digest, {heavy}, {sketch_items})").alias("top"))
    frequent = frequent.select(F.explode("top.item").alias("digest"))
    winners = stored(
        rows.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(rank).alias("best"), F.count("*").alias("n"))
        .where("n > 1"),
        "frequent-texts",
    )
    decided = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = (
        rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
        .withColumn("best", F.min(rank).over(group))
        .withColumn("n", F.count("*").over(group))
    )
    return decided.unionByName(others.select(decided.columns)).select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        F.col("raw").alias("raw_hash"),
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    kept = stored(label_copies(docs, id_col, text_col), "copies")
    # Rows equal in id and text can't be told apart by a join; only those are deduplicated by a shuffle.
    twins = kept.groupBy(id_col, "raw_hash").agg(F.count("*").alias("n"), F.max("kept").alias("kept")).where("kept")

    def pick(keys: DataFrame) -> DataFrame:
        keys = keys.select(F.col(id_col).alias("k"), F.col("raw_hash").alias("h"))
        same = docs[id_col].eqNullSafe(keys["k"]) & (F.xxhash64(whole_text(docs[text_col])) == keys["h"])
        return docs.join(keys, same, "left_semi")

    return pick(twins.where("n = 1")).unionByName(pick(twins.where("n > 1")).dropDuplicates([id_col, text_col]))
