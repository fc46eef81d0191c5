"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is made of blocks of equally many words. Blocks are seats and sources
are parties: each next block goes to the source with the highest quotient
``target / (2 * blocks so far + 1)``. A source's documents are dealt at random
(by a seeded hash) into shards of bounded size, and its blocks are divided
among its shards by the same rule. Within a shard the documents are put into a
seeded random order and cut into blocks; the shard gives its first blocks, and
begins again from the start when its quota exceeds its size.

Only a source's sizes meet in one task, never its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.tables import WORD, stored, whole_text


def word_count(text: Column) -> Column:
    return F.regexp_count(whole_text(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words wanted from each source.

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words. No target exceeds ``most`` times the source's
    size; what is cut off is divided again among the others by weight. Adds
    ``target``.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    filled = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    filled = filled.withColumn("level", F.col("cap") / F.col("weight"))
    # A source is full if raising every source to this source's level takes no more than there is.
    by_level = every.orderBy("level")
    lower = by_level.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.sum("source_size").over(every) * F.lit(float(share))
    weight_above = F.sum("weight").over(every) - F.sum("weight").over(lower)
    needed = F.sum("cap").over(lower) + F.col("level") * weight_above
    filled = filled.withColumn("budget", budget).withColumn("full", needed <= F.col("budget"))
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(every), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.least("cap", F.col("weight") * rest / open_weight))
    return filled.select("source", "source_size", target.alias("target"))


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: str) -> DataFrame:
    """Sainte-Lague quotas: ``parties`` with ``won``, its part of the group's ``seats``.

    Seats that a party wins under any divisor near the right one are given at
    once; only the last few, about two a party, are ranked by quotient. Parties
    without weight get nothing and are left out.
    """
    whole = Window.partitionBy(*(group or [F.lit(0)]))
    parties = parties.where(F.col(weight) > 0)
    part = F.col(weight) / F.sum(weight).over(whole)
    slack = F.count("*").over(whole) / 2 + 1
    ranged = parties.select(
        "*",
        F.greatest(F.lit(0), F.floor(part * (F.col(seats) - slack) + 0.5)).cast("long").alias("sure"),
        F.floor(part * (F.col(seats) + slack) + 1.5).cast("long").alias("most"),
    )
    offers = ranged.withColumn("open", F.col(seats) - F.sum("sure").over(whole))
    offers = offers.withColumn("held", F.explode(F.sequence("sure", "most")))
    best_first = whole.orderBy((F.col(weight) / (2 * F.col("held") + 1)).desc(), party, "held")
    offers = offers.withColumn("wins", (F.row_number().over(best_first) <= F.col("open")).cast("long"))
    return offers.groupBy(*parties.columns).agg((F.first("sure") + F.sum("wins")).alias("won"))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2,
    block_words: int = 16,
    shard_words: int = 2_000_000,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How many words of each row the mix takes.

    Returns id_col, ``size`` (words), ``source_size``, ``target`` (of the row's
    source), ``taken`` and ``raw_hash``, a hash of the text that tells rows of one
    id apart. ``taken`` is ``size`` for a document used once, twice that for one
    used twice, or part of it where the last block ends inside. A null text has no
    words; null is a source of its own. Reruns over the same rows agree.
    """
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(whole_text(F.col(text_col))).alias("raw"),
        ),
        "document-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "source-targets")
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    quotas = apportion(targets.withColumn("blocks", blocks), [], "source", "target", "blocks")
    quotas = stored(quotas.select(F.col("source").alias("quota_source"), F.col("won").alias("quota")), "source-quotas")

    place = F.xxhash64(F.lit(seed), F.col("id"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).cast("long")
    of_source = targets.select(F.col("source").alias("s"), "source_size", "target", shards.alias("shards"))
    dealt = rows.join(of_source, F.col("source").eqNullSafe(F.col("s")))
    dealt = dealt.withColumn("shard", F.pmod(place, F.col("shards"))).drop("s", "shards")

    shard_sizes = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    shard_sizes = shard_sizes.join(quotas, F.col("source").eqNullSafe(F.col("quota_source")))
    shard_quotas = apportion(shard_sizes, ["source"], "shard", "shard_size", "quota").select(
        F.col("source").alias("s"),
        F.col("shard").alias("d"),
        "shard_size",
        F.least(F.col("won") * block_words, F.col("shard_size") * most).cast("long").alias("words"),
    )
    shuffled = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "raw")
    before = F.sum("size").over(shuffled.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = dealt.withColumn("before", before)
    same_shard = F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("d"))
    rounds = F.floor(F.col("words") / F.col("shard_size"))
    part = F.least(F.greatest(F.col("words") - rounds * F.col("shard_size") - F.col("before"), F.lit(0)), F.col("size"))
    return placed.join(shard_quotas, same_shard, "left").select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        F.coalesce(rounds * F.col("size") + part, F.lit(0)).cast("long").alias("taken"),
        F.col("raw").alias("raw_hash"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: object) -> DataFrame:
    """The mix itself: a row for each use of a document, with the document's columns and ``mix_round`` (from 1).

    The last use may be part of a text: its first words, joined by spaces. Rows
    equal in id and text are used equally often. Documents that the mix doesn't
    take, those without words included, have no row.
    """
    taken = mix(docs, id_col=id_col, text_col=text_col, **settings).where("taken > 0")
    taken = taken.groupBy(F.col(id_col).alias("i"), F.col("raw_hash").alias("h"), F.col("size").alias("words"))
    taken = stored(taken.agg(F.min("taken").alias("taken")), "mix")
    uses = taken.withColumn("mix_round", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("words")).cast("int"))))
    uses = uses.select("i", "h", "words", "mix_round", (F.col("taken") - (F.col("mix_round") - 1) * F.col("words")).alias("left"))
    text = docs[text_col]
    used = docs.join(uses, docs[id_col].eqNullSafe(uses["i"]) & (F.xxhash64(whole_text(text)) == uses["h"]))
    begun = F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lit(1), uses["left"].cast("int")), " ")
    cut = F.when(uses["left"] < uses["words"], begun).otherwise(text).alias(text_col)
    return used.select(*[cut if c == text_col else docs[c] for c in docs.columns], uses["mix_round"])
