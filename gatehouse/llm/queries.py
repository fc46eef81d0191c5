"""The operators applied, with production settings, to a folder of tables.

Each function takes (spark, folder), reads whole tables and returns one row per
document or conversation unless it says otherwise.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm import (
    chat,
    decontaminate,
    exact_dedup,
    minhash,
    mixing,
    pii,
    quality,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    vector_codes,
)
from gatehouse.llm.tables import documents, held_out


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the four basic kinds' spans."""
    basic = ("email", "ip", "card", "phone")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = pii.find_pii(documents(spark, folder))
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(joined(of(*basic)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.array_max(F.transform("spans", lambda s: s["score"])).alias("highest_score"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5 : 2 : 1 to half as many words again as there are."""
    return mixing.mix(documents(spark, folder)).drop("raw_hash")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its group of equal texts."""
    return exact_dedup.label_copies(documents(spark, folder)).drop("raw_hash")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the near-duplicate group it belongs to."""
    return simhash.near_groups(documents(spark, folder), shingle=3, distance=3)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that share 80% of its four-word shingles; the smallest id is kept."""
    groups = minhash.shingle_groups(documents(spark, folder), shingle=4, percent=80)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as 16 codes of 64-entry codebooks, with its quantisation error."""
    return vector_codes.compress(spark.read.parquet(f"{folder}/embeddings.parquet"), parts=16, entries=64, rounds=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words that an earlier document holds: word counts and a digest."""
    return substring_dedup.remove_repeats(documents(spark, folder), length=50, keep_text=False)


def token_totals(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Every document's exact token count and whether it is over the limit.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(documents(spark, folder), tokenizer, limit)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the items found and their edits."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontaminate.find_leaks(documents(spark, folder), benchmark)
    found = leaks.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("item_id", "edits"))).alias("found"))
    return found.select("doc_id", F.col("found.item_id").alias("item_ids"), F.col("found.edits").alias("edits"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, then read back from the formatted text and its loss mask."""
    formatted = chat.format_trees(chat.linear_trees(turns)).select("tree", "formatted", "loss_mask")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, mask in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = chat.read_turns(text)
                learnt = "".join(chat.unescape(text[m["start"] : m["end"]]) for m in mask)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                digests = [hashlib.sha256(t.encode()).hexdigest() for t in (said, learnt)]
                rows.append((len(turns), digests[0], len(learnt), digests[1], len(text)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conv_type = formatted.schema["tree"].dataType.simpleString()
    schema = f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    return formatted.mapInArrow(run, f"{schema}, formatted_chars long")


def scored(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from a model that has seen no held-out label."""
    docs = documents(spark, folder)
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(quality.score_quality(docs, model), 0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, from a model that has seen no held-out label."""
    docs = documents(spark, folder)
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(toxicity.score_toxicity(docs, model), 0.5)
