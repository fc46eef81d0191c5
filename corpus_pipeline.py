"""A training corpus made from raw documents, stage by stage.

Low-quality documents go first, then exact copies, near copies and documents
that hold benchmark passages; what is left is mixed by source. Each stage reads
all that the one before it kept. ``run`` writes every stage's documents to the
cluster's shared folder, so a stage that fails starts again from a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gatehouse.llm import decontaminate, exact_dedup, mixing, quality, simhash
from gatehouse.llm.tables import documents, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: three-word shingles, up to three differing bits."""
    return simhash.one_per_group(docs, shingle=3, distance=3)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents mixed by source, one row for each use."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", good_quality),
    ("exact copies", first_copies),
    ("near copies", distinct_documents),
    ("benchmark leaks", free_of_benchmarks),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
