"""The corpus pipeline, stage by stage, on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_only_remove_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert kept.columns == docs.columns and 0.8 * before <= kept.count() <= before
        docs, before = kept, kept.count()
    mixed = corpus_pipeline.source_mix(spark, docs, odd)
    assert mixed.columns == [*docs.columns, "mix_round"] and mixed.count() > 0


def test_stages_take_an_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
