"""The quality and toxicity models: held-out accuracy, and scores of odd texts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gatehouse.llm import quality, toxicity
from gatehouse.llm.queries import quality_scores, toxicity_scores

from .samples import odd_texts, table


@pytest.mark.parametrize(("scores", "label", "least"), [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.93)])
def test_held_out_documents_are_judged_right(spark, medium, scores, label, least):
    labels = spark.read.parquet(f"{medium}/labels.parquet").dropDuplicates(["doc_id"])
    rows = scores(spark, medium).where("held_out").join(labels, "doc_id")
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_toxic_texts_are_found_in_every_language(spark, medium):
    folder = str(Path(medium).parent / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").dropDuplicates(["doc_id"]).where("toxic = 1")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").dropDuplicates(["doc_id"])
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").join(langs, "doc_id")
    found = {r.lang: r.found for r in rows.groupBy("lang").agg(F.avg("predicted").alias("found")).collect()}
    assert len(found) > 1 and min(found.values()) >= 0.8


def test_segments_match_the_definition():
    """Maximal segments: the best one, then the best ones of what lies on its sides."""
    chance = random.Random(5)
    model = toxicity.ToxicWords({b"x": 1.0, b"y": 2.5}, gap=-0.6)

    def split(totals: list[float], start: int, end: int) -> list[tuple[int, int]]:
        spans = [(round(totals[b] - totals[a], 9), a - b, a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        best = max(spans, default=(0,))
        if best[0] <= 0:
            return []
        return split(totals, start, best[2]) + [best[2:]] + split(totals, best[3], end)

    for _ in range(200):
        text = chance.choices([b"x", b"y", b"-"], [1, 1, 5], k=30)
        totals = [0.0]
        for w in text:
            totals.append(totals[-1] + model.scores.get(w, model.gap))
        assert [p[:2] for p in model.passages(text)] == split(totals, 0, len(text))


def test_odd_texts_and_missing_labels(spark):
    docs = table(spark, odd_texts())
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    words = toxicity.learn(docs, none)
    assert toxicity.score_toxicity(docs, words).where("score between 0 and 1").count() == len(odd_texts())
    assert quality.learn(docs, none) is None
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 11)] + [(1, None, None), (None, 1, 1)], none.schema)
    model = quality.learn(docs, labels)
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == len(odd_texts())
    assert quality.good_documents(docs, model).columns == docs.columns
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_quality_is_learned_without_any_bad_label(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").dropDuplicates(["doc_id"])
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    model = quality.learn(docs, labels.where("quality = 1"))
    rows = quality.score_quality(docs, model).where(quality.held_out(F.col("doc_id"))).join(labels, "doc_id")
    assert rows.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0] >= 0.95
