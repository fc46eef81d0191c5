"""Toxic passages found as maximum-scoring segments.

Each word has a log-odds score: how much likelier it is in toxic texts than in
others. Counts are smoothed by a Dirichlet prior in proportion to the word's
overall use, so rare words stay near zero. Words whose score is above some of its
own errors are kept, and all others share one slightly negative score; how many
errors is chosen by cross-validation on the labelled texts. One linear scan finds
every maximal segment of positive total.

The best total in a clean text follows an extreme-value distribution, and
``size * words * exp(-decay * total)`` segments of a total or more are expected
by chance. This expectation, against the one that separates the training texts
best, gives the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import labelled_sample, plain_words, stored

#: Labelled documents learned from, at most.
SAMPLE = 30_000
#: Words kept, at most.
VOCABULARY = 50_000
#: How many standard errors above zero a kept word's log-odds are: the choices, and the folds that decide.
ERRORS, FOLDS = (1.5, 2.0, 2.5, 3.0, 3.5), 3
#: Documents' worth of prior counts.
PRIOR = 200.0


@dataclass
class ToxicWords:
    """Word scores and the calibration of segment totals."""

    scores: dict[bytes, float]
    gap: float = -0.05
    decay: float = 1.0
    size: float = 1.0
    cut: float = 0.01

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """(first word, word after the last, total) of every maximal segment with a positive total."""
        kept: list[tuple[int, int, float, float, int]] = []  # start, end, totals before and after, last one lower before
        total, last = 0.0, 0
        for at in [i for i, w in enumerate(words) if w in self.scores]:
            before = total + self.gap * (at - last)
            total, last = before + self.scores[words[at]], at + 1
            start, low, link = at, before, len(kept) - 1
            while True:
                while link >= 0 and kept[link][2] >= low:
                    link = kept[link][4]
                if link < 0 or kept[link][3] >= total:
                    kept.append((start, at + 1, low, total, link))
                    break
                start, _, low, _, up = kept[link]
                del kept[link:]
                link = up
        return [(start, end, high - low) for start, end, low, high, _ in kept]

    def expected(self, words: list[bytes]) -> float:
        """Segments as good as the text's best that chance would give a clean text as long; infinite without any."""
        best = max((p[2] for p in self.passages(words)), default=0.0)
        return self.size * len(words) * math.exp(-self.decay * best) if best > 0 else math.inf

    def score(self, words: list[bytes]) -> float:
        return self.cut / (self.cut + self.expected(words))


def learn_words(sample: DataFrame) -> list[ToxicWords]:
    """Word scores from ``sample`` (``text``, ``label``), which is bounded: a model for each of ``ERRORS``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [set(plain_words(t)) for t in part.column(0).to_pylist()]
                labels = np.repeat(part.column(1).to_numpy(), [len(s) for s in sets])
                flat = pa.array([w for s in sets for w in s], pa.binary())
                yield pa.RecordBatch.from_arrays([flat, pa.array(labels, pa.int32())], ["word", "label"])

    totals = sample.groupBy("label").count().collect()
    toxic, clean = (sum(r["count"] for r in totals if r["label"] == k) for k in (1, 0))
    if not toxic or not clean:
        return [ToxicWords({}) for _ in ERRORS]
    counts = sample.mapInArrow(words, "word binary, label int").groupBy("word")
    counts = counts.agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    share = (F.col("t") + F.col("c")) / (toxic + clean) * PRIOR
    odds = [F.log((F.col(k) + share) / (n + PRIOR - F.col(k) - share + 0.5)) for k, n in (("t", toxic), ("c", clean))]
    error = F.sqrt(1 / (F.col("t") + share) + 1 / (F.col("c") + share))
    scored = counts.select("word", "t", "c", (odds[0] - odds[1]).alias("score"), error.alias("error"))
    scored = scored.withColumn("errors", F.col("score") / F.col("error")).where(F.col("errors") > min(ERRORS))
    rows = scored.orderBy(F.desc("errors"), "word").limit(VOCABULARY).collect()
    return [ToxicWords({bytes(r["word"]): r["score"] for r in rows if r["errors"] > least}) for least in ERRORS]


def best_totals(models: list[ToxicWords], sample: DataFrame) -> pd.DataFrame:
    """Each text's number of ``words``, ``label``, ``fold``, and best segment total by each model (0, 1, ...)."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [plain_words(t.as_py()) for t in batch.column(0)]
            totals = [[max((p[2] for p in m.passages(w)), default=0.0) for w in texts] for m in models]
            columns = [pa.array([len(w) for w in texts], pa.int64()), batch.column(1), batch.column(2)]
            columns += [pa.array(t, pa.float64()) for t in totals]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["words", "label", "fold", *map(str, range(len(models)))]
    schema = "words long, label int, fold int" + "".join(f", `{n}` double" for n in range(len(models)))
    return sample.select("text", "label", "fold").mapInArrow(best, schema).toPandas()


def expected_by_chance(model: ToxicWords, words: pd.Series, total: pd.Series) -> np.ndarray:
    return np.where(total > 0, model.size * words * np.exp(-model.decay * total), np.inf)


def calibrate(model: ToxicWords, words: pd.Series, total: pd.Series, label: pd.Series) -> ToxicWords:
    """Fits the chance distribution on the clean texts, and the cut on all."""
    if label.nunique() < 2:
        return model
    # Totals of chance segments fall off exponentially; both parameters have closed estimates.
    chance = total[(label == 0) & (total > 0)]
    model.decay = float((len(chance) + 1) / (chance.sum() + 1))
    model.size = float((len(chance) + 1) / (words[label == 0].sum() + 1))
    expected = expected_by_chance(model, words, total)
    order = np.argsort(expected, kind="stable")
    hits = np.cumsum(label.to_numpy()[order])
    right = 2 * hits / (np.arange(1, len(label) + 1) + hits[-1])  # F1 if the texts so far are called toxic
    right[np.isinf(expected[order])] = 0
    at = int(np.argmax(right))
    after = expected[order][min(at + 1, len(label) - 1)]
    here = max(float(expected[order][at]), 1e-300)
    model.cut = float(math.sqrt(here * after)) if np.isfinite(after) else here * 2
    return model


def best_choice(sample: DataFrame) -> int:
    """Which of ``ERRORS`` judges texts best (F1) that its model has not seen."""
    hits, called, toxic = np.zeros((3, len(ERRORS)))
    for fold in range(FOLDS):
        models = learn_words(sample.where(F.col("fold") != fold))
        rows = best_totals(models, sample)
        seen, unseen = rows[rows.fold != fold], rows[rows.fold == fold]
        for n, model in enumerate(models):
            calibrate(model, seen.words, seen[str(n)], seen.label)
            found = expected_by_chance(model, unseen.words, unseen[str(n)]) <= model.cut
            hits[n] += (found & (unseen.label == 1)).sum()
            called[n] += found.sum()
            toxic[n] += unseen.label.sum()
    return int(np.argmax(2 * hits / np.maximum(called + toxic, 1)))


def learn(docs: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> ToxicWords:
    """A model from at most ``bound`` documents labelled ``toxic`` 0 or 1, none of them held out."""
    sample = labelled_sample(docs, labels, "toxic", bound)
    fold = F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")
    sample = stored(sample.withColumn("fold", fold), "toxicity-sample")
    model = learn_words(sample)[best_choice(sample)]
    rows = best_totals([model], sample)
    return calibrate(model, rows.words, rows["0"], rows.label)


def score_toxicity(docs: DataFrame, model: ToxicWords, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id_col, ``score`` (0 to 1) and ``passages``.

    Passages are the segments that chance would give a clean text of the same
    length less often than the model's cut: (start, end, total), in words. Null
    and empty texts, and texts without a toxic word, score 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("total", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = [], []
            for text in batch.column(1):
                words = plain_words(text.as_py())
                segments = model.passages(words)
                chances = [model.size * len(words) * math.exp(-model.decay * s[2]) for s in segments]
                scores.append(model.cut / (model.cut + min(chances, default=math.inf)))
                kept = [s for s, c in zip(segments, chances, strict=True) if c <= model.cut]
                found.append([{"start": a, "end": b, "total": t} for a, b, t in kept])
            columns = [batch.column(0), pa.array(scores, pa.float64()), pa.array(found, passage)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "score", "passages"])

    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, score double, passages array<struct<start:long,end:long,total:double>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
