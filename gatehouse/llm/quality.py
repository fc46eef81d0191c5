"""Text quality learned from trusted positives and unlabelled texts.

Good texts are known, bad ones are not: what else a crawl holds is a mixture of
both. The share of good texts (the class prior) is estimated from the two samples
alone: among the texts that look most like the good ones, hardly any is bad, so
there the mixture holds that share of what the positives hold. With it, the risk of a classifier on
bad texts can be had from the mixture less the positives' part. The non-negative
form of this unbiased estimate is minimised: when the difference falls below
zero the model has begun to learn the positives by heart, and the step is turned
round.

The classifier is a small network over the text's form: shares of character
classes and of each punctuation mark, word and line lengths, repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import held_out, labelled_sample, whole_text

#: Labelled and unlabelled documents learned from, at most this many of each.
SAMPLE = 20_000
MARKS = np.frombuffer(bytes(c for c in range(33, 127) if not chr(c).isalnum()), np.uint8)


def features(text: str | None) -> np.ndarray:
    """Numbers that describe the form of a text, whatever its language."""
    body = (text or "").encode("utf-8", "surrogatepass")
    bytes_of = np.bincount(np.frombuffer(body, np.uint8), minlength=256)
    words, lines = body.split(), [x for x in body.split(b"\n") if x]
    n, w, k = max(len(body), 1), max(len(words), 1), max(len(lines), 1)
    upper, lower = bytes_of[65:91].sum(), bytes_of[97:123].sum()
    shape = [
        np.log1p(len(words)) / 5,
        np.log1p(len(body) / w),
        np.log1p(len(body) / k) / 5,
        upper / max(upper + lower, 1),
        bytes_of[48:58].sum() / n * 5,
        bytes_of[128:].sum() / n,
        bytes_of[MARKS].sum() / w,
        len(set(words)) / w,
        len(set(lines)) / k,
        sum(map(eq, words, words[1:])) / w,
    ]
    return np.concatenate((shape, np.sqrt(bytes_of[MARKS] / w)))


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights[0] + self.weights[1])

    def scores(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        return 1 / (1 + np.exp(-(self.hidden(x) @ self.weights[2] + self.weights[3])))


def fit(good: np.ndarray, mixture: np.ndarray, prior: float, steps: int = 3000, units: int = 16, seed: int = 3) -> QualityModel:
    """Minimises the non-negative unbiased risk, with logistic loss, by Adam steps on random batches."""
    random = np.random.default_rng(seed)
    mean, scale = mixture.mean(axis=0), mixture.std(axis=0) + 1e-3
    width = mixture.shape[1]
    weights = [random.normal(0, width**-0.5, (width, units)), np.zeros(units), np.zeros(units), np.zeros(1)]
    model = QualityModel(mean, scale, weights)
    good, mixture = (np.clip((x - mean) / scale, -6, 6) for x in (good, mixture))
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        p, u = (x[random.integers(0, len(x), 512)] for x in (good, mixture))
        x = np.concatenate((p, u))
        h = model.hidden(x)
        z = h @ weights[2] + weights[3]
        chance = 1 / (1 + np.exp(-z))
        # Loss of calling a text bad is log(1 + exp(z)), with slope ``chance``.
        as_bad = np.logaddexp(0, z)
        bad_risk = as_bad[512:].mean() - prior * as_bad[:512].mean()
        slope = np.concatenate((-prior * chance[:512], chance[512:])) / 512
        if bad_risk < 0:
            slope = -slope
        else:
            slope[:512] -= prior * (1 - chance[:512]) / 512
        back = np.outer(slope, weights[2]) * (1 - h**2)
        slopes = [x.T @ back, back.sum(axis=0), h.T @ slope, slope.sum(keepdims=True)]
        for w, g, a, b in zip(weights, slopes, first, second, strict=True):
            g = g + 1e-4 * w
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= 0.01 * (1 - step / steps) * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
    return model


def apart(good: np.ndarray, mixture: np.ndarray, prior: float, random: np.random.Generator, folds: int = 4) -> list[np.ndarray]:
    """Sorted scores of both samples, each text scored by a model that hasn't seen it."""
    parts = [random.permutation(len(x)) % folds for x in (good, mixture)]
    scores = [np.empty(len(good)), np.empty(len(mixture))]
    for fold in range(folds):
        model = fit(good[parts[0] != fold], mixture[parts[1] != fold], prior, steps=1500)
        for x, part, of in zip((good, mixture), parts, scores, strict=True):
            of[part == fold] = model.scores(x[part == fold])
    return [np.sort(of) for of in scores]


def good_share(good: np.ndarray, mixture: np.ndarray, seed: int = 5) -> float:
    """The share of good texts in ``mixture``, from texts known to be good and no bad ones.

    Texts that score over a cut are counted. The mixture's share of them over the
    positives' share is at least the share of good texts, and comes near it where
    few bad texts are left, so the cut with the least ratio counts, small numbers
    held against it. The scores come from a model that needs a share itself, so
    this is done twice. Too high a share would let bad texts pass and a slightly
    low one does no harm: two standard errors are taken off.
    """
    if min(len(good), len(mixture)) < 8:
        return 0.5
    random, share = np.random.default_rng(seed), 0.5
    for _ in range(2):
        known, mixed = apart(good, mixture, share, random)
        cuts = np.unique(known)
        above_known, above_mixed = (1 - np.searchsorted(x, cuts) / len(x) for x in (known, mixed))
        unsure = sum(1 / np.sqrt(len(x)) for x in (known, mixed))
        best = np.argmin((above_mixed + unsure) / above_known)
        ratio = min(above_mixed[best] / above_known[best], 1)
        share = float(np.clip(ratio - 2 * np.sqrt(ratio * (1 - ratio) / len(mixed)), 0.01, 0.99))
    return share


def feature_rows(texts: DataFrame) -> np.ndarray:
    """Features of a bounded table of texts (column ``text``), one row each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64()))], ["values"])

    rows = texts.select("text").mapInArrow(run, "values array<double>").toPandas()["values"]
    return np.stack(rows) if len(rows) else np.empty((0, len(features(""))))


def learn(docs: DataFrame, labels: DataFrame, bound: int = SAMPLE) -> QualityModel | None:
    """A model from documents with ``quality`` 1 and unlabelled ones, none of them held out.

    At most ``bound`` labelled and ``bound`` other documents are used, those with
    the smallest hashes of their ids. Labels of bad documents are not used. None
    if there are no good documents.
    """
    known = labelled_sample(docs, labels.where("quality = 1"), "quality", bound)
    others = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("k"))
    others = others.orderBy(F.xxhash64(F.lit(1), "k"), "k").limit(bound).distinct()
    mixture = docs.join(F.broadcast(others), F.col("doc_id") == F.col("k"), "left_semi")
    good, mixture = feature_rows(known), feature_rows(mixture.select(whole_text(F.col("text")).alias("text")))
    return fit(good, mixture, good_share(good, mixture)) if len(good) and len(mixture) else None


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id_col and ``score``, the chance that its text is good.

    Null texts score as empty ones. Without a model every text scores 0.5.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([features(t.as_py()) for t in batch.column(1)])
            scores = model.scores(values) if model and len(values) else np.full(len(values), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def good_documents(docs: DataFrame, model: QualityModel | None, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score under ``least``, all columns unchanged."""
    if model is None:
        return docs
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = model.scores(np.array([features(t.as_py()) for t in batch.column(at)]))
                yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(run, docs.schema)
