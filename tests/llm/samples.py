"""Small tables of invented documents for the operator tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, quota double, kept boolean"


def table(spark: SparkSession, texts: list[tuple[int | None, str | None]], sources: str = "abc") -> DataFrame:
    """Documents with three columns more, named like ones that operators work with."""
    rows = [(i, t, "en", sources[n % len(sources)], len(t or ""), -1, 0.5, None) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(count: int, seed: int, size: int = 400) -> list[str]:
    """Made-up words."""
    chance = random.Random(seed)
    return [f"w{chance.randrange(size)}" for _ in range(count)]


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Invented rows of every odd kind: nulls, blanks, repeats, ties, one id twice, a very long text."""
    long = " ".join(words(30_000, 1))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one two"),
        (4, "one two"),
        (4, "another text under the same id"),
        (None, "no id here at all"),
        (None, None),
        (5, long),
        (6, long + " "),
        (7, "é  ñ\x00  \U0001f600 ok"),
        (8, "a" * 50_000),
        (9, "1 " * 20_000),
        (10, "x. " * 60),
    ]
