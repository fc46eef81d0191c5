"""Vector codes against plain k-means in whole numbers, on invented vectors."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from gatehouse.llm.queries import coded_vectors
from gatehouse.llm.vector_codes import Codebook, compress

SCHEMA = "vec_id long, embedding array<float>, label int, id long, code string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and None not in v and all(map(math.isfinite, v))]
    kept = sorted(kept, key=lambda r: r[:2])
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for c in cut:
                groups[nearest(c[p], book)[1]].append(c[p])
            books[p] = [tuple(sum(x) // len(groups[n]) for x in zip(*groups[n], strict=True)) if n in groups else e for n, e in enumerate(book)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [[nearest(c[p], books[p]) for p in range(parts)] for c in cut]
    total = defaultdict(int)
    for (_, _, label), f in zip(kept, found, strict=True):
        total[label] += sum(d for d, _ in f)
    return sorted((i, "".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f), total[label], digest)
                  for (i, _, label), f in zip(kept, found, strict=True))


def invented(count, size=64):
    chance = random.Random(8)
    centres = [[float(np.float32(chance.gauss(0, 0.2))) for _ in range(size)] for _ in range(9)]
    rows = []
    for n in range(count):
        near = chance.choice(centres)
        rows.append((1000 - n, [float(np.float32(x + chance.gauss(0, 0.03))) for x in near], n % 4 or None))
    return rows + [(i, v, 7) for i, v, _ in rows[:20]]  # whole vectors again, under the same ids


def table(spark, rows):
    return spark.createDataFrame([(*r, 5, "extra") for r in rows], SCHEMA)


@pytest.mark.parametrize("count", [300, 5])
def test_codes_match_plain_ones(spark, count):
    rows = invented(count)
    bad = [(1, None, 1), (2, [None] * 64, 1), (3, [math.nan] + [0.0] * 63, 1), (4, [0.0] * 63 + [math.inf], 2), (5, [], 1)]
    got = sorted(map(tuple, compress(table(spark, rows + bad)).collect()))
    assert got == plain_codes(rows)


def test_vectors_of_other_lengths_and_extreme_components(spark):
    rows = [(1, [0.5] * 32, 1), (2, [3e38] * 32, 1), (3, [0.5] * 48, 1), (4, [0.5] * 7, 1)]
    assert sorted(r.vec_id for r in compress(table(spark, rows)).collect()) == [1, 2]
    assert compress(table(spark, rows).limit(0)).count() == 0
    with pytest.raises(ValueError, match="64"):
        compress(table(spark, rows), entries=65)


def test_nearest_entries_match_all_distances():
    chance = np.random.default_rng(1)
    for spread, count in ((3, 64), (200, 64), (5000, 10), (1, 1)):
        entries = chance.integers(-spread, spread, (count, 4))
        parts = np.concatenate((chance.integers(-2 * spread, 2 * spread, (500, 4)), entries, entries * 100))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        found, best = Codebook(entries).nearest(parts)
        assert (found == distances.argmin(axis=1)).all()
        assert (best == distances.min(axis=1)).all()


def test_the_query_on_a_folder(spark, tmp_path):
    rows = invented(100)
    table(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = coded_vectors(spark, str(tmp_path))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == plain_codes(rows)
