"""Mixing quotas against seat-by-seat apportionment, on invented sizes."""

from __future__ import annotations

from collections import Counter, defaultdict

from gatehouse.llm.mixing import apportion, mix, mixed_documents

from .samples import odd_texts, table, words


def test_quotas_match_seat_by_seat_allocation(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 1.0, "e": 24.0, "f": 0.0}
    for seats in (0, 1, 4, 7, 50, 333):
        won: Counter = Counter()
        for _ in range(seats):
            won[max(sorted(weights), key=lambda p: weights[p] / (2 * won[p] + 1))] += 1
        parties = spark.createDataFrame([(p, w, seats) for p, w in weights.items()], "party string, weight double, seats long")
        got = {r.party: r.won for r in apportion(parties, [], "party", "weight", "seats").collect()}
        assert got == {p: won[p] for p in weights if weights[p]}


def test_sources_come_near_their_targets(spark):
    sizes = [("a", 9000), ("b", 500), ("c", 4000), (None, 700), ("é", 2500), ("z", 0)]
    texts, sources = [], []
    for source, size in sizes:
        for part in range(10):
            texts.append((len(texts), " ".join(words(size // 10, part))))
            sources.append(source)
    rows = [(i, t, s) for (i, t), s in zip(texts, sources, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    runs = [sorted(map(tuple, mix(docs, shard_words=n).collect())) for n in (1500, 1500)]
    assert runs[0] == runs[1]
    # Code-point order gives a 5, b 2, c 1, z 5, é 2, null 1; the caps are worked out step by step.
    size, weight = dict(sizes), {"a": 5, "b": 2, "c": 1, "z": 5, "é": 2, None: 1}
    target, full = {}, set()
    while True:
        rest = 1.5 * sum(size.values()) - sum(2 * size[s] for s in full)
        share = rest / sum(weight[s] for s in weight if s not in full)
        target = {s: 2 * size[s] if s in full else weight[s] * share for s in weight}
        over = {s for s in weight if target[s] > 2 * size[s]}
        if not over:
            break
        full |= over
    taken = defaultdict(int)
    for doc_id, words_in, of_source, wanted, used, _ in runs[0]:
        source = sources[doc_id]
        taken[source] += used
        assert of_source == size[source] and abs(wanted - target[source]) < 1e-6 and used <= 2 * words_in
    assert all(abs(taken[s] - target[s]) <= 32 for s in size)


def test_odd_rows_and_the_mix_itself(spark):
    docs = table(spark, odd_texts(), sources="ab")
    rows = mix(docs).collect()
    assert len(rows) == len(odd_texts()) and all(r.taken <= 2 * r.size for r in rows)
    mixed = mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "mix_round"]
    used: Counter = Counter()
    for r in mixed.collect():
        used[r.doc_id] += len(r.text.encode().split())
    taken: Counter = Counter()
    for r in rows:
        taken[r.doc_id] += r.taken
    assert used == +taken
    assert mix(docs.limit(0)).count() == mixed_documents(docs.limit(0)).count() == 0
