"""Groups by shingle overlap against brute force, on invented texts."""

from __future__ import annotations

import re

import pytest

from gatehouse.llm import minhash
from gatehouse.llm.queries import overlapping_documents

from .samples import odd_texts, table, words


def plain_set(text: str | None, size: int) -> set[tuple[str, ...]]:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def plain_groups(texts, size):
    sets = [plain_set(t, size) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((texts[n][0] for n, h in enumerate(group) if h == g and texts[n][0] is not None), default=None) for g in group}
    return sorted(str((i, len(s), least[g])) for (i, _), s, g in zip(texts, sets, group, strict=True))


def edited(base: list[str], places: range) -> str:
    return " ".join(f"edit{n}" if n in places else w for n, w in enumerate(base))


def samples():
    base = words(300, 5)
    chain = [(100 + n, edited(base, range(0, 5 * n))) for n in range(30)]  # each near the next, the ends far apart
    passage = words(200, 6)  # in many otherwise different texts
    around = [(200 + n, " ".join(passage + words(90 + n, 50 + n, 9999))) for n in range(60)]
    edge = [(400 + n, edited(base[:100], range(40, 40 + n))) for n in range(12)]  # around the threshold
    return odd_texts() + chain + around + edge + [(300 + i, f"Short {i % 4}") for i in range(9)]


def test_groups_match_brute_force(spark):
    texts = samples()
    rows = minhash.shingle_groups(table(spark, texts), shingle=4).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in rows) == plain_groups(texts, 4)


def test_splitting_large_groups_loses_no_link(spark, monkeypatch):
    texts = samples()
    want = plain_groups(texts, 4)
    monkeypatch.setattr(minhash, "OPEN_PAIRS", 0)
    rows = minhash.shingle_groups(table(spark, texts), shingle=4).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in rows) == want


def test_the_query_on_a_folder(spark, tmp_path):
    texts = odd_texts()
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = overlapping_documents(spark, str(tmp_path))
    assert rows.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    rows = rows.collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in rows) == plain_groups(texts, 4)
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in rows)


def test_an_empty_table_and_an_unsupported_threshold(spark):
    docs = table(spark, odd_texts())
    assert minhash.shingle_groups(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="80%"):
        minhash.shingle_groups(docs, percent=50)
