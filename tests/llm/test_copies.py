"""Exact and near copies against brute force, on invented texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash

from gatehouse.llm.components import components
from gatehouse.llm.exact_dedup import label_copies, without_copies
from gatehouse.llm.simhash import fingerprint, index_entries, near_groups, near_links, one_per_group

from .samples import odd_texts, table, words


def test_copies_match_brute_force(spark):
    texts = odd_texts() + [(100 + i, "common  text" if i % 2 else "common text") for i in range(200)]
    groups = defaultdict(list)
    for i, t in texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i is None, i))
    want = []
    for i, t in texts:
        key = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        want.append((i, min(groups[key])[2], len(groups[key]), hashlib.sha256(key.encode()).hexdigest()))
    rows = label_copies(table(spark, texts)).collect()
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in rows)
    assert sum(r.kept for r in rows) == len(groups)
    assert all(r.keep_id == r.doc_id for r in rows if r.kept)


def test_rest_without_frequent_texts_is_the_same(spark):
    docs = table(spark, [(i, f"text {i % 7}") for i in range(80)])
    few, many = (sorted(map(tuple, label_copies(docs, heavy=h, sketch_items=s).collect())) for h, s in ((1, 8), (50, 64)))
    assert few == many


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = table(spark, odd_texts())
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    left = [re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in kept.collect()]
    assert len(left) == len(set(left)) == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t in odd_texts()})
    assert without_copies(docs.limit(0)).count() == 0


def plain_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    base = words(300, 5)
    near = [(200 + i, " ".join([*base[:i], "edited", *base[i:]])) for i in range(40)]
    texts = odd_texts() + near + [(300 + i, f"short {i}") for i in range(20)]
    rows = near_groups(table(spark, texts)).collect()
    prints = [plain_fingerprint(t) for _, t in texts]
    assert prints == [fingerprint(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((texts[n][0] for n, h in enumerate(group) if h == g and texts[n][0] is not None), default=None) for g in group}
    want = sorted(str((texts[n][0], f"{prints[n]:016x}", least[group[n]])) for n in range(len(texts)))
    assert want == sorted(str((r.doc_id, r.fingerprint, r.component_id)) for r in rows)


def test_dense_groups_stay_connected_with_few_links(spark):
    """Fingerprints all within a few bits of one: linked into one group by fewer links than they have pairs."""
    chance = np.random.default_rng(2)
    flips = [sum(1 << int(b) for b in chance.choice(62, k, replace=False)) for k in (1, 2, 3) for _ in range(300)]
    values = sorted({0x123456789ABCDEF ^ f for f in flips} | {0x123456789ABCDEF})
    links = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert links.distinct().count() < len(values) ** 2 / 8
    assert components(links).select("component").distinct().count() == 1


def sharing_a_half(count: int, seed: int) -> list[int]:
    """Unlike fingerprints with the same lower or upper half, some halves a bit off, a third of them with a near one."""
    chance = np.random.default_rng(seed)
    other = chance.integers(0, 2**31, count).tolist()
    values = [o << 32 | 0x1234567 ^ (i % 5 == 0) << i % 31 if i % 2 else 0x765432 << 32 | o for i, o in enumerate(other)]
    near = [v ^ sum(1 << int(b) for b in chance.choice(62, i % 4 + 1, replace=False)) for i, v in enumerate(values[::3])]
    return sorted({*values, *near})


def test_halves_shared_by_many_match_brute_force(spark):
    values = sharing_a_half(1500, 3)
    prints = np.array(values)
    group = np.arange(len(values))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= 3):
            group[group == group[i]] = group[j]
    want = sorted(sorted(prints[group == g].tolist()) for g in np.unique(group) if (group == g).sum() > 1)
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for crowd in (5, 300):
        found = defaultdict(list)
        for r in components(near_links(table, crowd=crowd)).collect():
            found[r.component].append(r.node)
        assert sorted(map(sorted, found.values())) == want


def test_no_task_gets_all_fingerprints_that_share_a_half(spark):
    table = spark.createDataFrame([(v,) for v in sharing_a_half(20_000, 4)], "fingerprint long")
    largest = index_entries(table, 3, 1000).groupBy("key", "cell").count().agg({"count": "max"}).first()[0]
    assert largest < 1000


def test_near_copies_go_and_others_stay(spark):
    base = words(400, 6)
    docs = table(spark, [(1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(words(400, 7))), (None, "no id")])
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]
    assert one_per_group(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(i, i + 1) for i in range(100, 130)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 if i < 100 else 100 for i in [*range(61), *range(100, 131)]}
