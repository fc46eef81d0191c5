"""The tree of shared beginnings against a plain recursive one, on invented conversations."""

from __future__ import annotations

import hashlib
import random

from gatehouse.llm.prefix_trie import contract, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, kids string, id long"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node's row, from whole sequences of (role, text)."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    saved, leaves, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                     leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def rows_of(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def table(spark, rows):
    return spark.createDataFrame([(*r, 7, "extra", 0) for r in rows], SCHEMA)


def test_tree_matches_plain_one(spark):
    chance = random.Random(3)
    conversations = {}
    for conv in range(1, 150):
        length = chance.choice([0, 1, 2, 5, 8])
        conversations[conv] = [("user" if n % 2 else "system", f"é{chance.randrange(3 if n < 3 else 2)}") for n in range(length)]
    conversations[500] = [("user", f"turn {n % 5}") for n in range(300)]  # a long one, and one that leaves it late
    conversations[501] = conversations[500][:250] + [("user", "other")]
    conversations |= {n: [("user", "the same"), ("assistant", "words")] for n in range(600, 700)}
    rows = [(c, n, role, text) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 500]], "conv_id long")
    assert rows_of(prefix_trie(table(spark, rows), ids)) == plain_trie(conversations)


def test_odd_rows(spark):
    # Invented: null turns come first, null roles and texts are empty, equal rows count twice, rows without an id are left out.
    rows = [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 5, "", ""), (2, 6, "user", "x" * 50_000), (None, 0, "user", "a")]
    want = plain_trie({1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "x" * 50_000)]})
    assert rows_of(prefix_trie(table(spark, rows))) == want
    assert prefix_trie(table(spark, rows).limit(0)).count() == 0


def test_contraction_of_any_tree(spark):
    chance = random.Random(4)
    parents = {0: None} | {n: chance.choice([n - 1, n - 1, n - 1, chance.randrange(n)]) for n in range(1, 400)}
    depth, kids, saved, leaves = {}, dict.fromkeys(parents, 0), {n: n % 7 for n in parents}, {}
    for n, p in parents.items():
        depth[n] = 0 if p is None else depth[p] + 1
        if p is not None:
            kids[p] += 1
    own = dict(saved)
    for n in sorted(parents, reverse=True):
        leaves[n] = leaves.get(n, 0) or 1
        if parents[n] is not None:
            saved[parents[n]] += saved[n]
            leaves[parents[n]] = leaves.get(parents[n], 0) + leaves[n]
    rows = [(n, p, depth[n], kids[n], own[n], int(not kids[n])) for n, p in parents.items()]
    got = contract(spark.createDataFrame(rows, "id long, parent long, depth long, kids long, saved long, leaves long"))
    assert sorted((r.id, r.saved, r.leaves) for r in got.collect()) == [(n, saved[n], leaves[n]) for n in sorted(parents)]
