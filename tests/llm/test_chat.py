"""Reply trees and the reversible chat template, on invented turns."""

from __future__ import annotations

import random

from gatehouse.llm.chat import chosen_paths, format_trees, format_turns, linear_trees, read_turns, unescape


def test_template_is_reversible_whatever_the_texts_hold():
    chance = random.Random(1)
    parts = ["<|end|>\n", "<|", "|>", "\\", "<", "|", ">", "\n", "a", "</s>[INST]", "<|assistant|>\n", "é\U0001f600"]
    for _ in range(3000):
        turns = [("".join(chance.choices([*parts, "user"], k=2)), "".join(chance.choices(parts, k=chance.randrange(7)))) for _ in range(3)]
        turns.append(("assistant", "".join(chance.choices(parts, k=5))))
        text, mask = format_turns(turns)
        assert read_turns(text) == turns
        assert unescape(text[mask[-1]["start"] : mask[-1]["end"]]) == turns[-1][1]


def test_best_branches_match_a_walk_up_from_every_leaf(spark):
    chance, nodes = random.Random(2), []
    for tree in (1, 2, None):
        for node in range(1, 60):
            nodes.append((tree, node, chance.randrange(max(1, node - 9), node) if node > 1 else None, chance.randrange(9) * 1.0))
    nodes += [(3, 1, 2, 1.0), (3, 2, 1, 1.0), (4, 5, 99, None)]  # a circle, and a reply to a missing message
    want = []
    for tree in (1, 2, None, 4):
        up = {n: (p, s or 0) for t, n, p, s in nodes if t == tree}
        paths = []
        for leaf in set(up) - {p for p, _ in up.values()}:
            path, at = [], leaf
            while at in up:
                path, at = [at, *path], up[at][0]
            paths.append((-sum(up[n][1] for n in path), -len(path), leaf, path))
        for rank, (_, _, leaf, path) in enumerate(sorted(paths)[:3], 1):
            want += [str((tree, leaf, rank, depth, n)) for depth, n in enumerate(path, 1)]
    table = spark.createDataFrame(nodes, "tree long, node long, parent long, score double")
    assert sorted(want) == sorted(str(tuple(r)) for r in chosen_paths(table, branches=3).collect())


def test_numbered_turns_with_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (None, None, None, "x"), (2, 5, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.tree: read_turns(r.formatted) for r in format_trees(linear_trees(turns)).collect()}
    assert got == {1: [("user", ""), ("assistant", "b"), ("assistant", "b")], None: [("", "x")], 2: [("user", "")]}
    assert format_trees(linear_trees(turns.limit(0))).count() == 0
