"""Repeated passages, benchmark leaks and token counts against brute force, on invented texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from gatehouse.llm.decontaminate import best_distance, find_leaks, without_leaks
from gatehouse.llm.substring_dedup import remove_repeats
from gatehouse.llm.token_counts import PieceCounts, PrefixTable, count_tokens

from .samples import odd_texts, table, words


def plain_repeats(texts: list[tuple[int | None, str | None]], length: int) -> list[str]:
    split = [(i, (t or "").encode().split()) for i, t in texts]
    first: dict[tuple, int] = {}
    for i, found in split:
        for at in range(len(found) - length + 1) if i is not None else ():
            window = tuple(found[at : at + length])
            first[window] = min(i, first.get(window, i))
    out = []
    for i, found in split:
        gone = set()
        for at in range(len(found) - length + 1) if i is not None else ():
            if first[tuple(found[at : at + length])] < i:
                gone |= set(range(at, at + length))
        kept = b" ".join(w for n, w in enumerate(found) if n not in gone)
        out.append(str((i, len(found), len(gone), hashlib.sha256(kept).hexdigest())))
    return sorted(out)


def test_passages_match_brute_force(spark):
    chance = random.Random(8)
    passages = [words(n, 20 + n) for n in (49, 50, 51, 60, 120, 300)] + [["same"] * 130, ["a", "b"] * 60]
    texts = [t for t in odd_texts() if len(t[1] or "") < 45_000]
    for i in range(60):
        parts = []
        for _ in range(3):
            part = list(chance.choice(passages))
            if chance.random() < 0.3:
                part[chance.randrange(len(part))] = "edit"
            parts += words(chance.randrange(40), 1000 + i) + part[chance.randrange(12) :]
        texts.append((20 + i // 2 * 2, " ".join(parts)))
    rows = remove_repeats(table(spark, texts)).collect()
    assert plain_repeats(texts, 50) == sorted(str((r.doc_id, r.n_words, r.n_removed, r.kept_sha256)) for r in rows)
    assert all(hashlib.sha256(r.kept_text.encode()).hexdigest() == r.kept_sha256 for r in rows)


def test_no_repeats_in_an_empty_table(spark):
    assert remove_repeats(table(spark, [])).count() == 0


def plain_distance(item: list, part: list) -> int:
    row = [0] * (len(part) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(part, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_edit_distance_matches_the_table_method():
    np = pytest.importorskip("numpy")
    chance = np.random.default_rng(3)
    for _ in range(400):
        item, part = (chance.integers(0, 4, chance.integers(1, 90)) for _ in range(2))
        assert best_distance(item, part) == plain_distance(item.tolist(), part.tolist())


def test_edited_benchmark_passages_are_found_and_clean_texts_are_not(spark):
    chance, items, texts, want = random.Random(9), [], [], set()
    for item in range(40):
        body = words(chance.randrange(12, 80), 500 + item)
        items.append((item, " ".join(body)))
        for edits in (0, 0.1, 0.2):
            told = list(body)
            for at in chance.sample(range(len(told)), int(edits * len(told))):
                told[at] = "changed"
            want.add((len(texts), item))
            around = [words(chance.randrange(60), 9000 + len(texts) + k) for k in (0, 400)]
            texts.append((len(texts), " ".join([*around[0], *told, *around[1]]).title()))
    texts += [(1000 + i, " ".join(words(300, 7000 + i))) for i in range(100)] + odd_texts()
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "one two"), (None, "no id")], "item_id long, text string")
    want.add((4, 92))  # two of the odd texts say "one two"
    docs = table(spark, texts)
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert (4, 92) in got
    assert not got - want
    assert len(got) >= 0.97 * len(want)
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == len(texts) - len({d for d, item in got if item != 92}) - 2
    assert without_leaks(docs, benchmark.limit(0)).count() == len(texts)
    assert find_leaks(docs.limit(0), benchmark).count() == 0


def test_long_passages_are_found_after_insertions_and_deletions(spark):
    chance, items, texts = random.Random(10), [], []
    for item in range(40):
        told = words((200, 400, 700, 1000)[item % 4], 300 + item, 3000)
        items.append((item, " ".join(told)))
        for _ in range(len(told) // 5):
            at, kind = chance.randrange(len(told)), chance.randrange(3)
            told[at : at + (kind != 1)] = ["changed"] * (kind != 2)
        texts.append((item, " ".join([*words(50, 800 + item, 3000), *told, *words(400, 900 + item, 3000)])))
    texts += [(1000 + i, " ".join(words(1500, 2000 + i, 3000))) for i in range(20)]
    found = find_leaks(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert not got - {(i, i) for i in range(40)}
    assert len(got) >= 39


def test_short_items_and_scripts_without_spaces(spark):
    # Made-up questions: Chinese, Japanese, Thai, and items too short for edits.
    items = ["水在标准大气压下的沸点是多少摄氏度？", "日本で一番高い山は何ですか。", "เมืองหลวงของประเทศไทยคือเมืองอะไร", "To be, or", "北京", "—"]
    texts = ["问：水在标准大气压下的沸点是几多摄氏度？答：一百。", "「日本で一番高い山は何ですか」と聞いた。", "ถาม เมืองหลวงของประเทศไทยคือเมืองอะไร",
             "“to be—or not”", "to be and or", "我住在北京。", "京北", "北", "—", None]
    found = find_leaks(table(spark, list(enumerate(texts))), spark.createDataFrame(enumerate(items), "item_id long, text string"))
    got = {(r.doc_id, r.item_id, r.edits) for r in found.collect()}
    assert got == {(0, 0, 2), (1, 1, 0), (2, 2, 0), (3, 3, 0), (5, 4, 0)}


@pytest.fixture(scope="module")
def tokenizer() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_token_counts_are_the_tokenizers(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    # Invented texts with control strings, combining marks, odd spaces and contractions.
    texts = odd_texts() + [(50, "<|endoftext|>a<|startoftext|> b"), (51, "e ́ é I'll  don't x\x85y"), (52, "ΟΔΟΣ İ ﬁ 12a")]
    rows = count_tokens(table(spark, texts), tokenizer, budget=100, table=True).collect()
    want = sorted(str((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False)))) for i, t in texts)
    assert want == sorted(str((r.doc_id, r.n_bytes, r.n_tokens)) for r in rows)
    assert all(r.piece_totals[-1] == r.n_tokens for r in rows)


def test_every_prefix_is_exact(tokenizer):
    from tokenizers import Tokenizer

    library, counts = Tokenizer.from_file(tokenizer), PieceCounts(tokenizer)
    text = "It'll  count every\nprefix, 2048 of them!! <|endoftext|> naïve"
    exact = [len(library.encode(text[:n], add_special_tokens=False)) for n in range(len(text) + 1)]
    table = PrefixTable(text, counts)
    assert [table.count(n) for n in range(len(text) + 1)] == exact
    for budget in range(exact[-1] + 2):
        assert table.longest(budget) == max(n for n, c in enumerate(exact) if c <= budget)
