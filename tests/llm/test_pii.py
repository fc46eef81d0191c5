"""Personal data against the plain patterns, on invented texts."""

from __future__ import annotations

import random
import re

from gatehouse.llm.pii import find_pii

from .samples import odd_texts, table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def expected(text: str | None) -> list[tuple[str, int, int]]:
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m.group())]


def test_spans_match_the_plain_patterns(spark):
    chance = random.Random(4)
    # Invented fragments that meet, overlap and break off in every way.
    parts = ["a@b.c", "_d@e.f", "@", ".", " ", "-", "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", "256.1.1.1",
             "0255.1.1.1", "10.0.0.1", "0.0.0.0", "1.2.3.00",
             "+1 (555) 010-9999", "+", "(", "7", "12", "é", "\U0001f600", "", "", "x", "\n", "a@b"]
    texts = [(n, "".join(chance.choices(parts, k=chance.randrange(1, 14)))) for n in range(1500)] + odd_texts()
    found = find_pii(table(spark, texts)).collect()
    got = sorted(str([tuple(s)[:3] for s in r.spans if s.kind in PLAIN]) for r in found)
    assert got == sorted(str(expected(t)) for _, t in texts)


def test_accounts_need_a_right_remainder_and_context_raises_scores(spark):
    # The usual example account number, right and with a digit changed.
    texts = [(1, "transfer to GB82 WEST 1234 5698 7654 32 now"), (2, "GB83 WEST 1234 5698 7654 32"), (3, "GB82WEST12345698765432")]
    rows = {r.doc_id: r.spans for r in find_pii(table(spark, texts)).collect()}
    assert [s.kind for s in rows[1]] == ["iban"] and not rows[2] and len(rows[3]) == 1
    assert rows[1][0].score > rows[3][0].score


def test_accounts_end_where_their_countrys_numbers_do(spark):
    # The usual example account numbers of several countries, before made-up words.
    accounts = ["BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332", "NO93 8601 1117 947",
                "SE45 5000 0000 0583 9825 7466", "PL61 1090 1014 0000 0712 1981 2874", "GB82 WEST 1234 5698 7654 32",
                "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "BE68539007547034", "DE89370400440532013000"]
    after = ["", " Thanks", " EUR", " EUR 100", " BANK OF X", " 2024", ".", " DE89 3704 0044 0532 0130 00"]
    texts = [a + b for a in accounts for b in after]
    rows = {r.doc_id: r.spans for r in find_pii(table(spark, list(enumerate(texts)))).collect()}
    found = [[texts[n][s.start : s.end] for s in rows[n] if s.kind == "iban"] for n in range(len(texts))]
    assert found == [[a, b.strip()] if " DE" in b else [a] for a in accounts for b in after]


def test_empty_table(spark):
    assert find_pii(table(spark, [])).count() == 0
