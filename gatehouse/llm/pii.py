"""Personal data found by pattern, checksum and context.

Regular expressions propose spans, checks confirm them (octets of an address
below 256, Luhn for card numbers, ISO 7064 mod 97-10 for bank accounts, digit
counts for phone numbers), and words before the span that name its kind raise
its score. Everything is built-in Spark functions on whole texts; there is no
shuffle.

The patterns find what the plain ones in the comments find, leftmost and not
overlapping, in time linear in the text: a run is tried from its start only and
never given back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import whole_text

#: Characters put around matches while a text is cut; the texts' own are replaced by the third.
OPEN, CLOSE, OTHER = "\ue000", "\ue001", "\ue002"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod97(account: Column) -> Column:
    """Remainder by 97 of an account number with its first four characters moved to the end and A to Z as 10 to 35."""
    compact = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(step(rest, c)))


#: Countries by the length of their account numbers (ISO 13616, and countries that use the form without being listed there).
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def account_shapes() -> str:
    """A pattern for account numbers of every country's length, written whole or in groups of four."""
    shapes = []
    for length, countries in ACCOUNT_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        tail = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
        shapes.append(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{tail}")
    return "|".join(shapes)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes it, what a text must hold to have any, what confirms it."""

    name: str
    pattern: str
    hint: str
    confirm: object
    score: float
    context: str


KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda v: F.lit(True),
        0.9,
        "mail|contact|write|reply",
    ),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ".",
        lambda v: F.rlike(v, F.lit(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")),
        0.6,
        r"\bip\b|address|host|server|login",
    ),
    # [0-9]([\x20-]?[0-9])+
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
        "",
        lambda v: F.call_function("luhn_check", digits(v)),
        0.8,
        "card|visa|master|payment|credit|debit",
    ),
    # \+[0-9][\x20().0-9-]+[0-9]
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda v: F.length(digits(v)).between(8, 15),
        0.7,
        "phone|tel|call|mobile|fax|whatsapp",
    ),
    # The country's letters, two check digits and as many characters as its numbers have, in groups of four
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{account_shapes()})(?![A-Za-z0-9])",
        "",
        lambda v: mod97(v) == 1,
        0.9,
        "iban|account|bank|transfer",
    ),
)
#: How many characters before a span are searched for context words.
NEAR = 40


def proposed(text: Column, kind: Kind) -> Column:
    """The text cut at the kind's matches: pieces between matches and matches by turns."""
    marked = F.regexp_replace(text, F.lit(kind.pattern), F.lit(f"{OPEN}$0{CLOSE}"))
    pieces = F.split(marked, f"[{OPEN}{CLOSE}]", -1)
    return F.when(F.contains(text, F.lit(kind.hint)), pieces) if kind.hint else pieces


def confirmed(pieces: Column, kind: Kind) -> Column:
    """Spans (kind, start, end, score) of the matches that pass; offsets in code points, the end exclusive."""
    none = "array<struct<kind:string,start:long,end:long,score:double>>"

    def step(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.length(piece)
        score = F.lit(kind.score) + F.when(F.rlike(F.lower(F.right(seen["last"], F.lit(NEAR))), F.lit(kind.context)), 0.1).otherwise(0.0)
        span = F.struct(
            F.lit(kind.name).alias("kind"), seen["at"].alias("start"), end.alias("end"), score.alias("score")
        )
        found = F.when(seen["inside"] & kind.confirm(piece), F.concat(seen["found"], F.array(span)))
        return F.struct(
            end.alias("at"),
            (~seen["inside"]).alias("inside"),
            piece.alias("last"),
            found.otherwise(seen["found"]).alias("found"),
        )

    start = F.struct(
        F.lit(0).cast("long").alias("at"),
        F.lit(False).alias("inside"),
        F.lit("").alias("last"),
        F.array().cast(none).alias("found"),
    )
    spans = F.aggregate(pieces, start, step, lambda seen: seen["found"])
    return F.when(F.size(pieces) > 1, spans).otherwise(F.array().cast(none))


def find_pii(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.0) -> DataFrame:
    """One row per row of ``docs``: id_col and ``spans``, an array of (kind, start, end, score).

    Spans come by kind in the order of ``KINDS``, then by start; offsets count
    code points and the end is exclusive. Spans of different kinds may overlap.
    Only spans scored ``least`` or more are returned. A null or empty text has none.
    """
    text = F.translate(whole_text(F.col(text_col)), OPEN + CLOSE, OTHER * 2)
    text = F.when(F.rlike(F.col(text_col), F.lit(f"[{OPEN}{CLOSE}]")), text).otherwise(whole_text(F.col(text_col)))
    cut = docs.select(F.col(id_col), text.alias("body"))
    cut = cut.select(id_col, *[proposed(F.col("body"), k).alias(f"pieces_{k.name}") for k in KINDS])
    spans = F.concat(*[confirmed(F.col(f"pieces_{k.name}"), k) for k in KINDS])
    return cut.select(id_col, F.filter(spans, lambda s: s["score"] >= least).alias("spans"))
