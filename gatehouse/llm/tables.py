"""Intermediate tables and row helpers shared by the operators."""

from __future__ import annotations

import re
import unicodedata
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.session import new_workspace

#: One word: a run of characters other than the space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]++"
#: The characters that separate words.
SPACES = (" ", "\t", "\n", "\x0b", "\x0c", "\r")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    This computes ``df`` once for several readers and cuts its lineage, so a
    lost executor costs a reread rather than a recomputation.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_values(rows: DataFrame, values: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has one row for each ``by`` and their count in ``rows`` as ``n``.

    Keys that hold more than a thousandth of the rows, of which there are fewer
    than a thousand, are broadcast, so that no task gets all rows of one key.
    """
    limit = (values.agg(F.sum("n")).first()[0] or 0) / 1000
    names = [f"__key_{i}" for i in range(len(by))]
    values = values.select(*[F.col(k).alias(n) for k, n in zip(by, names, strict=True)], *[c for c in values.columns if c not in by])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(by, names, strict=True)])
    frequent = F.broadcast(values.where(F.col("n") > limit))
    common = rows.join(frequent, same)
    others = rows.join(frequent.select(names), same, "left_anti").join(values.where(F.col("n") <= limit), same)
    return common.unionByName(others).drop("n", *names)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


#: ASCII characters other than letters and digits, which don't belong to plain words.
PUNCTUATION = bytes(c for c in range(128) if not chr(c).isalnum())
BLANKS = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def plain_words(text: str | None) -> list[bytes]:
    """The text's words in lower case, split at white space and ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(BLANKS).split()


#: Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, Tai, Chinese and Japanese.
UNSPACED = re.compile(
    "[\u0e01-\u0e4e\u0e81-\u0ece\u1000-\u1049\u1050-\u109d\u1780-\u17d3\u1950-\u19df\u1a20-\u1a99\ua9e0-\ua9fe\uaa60-\uaa7f"
    "\u3005-\u3007\u3021-\u3029\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u312f\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9d\U00020000-\U0003ffff]"
)


@cache
def spaced(char: str) -> str:
    """A space for punctuation, symbols, spaces and control characters; one on each side of a character that is a word."""
    if unicodedata.category(char)[0] in "PSZ" or unicodedata.category(char) == "Cc":
        return " "
    return f" {char} " if UNSPACED.match(char) else char


#: Characters outside ASCII that ``spaced`` may change.
APART = re.compile(f"[{''.join(c for c in map(chr, range(0x80, 0x10000)) if spaced(c) != c)}\U00010000-\U0003ffff]")


def separate_words(text: str | None) -> list[bytes]:
    """Plain words, split at any script's punctuation too; each character of a script without spaces is a word."""
    text = text or ""
    return plain_words(text if text.isascii() else APART.sub(lambda m: spaced(m[0]), text))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """(``text``, ``label``) of at most ``bound`` labelled documents outside the held-out fifth.

    The sample is the same for the same ids: those with the smallest hashes. Its
    ids are few enough to broadcast. Documents labelled twice count once, with
    the smaller label.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").alias("labelled_id")).agg(F.min(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(bound)
    rows = docs.select(F.col("doc_id").alias("id"), whole_text(F.col("text")).alias("text"))
    return rows.join(F.broadcast(known), F.col("id") == F.col("labelled_id")).select("text", "label")
