"""Exact token counts at every prefix of a text.

For tokenizers that never join text across a space or line break (word-level
BPE), the count of a prefix follows from a shorter one: the count up to the last
break, plus the tokens of the piece begun after it. A text's table holds the
running count at the end of each piece; with the counts of pieces, which are
remembered, it answers how many tokens any prefix has and which prefix still
fits a budget, without encoding the text again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import whole_text

#: Where texts are cut. Both become a space before the tokenizer looks for words.
BREAK = re.compile("[ \n]")
#: Pieces that a Python worker remembers at a time, in about 150 MB.
REMEMBERED = 1_000_000
#: Characters over which a longer prefix can have fewer tokens.
REACH = 32


class PieceCounts(dict):
    """Token counts of pieces of text without breaks, as the tokenizer gives them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, pieces: set[str]) -> None:
        """Count the pieces not yet known."""
        if len(self) > REMEMBERED:
            self.clear()
        new = [p for p in pieces if p not in self]
        for i in range(0, len(new), 10_000):
            part = new[i : i + 10_000]
            self.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)), strict=True))


@cache
def shared_counts(path: str) -> PieceCounts:
    """The counts that all tasks of one Python worker add to."""
    return PieceCounts(path)


class PrefixTable:
    """Running token counts of one text."""

    def __init__(self, text: str, counts: PieceCounts, pieces: list[str] | None = None):
        self.pieces = BREAK.split(text) if pieces is None else pieces
        self.known = counts
        if pieces is None:
            counts.learn(set(self.pieces))
        self.totals = list(accumulate(map(counts.__getitem__, self.pieces)))

    @property
    def total(self) -> int:
        return self.totals[-1]

    def ends(self) -> np.ndarray:
        """Where each piece ends, in code points."""
        return np.cumsum(np.fromiter(map(len, self.pieces), np.int64, len(self.pieces)) + 1) - 1

    def within(self, piece: int, chars: int) -> int:
        begun = self.pieces[piece][:chars]
        self.known.learn({begun})
        return (self.totals[piece - 1] if piece else 0) + self.known[begun]

    def count(self, chars: int) -> int:
        """Tokens of the text's first ``chars`` code points."""
        ends = self.ends()
        piece = min(int(np.searchsorted(ends, chars)), len(ends) - 1)
        return self.within(piece, chars - (int(ends[piece - 1]) + 1 if piece else 0)) if chars > 0 else 0

    def longest(self, budget: int) -> int:
        """Code points of the longest prefix of at most ``budget`` tokens."""
        piece = int(np.searchsorted(self.totals, budget, side="right"))
        ends = self.ends()
        if piece == len(ends):
            return int(ends[-1])
        start = int(ends[piece - 1]) + 1 if piece else 0
        fits, over = 0, len(self.pieces[piece])
        while over - fits > 1:
            middle = (fits + over) // 2
            fits, over = (middle, over) if self.within(piece, middle) <= budget else (fits, middle)
        # A few characters more can merge into fewer tokens again.
        further = range(min(fits + REACH, len(self.pieces[piece])), fits, -1)
        return start + next((n for n in further if self.within(piece, n) <= budget), fits)


def count_tokens(
    docs: DataFrame, tokenizer: str, budget: int, id_col: str = "doc_id", text_col: str = "text", table: bool = False
) -> DataFrame:
    """Token counts of whole texts and what fits a budget.

    ``tokenizer`` is the path of a ``tokenizers`` file that each executor can
    read. Counts are the library's own, without added special tokens; their
    strings inside a text count as the library takes them. Returns id_col,
    ``n_bytes`` (UTF-8), ``n_tokens``, ``fitting_chars`` (code points of the
    longest prefix of at most ``budget`` tokens) and, with ``table``, arrays
    ``piece_ends`` and ``piece_totals``: the exact count at each break. A null
    text is empty and has no tokens.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared_counts(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = part.column(1).to_pylist()
                pieces = [BREAK.split(t) for t in texts]
                known.learn(set().union(*pieces))
                tables = [PrefixTable(t, known, p) for t, p in zip(texts, pieces, strict=True)]
                columns = {
                    "id": part.column(0),
                    "n_bytes": [len(t.encode()) for t in texts],
                    "n_tokens": [t.total for t in tables],
                }
                if table:
                    columns |= {"piece_ends": [t.ends() for t in tables], "piece_totals": [t.totals for t in tables]}
                longest = [len(text) if t.total <= budget else t.longest(budget) for text, t in zip(texts, tables, strict=True)]
                yield pa.RecordBatch.from_pydict(columns | {"fitting_chars": longest})

    arrays = ", piece_ends array<long>, piece_totals array<long>" * table
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long{arrays}, fitting_chars long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
