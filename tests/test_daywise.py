"""Each-day-alone analyses against the row model, with a hot group of identical
rows in the target (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

from gatehouse.operators.daywise import DayWise
from tests import model

S = "id bigint, name string, surname string, tax_id string"
C = "batch_date date, id bigint, name string, surname string, tax_id string"


def test_daywise_matches_row_model(spark):
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    target = [(7, "hot", "x", "H")] * 40 + [(1, "a", "b", "T1"), (2, "a", "b", "T2"), (3, "a", None, None)]
    changes = [
        (d1, 7, "hot", "y", "H"), (d1, 9, "n", "s", "T1"), (d1, None, "n", "s", "T5"),
        (d2, 1, "a", "b", "T1"), (d2, 2, "a", "b", "T2"),
        (d3, 7, "hot", "x", "Z"), (d3, 7, "hot", "x", "Z"),
    ]
    dw = DayWise(spark.createDataFrame(target, S), spark.createDataFrame(changes, C))
    counts = {r["batch_date"]: r for r in dw.outcome_counts().collect()}
    reports = {}
    for r in dw.audit_reports().collect():
        reports.setdefault(r["batch_date"], {})[r["check_index"]] = r["unexpected_count"]
    for day in (d1, d2, d3):
        batch = [c[1:] for c in changes if c[0] == day]
        staged, ambiguous, inserted, updated, changed = model.upsert(target, batch)
        row = counts[day]
        assert row["ambiguous"] == bool(ambiguous)
        if ambiguous:
            assert day not in reports
            continue
        assert (row["matched_rows"], row["changed_rows"], row["inserted_rows"], row["result_rows"]) == (
            updated, changed, inserted, len(staged))
        nulls, dups = [n for _, n in model.audit(staged)]
        assert reports[day] == {0: 0, 1: nulls, 2: dups}
