"""Jobs whose result no plain SQL states, checked against brute-force Python versions
or against the properties they promise."""

from __future__ import annotations

import json
import math
from collections import Counter

from gatehouse.operators.audit import ColumnsMatch, NotNull, Suite, Unique
from gatehouse.plans import branch_jobs, profile_jobs
from tests import model


def test_sample_is_a_bounded_sub_multiset(spark, medium):
    table = Counter(tuple(r.values()) for r in model.load(medium, "customer_snapshot"))
    sample = Counter(tuple(r) for r in profile_jobs.sampled(spark, medium).collect())
    assert not sample - table
    n = sum(table.values())
    expected, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
    assert abs(sum(sample.values()) - expected) <= 4 * sd


def test_sketched_distinct_counts_within_bounds(spark, medium):
    exact = {(r[0], r[1]): r["distinct_count"] for r in profile_jobs.exact_profile(spark, medium).collect()}
    approx = {(r[0], r[1]): r["approx_distinct"] for r in profile_jobs.approx_profile(spark, medium).collect()}
    errors = [abs(approx[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15
    per_day = profile_jobs.approx_ids_per_day(spark, medium).collect()
    truth = {}
    for r in model.load(medium, "customer_changes"):
        truth.setdefault(r["batch_date"], set()).add(r["id"])
    day_errors = [abs(r["approx_ids"] - len(truth[r["batch_date"]] - {None})) / max(len(truth[r["batch_date"]] - {None}), 1)
                  for r in per_day]
    assert sum(e <= 0.05 for e in day_errors) >= 0.95 * len(day_errors) and max(day_errors) <= 0.15


def _python_report(rows: list[dict], columns: list[str], suite: Suite) -> list[tuple]:
    out = []
    for i, check in enumerate(suite.checks):
        if isinstance(check, ColumnsMatch):
            bad = len(check.position_mismatches(columns))
        elif check.column not in columns:
            bad = None
        elif isinstance(check, NotNull):
            bad = sum(r[check.column] is None for r in rows)
        else:
            counts = Counter(r[check.column] for r in rows if r[check.column] is not None)
            bad = sum(c for c in counts.values() if c > 1)
        out.append((i, check.check_type, bad == 0 if bad is not None else False, len(rows), bad))
    return out


def test_multi_table_publish_moves_only_changed_tables(spark, small):
    rows = {r["table_name"]: r for r in branch_jobs.multi_table_publish(spark, small).collect()}
    assert rows["customer"]["moved"] and rows["customer_changes"]["moved"]
    assert not rows["customer_legacy"]["moved"]
    assert rows["customer_legacy"]["main_rows"] == len(model.load(small, "legacy_customer_feed"))
