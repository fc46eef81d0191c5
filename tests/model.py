"""A row-by-row Python model of the dated write-audit-publish run, for tests.

It follows the rules directly: upsert on id with '=' (a null id never
matches), an ambiguous match fails the day, the standard suite (columns, id
not null, tax_id unique) gates the publish, and days run in date order.
"""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

COLS = ("id", "name", "surname", "tax_id")


def load(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def upsert(main: list[tuple], batch: list[tuple]):
    """(staged rows, ambiguous ids, inserted, updated, changed) of one upsert."""
    ids = {r[0] for r in main if r[0] is not None}
    counts = Counter(r[0] for r in batch if r[0] is not None)
    ambiguous = sorted(k for k, c in counts.items() if c > 1 and k in ids)
    if ambiguous:
        return None, ambiguous, None, None, None
    new = {r[0]: r for r in batch if r[0] is not None and r[0] in ids}
    staged, updated, changed = [], 0, 0
    for r in main:
        if r[0] is not None and r[0] in new:
            updated += 1
            changed += new[r[0]] != r
            staged.append(new[r[0]])
        else:
            staged.append(r)
    inserted = [r for r in batch if r[0] is None or r[0] not in ids]
    return staged + inserted, [], len(inserted), updated, changed


def audit(rows: list[tuple]) -> list[tuple[str, int]]:
    nulls = sum(1 for r in rows if r[0] is None)
    tax = Counter(r[3] for r in rows if r[3] is not None)
    dups = sum(c for c in tax.values() if c > 1)
    return [("expect_column_values_to_not_be_null", nulls), ("expect_column_values_to_be_unique", dups)]


def run(snapshot: list[dict], changes: list[dict], days=None):
    """Day results and main's versions of the dated run."""
    main = [tuple(r[c] for c in COLS) for r in snapshot]
    by_day: dict = {}
    for r in changes:
        by_day.setdefault(r["batch_date"], []).append(tuple(r[c] for c in COLS))
    results, versions = [], {}
    for day in sorted(days if days is not None else by_day):
        batch = by_day.get(day, [])
        staged, ambiguous, inserted, updated, changed = upsert(main, batch)
        row = {"batch_date": day, "batch_rows": len(batch)}
        if ambiguous:
            ids = {r[0] for r in main}
            row.update(outcome="merge_failed", failed_checks=None,
                       ambiguous_target_rows=sum(1 for r in main if r[0] in set(ambiguous)), report=[])
            del ids
        else:
            report = audit(staged)
            failed = sum(1 for _, n in report if n > 0)
            row.update(failed_checks=failed, report=report)
            if failed == 0:
                row.update(outcome="published", inserted=inserted, updated=updated, changed=changed,
                           before=main)
                main = staged
            else:
                row["outcome"] = "rejected"
        row["main_rows"] = len(main)
        results.append(row)
        versions[day] = main
    return results, versions
