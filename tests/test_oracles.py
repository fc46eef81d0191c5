"""Each job equals its reference SQL (run by DuckDB over the same tables)."""

from __future__ import annotations

import pytest
from gatehouse.plans.oracles import oracle_queries
from tests.compare import assert_same

SQL = oracle_queries()


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_late_rows_match_sql(spark, request, scale):
    from gatehouse.plans import customer as C

    folder = request.getfixturevalue(scale)
    late = C.changes(spark, folder).where(C.is_late()).select("change_id", "batch_date", "received_at", "source", "id")
    assert_same(late, folder, SQL["changes_stream_late_rows"])
