"""Properties of the merge on generated tables (all values are generated for the test)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gatehouse.operators.merge import ambiguous_keys, upsert
from tests import model

S = "id bigint, name string, surname string, tax_id string"

keys = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
text = st.one_of(st.none(), st.sampled_from(["a", "b", "A", "a ", ""]))
row = st.tuples(keys, text, text, text)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, max_size=8), batch=st.lists(row, max_size=6))
def test_upsert_equals_row_model(spark, target, batch):
    staged, ambiguous, *_ = model.upsert(target, batch)
    t = spark.createDataFrame(target, S)
    b = spark.createDataFrame(batch, S)
    found = sorted(r["id"] for r in ambiguous_keys(t, b, ["id"]).collect())
    assert found == ambiguous
    if not ambiguous:
        assert Counter(map(tuple, upsert(t, b, ["id"]).collect())) == Counter(staged)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.lists(row, max_size=8), batch=st.lists(row, max_size=6, unique_by=lambda r: r[0]))
def test_replaying_unique_keyed_batch_changes_nothing(spark, target, batch):
    batch = [r for r in batch if r[0] is not None]
    t = spark.createDataFrame(target, S)
    b = spark.createDataFrame(batch, S)
    once = upsert(t, b, ["id"])
    assert Counter(map(tuple, upsert(once, b, ["id"]).collect())) == Counter(map(tuple, once.collect()))
