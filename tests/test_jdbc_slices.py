"""Sliced JDBC reads cover every value exactly once, NULL included."""

from hypothesis import given
from hypothesis import strategies as st

from starmart.sources.jdbc import column_types_ddl, slice_bounds, slice_predicates


@given(lower=st.integers(-1000, 1000), width=st.integers(0, 5000), slices=st.integers(1, 64),
       probes=st.lists(st.integers(-10000, 10000), max_size=50))
def test_slices_cover_each_value_once(lower, width, slices, probes):
    upper = lower + width
    bounds = slice_bounds(lower, upper, slices)
    assert 1 <= len(bounds) <= slices
    for v in [lower, upper, *probes]:
        hits = [(lo, hi) for lo, hi in bounds if (lo is None or v >= lo) and (hi is None or v < hi)]
        assert len(hits) == 1


def test_predicates_include_null_slice():
    preds = slice_predicates("id", 1, 1000, 4)
    assert preds[-1] == "id IS NULL"
    assert preds[0] == "id < 251" and preds[-2] == "id >= 751"
    assert slice_predicates("id", 5, 5, 8) == ["id IS NOT NULL", "id IS NULL"]


def test_column_types():
    assert column_types_ddl([("a", "bigint"), ("b", "string"), ("c", "money")]) == "a BIGINT, c DECIMAL(10,2)"
