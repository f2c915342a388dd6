"""Profiles agree with a plain-Python computation on generated tables."""

from __future__ import annotations

import statistics
from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators.profile import describe_columns

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", "ä", "", "zz"])),
    ),
    min_size=0,
    max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_describe_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "n long, s string")
    got = {r.column_name: r.asDict() for r in describe_columns(df).collect()}
    nums = [n for n, _ in rows if n is not None]
    texts = [s for _, s in rows if s is not None]
    assert got["n"]["count"] == len(nums)
    if nums:
        assert got["n"]["mean"] == pytest.approx(statistics.fmean(nums))
        assert got["n"]["min"] == min(nums) and got["n"]["max"] == max(nums)
        want = [float(np.percentile(nums, q, method="linear")) for q in (25, 50, 75)]
        assert [got["n"]["p25"], got["n"]["p50"], got["n"]["p75"]] == pytest.approx(want)
        if len(nums) > 1:
            assert got["n"]["std"] == pytest.approx(statistics.stdev(nums))
        else:
            assert got["n"]["std"] is None
    else:
        assert got["n"]["mean"] is None and got["n"]["p50"] is None
    counts = Counter(texts)
    assert got["s"]["count"] == len(texts) and got["s"]["unique"] == len(counts)
    if counts:
        best = max(counts.values())
        assert got["s"]["freq"] == best
        assert got["s"]["top"] == min(v for v, c in counts.items() if c == best)
    else:
        assert got["s"]["top"] is None and got["s"]["freq"] is None
