"""Property tests: Spark operators against brute-force Python statements of their rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagcast.operators import clean

BASE = dt.datetime(2024, 3, 1)
values = st.lists(st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False)), min_size=1, max_size=30)


def brute_fill(xs, limit=10):
    known = [i for i, v in enumerate(xs) if v is not None]
    out = []
    for i, v in enumerate(xs):
        if v is not None:
            out.append(v)
            continue
        before = [k for k in known if k < i]
        after = [k for k in known if k > i]
        if before and after:
            p, n = before[-1], after[0]
            out.append(xs[p] + (xs[n] - xs[p]) * min(i - p, limit) / (n - p))
        elif before:
            out.append(xs[before[-1]])
        elif after:
            out.append(xs[after[0]])
        else:
            out.append(None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=values, b=values)
def test_fill_gaps_matches_rule(spark, a, b):
    # Rows 25 minutes apart, so a series spans several hour chunks.
    rows = [("a", BASE + dt.timedelta(minutes=25 * i), v) for i, v in enumerate(a)]
    rows += [("b", BASE + dt.timedelta(minutes=25 * i), v) for i, v in enumerate(b)]
    df = spark.createDataFrame(rows, "instance_id string, timestamp timestamp, x double")
    got = {}
    for r in clean.fill_gaps(df, ["x"]).collect():
        got.setdefault(r.instance_id, []).append((r.timestamp, r.x))
    for key, xs in (("a", a), ("b", b)):
        filled = [v for _, v in sorted(got[key])]
        expected = brute_fill(xs)
        assert len(filled) == len(expected)
        for f, e in zip(filled, expected):
            assert (f is None and e is None) or abs(f - e) <= 1e-9 * (1 + abs(e))


cvs = st.lists(st.one_of(st.none(), st.floats(0, 120, allow_nan=False)), min_size=1, max_size=40)
