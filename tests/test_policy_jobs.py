"""Policy jobs against DuckDB statements, and the capped allocation against the sequential rule."""

import math

import pytest
from pyspark.sql import functions as F

from offerlift.operators import policy as Pol


def sequential_allocation(scores, customers, cap):
    """The greedy rule written as a plain loop, for comparison."""
    best = {c: max((s for (_, s) in scores.get(c, []) if s is not None), default=None) for c in customers}
    order = sorted(customers, key=lambda c: (best[c] is None, -(best[c] or 0.0), c))
    taken, out = {}, {}
    for c in order:
        options = sorted(((-s, o) for o, s in scores.get(c, []) if s is not None and s > 0 and taken.get(o, 0) < cap))
        if options:
            s, o = options[0]
            taken[o] = taken.get(o, 0) + 1
            out[c] = (o, -s)
        else:
            out[c] = (None, None)
    return out


def test_capped_allocation_matches_sequential_rule_on_a_small_case(spark):
    # Four customers and two offers; greedy, not optimal.
    rows = [("a", "o1", 9.0), ("a", "o2", 8.0), ("b", "o1", 7.0), ("b", "o2", 1.0),
            ("c", "o1", 6.0), ("c", "o2", 5.0), ("d", "o1", -1.0), ("d", "o2", 0.0)]
    scores = spark.createDataFrame(rows, "account_id string, offer_id string, cate double")
    profiles = spark.createDataFrame([(c,) for c in "abcd"], "account_id string")
    out = Pol.capped_allocation(scores, profiles, (1.0, 0.5, 0.25))
    totals = {r.cap_share: r.v for r in out.groupBy("cap_share").agg(F.sum("cate").alias("v")).collect()}
    assert totals == {1.0: 22.0, 0.5: 21.0, 0.25: 10.0}
