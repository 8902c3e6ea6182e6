"""Send list, budget, backtest, log repair and monitoring: DuckDB statements, laws and small made-up cases."""

import math

import pytest
from offerlift.operators import models as M
from offerlift.operators import monitoring as Mon
from offerlift.operators import policy as Pol
from offerlift.operators import repair as R


# Repair ---------------------------------------------------------------------------------------


def test_repair_restores_only_unambiguous_ids(spark):
    # Made-up log; the catalogue holds two ids that differ in case only.
    offers = spark.createDataFrame([("ab1",), ("Cd",), ("cD",)], "offer_id string")
    rows = [
        ("a", "offer received", " AB1 ", None, None, 1.0),
        ("a", "offer received", "ab1", None, None, 1.0),
        ("a", "offer viewed", "Cd", None, None, 1.0),
        ("a", "offer viewed", "CD", None, None, 1.0),
        ("a", "offer viewed", None, None, None, 1.0),
        ("a", "offer completed", "zz", None, 2.0, 1.0),
        ("a", "transaction", None, 5.0, None, 1.0),
        ("a", "transaction", "ab1", 5.0, None, 1.0),
        ("a", "transaction", None, None, None, 1.0),
        ("a", "Transaction", None, 5.0, None, 1.0),
        ("a", None, "ab1", 5.0, None, 1.0),
    ]
    judged = R.judge_events(spark.createDataFrame(rows, "account_id string, event string, offer_id string, amount double, reward double, t double"), offers)
    kept = R.repaired_log(judged)
    assert sorted((r.event, r.offer_id) for r in kept.collect() if r.offer_id) == [("offer received", "ab1"), ("offer viewed", "Cd")]
    assert kept.where("event = 'transaction'").count() == 2
    reasons = {r.reason: r["count"] for r in R.set_aside(judged).groupBy("reason").count().collect()}
    assert reasons == {"ambiguous_offer": 1, "unknown_offer": 2, "missing_amount": 1, "unknown_kind": 2}
    assert tuple(R.repair_report(judged, kept.count()).first()) == (11, 1, 1, 6, 4)


# Budget ---------------------------------------------------------------------------------------


def test_a_larger_budget_never_drops_anyone(spark):
    rows = [(f"c{i:02d}", f"o{i % 3}", "bogo", float(i % 7 + 1), True) for i in range(40)] + [("x", None, None, None, False)]
    policy = spark.createDataFrame(rows, "account_id string, best_offer_id string, best_type string, best_cate double, send boolean")
    costs = spark.createDataFrame([("o0", 0.0), ("o1", 0.1), ("o2", 0.2)], "offer_id string, cost double")
    funded = set()
    for budget in (0, 0.1, 0.3, 1.7, 3.9, 100):
        found = Pol.budget_allocation(policy, costs, budget).collect()
        chosen = {r.account_id for r in found if r.funded}
        assert funded <= chosen and len(found) == 40
        assert round(sum(r.cost for r in found if r.funded), 2) <= budget
        assert sorted(r["rank"] for r in found if r.funded) == list(range(1, len(chosen) + 1))
        funded = chosen
    assert len(funded) == 40


# Next campaign and backtest -------------------------------------------------------------------


def test_backtest_uses_nothing_from_the_wave_on(spark):
    # Made-up trials: sent on day 0 and redeemed on day 6 or 15, and one sent too late to be complete.
    columns = "wave double, W int, first_comp double, view_before_comp int, reward_paid double, spend double, y_net_h7 double"
    rows = [(0.0, 1, 6.0, 1, 5.0, 20.0, 15.0), (0.0, 1, 15.0, 1, 5.0, 20.0, 15.0), (0.0, 0, None, None, 0.0, 8.0, 8.0), (7.0, 1, None, 0, 0.0, 3.0, 3.0)]
    known = M.known_before(spark.createDataFrame(rows, columns), 14.0).collect()
    assert sorted((r.W, r.view_before_comp or 0, r.reward_paid, r.y_net_h7) for r in known) == [(0, 0, 0.0, 8.0), (1, 0, 0.0, 20.0), (1, 1, 5.0, 15.0)]


# Monitoring -----------------------------------------------------------------------------------


def test_drift_is_the_largest_gap_between_distributions(spark):
    rows = [(0.0, float(x), 1.0) for x in range(10)] + [(17.0, float(x), None) for x in range(5, 15)] + [(21.0, None, 2.0)]
    found = Mon.feature_drift(spark.createDataFrame(rows, "wave double, a double, b double"), ("a", "b"), [0.0, 17.0, 21.0])
    got = {(r.wave, r.feature): (r.n_train, r.n_wave, r.mean_wave, r.distance) for r in found.collect()}
    assert got == {(17.0, "a"): (10, 10, 9.5, 0.5), (17.0, "b"): (10, 0, None, None), (21.0, "a"): (10, 0, None, None), (21.0, "b"): (10, 1, 2.0, 1.0)}
