"""Panel jobs against their DuckDB statements at scale factor 0.01."""

import pytest
from offerlift.operators.prepare import  split_events
from offerlift.plans import oracles
from offerlift.plans import panel_jobs as J
from offerlift.plans.context import Campaign
from tests.helpers import assert_same, duck_frame

ROUNDED = {"spend_pre": 0.0100001, "avg_ticket_pre": 0.0100001}

JOBS = {
    "ingest_offer_catalog": J.ingest_offer_catalog,
    "ingest_profiles": J.ingest_profiles,
    "ingest_events": J.ingest_events,
    "wave_validation": J.wave_validation,
    "offer_sends": J.offer_sends,
    "wave_treatment": J.wave_treatment,
    "send_attribution": J.send_attribution,
    "horizon_outcomes": J.horizon_outcomes,
    "pre_wave_purchases": J.pre_wave_purchases,
    "pre_wave_offer_history": J.pre_wave_offer_history,
    "panel_targets": J.panel_targets,
    "temporal_split": J.temporal_split,
    "model_features": J.model_features,
    "comparison_pool": J.comparison_pool,
    "customer_snapshot": J.customer_snapshot,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toPandas()
    expected = duck_frame(data_dir, oracles.sql_text(name))
    assert_same(actual, expected, abs_tol=1e-6, col_tol=ROUNDED)


def test_the_log_splits_by_kind_without_losing_rows(spark, small_dir):
    flat = Campaign.of(spark, small_dir).events
    parts = split_events(flat)
    counts = {r["event"]: r["count"] for r in flat.groupBy("event").count().collect()}
    assert {name: part.count() for name, part in parts.items()} == {
        "received": counts["offer received"], "viewed": counts["offer viewed"], "completed": counts["offer completed"], "transaction": counts["transaction"]
    }


def test_waves_are_described_without_shuffling_the_log_again(spark, small_dir):
    history = Campaign.of(spark, small_dir).history
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "SortMergeJoin" not in plan
    assert history.count() > 0
