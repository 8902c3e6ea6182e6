"""Campaign report jobs against their DuckDB statements at scale factor 0.01."""

import pytest
from pyspark.sql import functions as F

from offerlift.plans import campaign_jobs as J
from offerlift.plans import oracles, profile_jobs
from offerlift.plans.context import Campaign
from tests.helpers import assert_same, duck_frame

JOBS = {
    "channel_presence": J.channel_presence,
    "offer_economics": J.offer_economics,
    "event_coverage": J.event_coverage,
    "daily_events": J.daily_events,
    "offer_funnel": J.offer_funnel,
    "funnel_by_type": J.funnel_by_type,
    "event_validation": J.event_validation,
    "redemption_order": J.redemption_order,
    "send_outcome_mix": J.send_outcome_mix,
    "attribution_rates": J.attribution_rates,
    "arm_summary": J.arm_summary,
    "balance_check": J.balance_check,
    "wave_cohorts": J.wave_cohorts,
    "clean_control_members": J.clean_control_members,
    "ever_control_count": J.ever_control_count,
    "customer_summary": J.customer_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toPandas()
    expected = duck_frame(data_dir, oracles.sql_text(name))
    assert_same(actual, expected, abs_tol=1e-6, rel_tol=1e-9)


def test_control_members_agree_with_panel_flags(spark, data_dir):
    members = J.clean_control_members(spark, data_dir)
    flagged = Campaign.of(spark, data_dir).panel.filter(F.col("control_clean") == 1).select("wave", "account_id")
    assert members.exceptAll(flagged).count() == 0
    assert flagged.exceptAll(members).count() == 0


def test_sample_is_reproducible_and_from_the_arm(spark, data_dir):
    a = J.sample_customers(spark, data_dir, wave=17.0, w=1, n=7, seed=3).collect()
    b = J.sample_customers(spark, data_dir, wave=17.0, w=1, n=7, seed=3).collect()
    assert [r.account_id for r in a] == [r.account_id for r in b]
    assert len({r.account_id for r in a}) == 7
    assert all(r.W == 1 and r.offer_id is not None for r in a)
    c = J.sample_customers(spark, data_dir, wave=17.0, w=1, n=7, seed=4).collect()
    assert {r.account_id for r in a} != {r.account_id for r in c}


def test_segments_hold_every_customer_once(spark, data_dir):
    segments = profile_jobs.segment_profile(spark, data_dir).toPandas()
    n_customers = Campaign.of(spark, data_dir).profiles.count()
    assert (segments.groupby("column")["n_customers"].sum() == n_customers).all()
    ages = segments[(segments["column"] == "age") & (segments["segment"] != "-1")].sort_values("segment")
    assert (ages["highest"].astype(float).values[:-1] < ages["lowest"].astype(float).values[1:]).all()


def test_customer_reports_share_one_stored_summary(spark, data_dir):
    for job in (J.customer_summary, profile_jobs.completion_rate_by_gender, profile_jobs.spend_quintile_profile):
        job(spark, data_dir)
    read = [profile_jobs.completion_rate_by_gender(spark, data_dir).inputFiles(), J.customer_summary(spark, data_dir).inputFiles()]
    assert read[0] and sorted(read[0]) == sorted(read[1])
    assert all("/customer-summary-" in file for file in read[0])
