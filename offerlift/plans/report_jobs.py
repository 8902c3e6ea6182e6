"""Whole studies in one run: every report is written as a table of its own, ready for a dashboard.

The reports of a study share the session's cleaned inputs, panel and fitted models, so a study costs much less
than its reports one by one. Several reports run at a time: while one waits for its last tasks or for the next
level of a forest, others use the free cores.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from offerlift.plans import campaign_jobs, effect_jobs, model_jobs, policy_jobs, profile_jobs
from offerlift.plans.context import Campaign

Job = Callable[[SparkSession, str], DataFrame]

REPORTS_AT_ONCE = 4

EXPLORATION: tuple[Job, ...] = (
    profile_jobs.profile_describe,
    profile_jobs.column_profile,
    profile_jobs.value_shares,
    profile_jobs.age_sentinel_audit,
    profile_jobs.age_band_mix,
    profile_jobs.generation_mix,
    profile_jobs.registration_cadence,
    profile_jobs.limit_box_stats,
    profile_jobs.amount_distribution,
    profile_jobs.segment_profile,
    profile_jobs.spend_quintile_profile,
    campaign_jobs.offer_economics,
    campaign_jobs.event_coverage,
    campaign_jobs.daily_events,
    campaign_jobs.offer_funnel,
    campaign_jobs.funnel_by_type,
    campaign_jobs.redemption_order,
    campaign_jobs.send_outcome_mix,
    campaign_jobs.attribution_rates,
    campaign_jobs.wave_cohorts,
    campaign_jobs.balance_check,
)

EFFECTS_AND_POLICY: tuple[Job, ...] = (
    effect_jobs.ate_pooled,
    effect_jobs.ate_by_wave,
    effect_jobs.ate_by_type,
    effect_jobs.horizon_sensitivity,
    effect_jobs.mix_shift_gain,
    effect_jobs.stratified_gain,
    model_jobs.ate_adjusted,
    model_jobs.t_learner_scores,
    model_jobs.baseline_ablation,
    model_jobs.response_ranking_metrics,
    model_jobs.calibration_table,
    model_jobs.feature_importance,
    policy_jobs.policy_summary,
    policy_jobs.uplift_by_band,
    policy_jobs.reallocation_gain,
    policy_jobs.policy_value,
    policy_jobs.top_offers,
)


def run_study(spark: SparkSession, data_dir: str, study: str, jobs: tuple[Job, ...]) -> DataFrame:
    """Write every report of a study as ``<study>/<report>`` and list them: report, n_rows and path."""
    campaign = Campaign.of(spark, data_dir)

    def write(job: Job) -> tuple[str, int, str]:
        table = f"{study}/{job.__name__}"
        return job.__name__, campaign.save(job(spark, data_dir), table).count(), campaign.output(table)

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        written = list(pool.map(inheritable_thread_target(spark)(write), jobs))
    return spark.createDataFrame(written, "report string, n_rows long, path string")


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explore the raw inputs: profiles, event funnels, attribution of offers and the clean control group."""
    return run_study(spark, data_dir, "exploration", EXPLORATION)


def effect_policy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what offers cause, fit the models, and say whom to send what and what that is worth."""
    return run_study(spark, data_dir, "effects_and_policy", EFFECTS_AND_POLICY)
