"""Campaign report jobs: catalogue, event log, funnels, attribution outcomes and control groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlift.operators import campaign as C
from offerlift.plans.context import Campaign


def channel_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of catalogue offers using each channel."""
    return C.channel_presence(Campaign.of(spark, data_dir).raw_offers)


def offer_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer efficiency and mean terms per offer type."""
    return C.offer_economics(Campaign.of(spark, data_dir).offers)


def event_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event kind: rows, first and last time, distinct customers."""
    return C.event_coverage(Campaign.of(spark, data_dir).raw_events)


def daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day and kind, zero-filled, with send days marked."""
    return C.daily_events(Campaign.of(spark, data_dir).raw_events)


def offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw received, viewed and completed counts and rates."""
    return C.offer_funnel(Campaign.of(spark, data_dir).events)


def funnel_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offer funnel per catalogue offer type."""
    c = Campaign.of(spark, data_dir)
    return C.funnel_by_type(c.events, c.offers)


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per event kind and data problem; rows with an unknown offer or kind are quarantined."""
    c = Campaign.of(spark, data_dir)
    c.save(C.quarantine_rows(c.raw_events, c.offers), "events_quarantine")
    return C.event_validation(c.raw_events, c.offers)


def redemption_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bogo and discount completions by order of view and use."""
    return C.redemption_order(Campaign.of(spark, data_dir).attribution)


def send_outcome_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of bogo and discount sends in five exclusive outcomes."""
    return C.send_outcome_mix(Campaign.of(spark, data_dir).attribution)


def attribution_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer type: view, completion, response and view-then-buy rates."""
    return C.attribution_rates(Campaign.of(spark, data_dir).attribution)


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per treatment arm: rows, targets, mean response and 7-day spend."""
    return C.arm_summary(Campaign.of(spark, data_dir).panel)


def balance_check(spark: SparkSession, data_dir: str, wave: float = 17.0) -> DataFrame:
    """Treated rows against clean controls at one wave on pre-wave behaviour."""
    return C.balance_check(Campaign.of(spark, data_dir).panel, wave)


def wave_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave: treated, untreated and clean-control counts and the clean share."""
    return C.wave_cohorts(Campaign.of(spark, data_dir).panel)


def clean_control_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wave, the customers who got nothing and held no live earlier offer."""
    c = Campaign.of(spark, data_dir)
    return C.clean_control_members(c.cells)


def send_level_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every single send next to the mean of its wave's clean controls."""
    c = Campaign.of(spark, data_dir)
    return C.send_level_effects(c.attribution, c.cells)


def ever_control_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers that were a clean control in some wave."""
    c = Campaign.of(spark, data_dir)
    return C.ever_control_count(C.clean_control_members(c.cells), c.profiles)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-period purchases, spend, completions and blind redemptions per customer."""
    return Campaign.of(spark, data_dir).summary


def sample_customers(
    spark: SparkSession, data_dir: str, wave: float = 17.0, w: int = 0, n: int = 10, seed: int = 42
) -> DataFrame:
    """A reproducible sample of customers from one arm of one wave."""
    return C.sample_customers(Campaign.of(spark, data_dir).panel, wave, w, n, seed)
