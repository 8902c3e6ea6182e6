"""Profile reports on the raw and cleaned inputs: statistics, shares, bands, histograms."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlift.operators import profiling as Pr
from offerlift.operators.ordering import quantile_bins as exact_bins
from offerlift.plans.context import Campaign
from offerlift.session import materialize


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of age, credit limit and account age."""
    return Pr.profile_describe(Campaign.of(spark, data_dir).profiles)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw profile column: type, distinct values and percent missing."""
    return Pr.column_profile(Campaign.of(spark, data_dir).raw_profiles)


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each gender, registration year, offer type and event kind."""
    c = Campaign.of(spark, data_dir)
    return Pr.value_shares(c.profiles, c.raw_offers, c.raw_events)


def age_sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with the placeholder age and their missing gender and limit rates."""
    return Pr.age_sentinel_audit(Campaign.of(spark, data_dir).raw_profiles)


def age_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of cleaned age, missing ages counted apart."""
    return Pr.age_histogram(Campaign.of(spark, data_dir).profiles, bins)


def gender_year_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration year by gender, with row shares."""
    return Pr.gender_year_crosstab(Campaign.of(spark, data_dir).profiles)


def limit_stats_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, median and std of credit limit per gender."""
    return Pr.limit_stats_by_gender(Campaign.of(spark, data_dir).profiles)


def age_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per fixed age band and credit-limit band."""
    return Pr.age_band_mix(Campaign.of(spark, data_dir).profiles)


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation shares of complete profiles."""
    return Pr.generation_mix(Campaign.of(spark, data_dir).profiles)


def completion_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate and spend-weighted completion rate per gender."""
    return Pr.completion_rate_by_gender(Campaign.of(spark, data_dir).summary)


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of purchase amounts."""
    return Pr.amount_quantiles_approx(Campaign.of(spark, data_dir).events)


def daily_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and approximately distinct customers per day."""
    return Pr.daily_active_customers_approx(Campaign.of(spark, data_dir).raw_events)


def median_limit_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median credit limit by age band, one column per gender."""
    return Pr.median_limit_pivot(Campaign.of(spark, data_dir).profiles)


def registration_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest registration day per profile completeness group."""
    return Pr.registration_peak_day(Campaign.of(spark, data_dir).profiles)


def registration_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of registrations per profile completeness group."""
    return Pr.registration_cadence(Campaign.of(spark, data_dir).profiles)


def limit_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of credit limit per age band."""
    return Pr.limit_box_stats(Campaign.of(spark, data_dir).profiles)


def summary_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of customer-summary and profile numbers."""
    c = Campaign.of(spark, data_dir)
    table = c.summary.join(c.profiles.select("account_id", "age", "credit_card_limit", "account_age_days"), "account_id")
    return Pr.summary_correlations(table)


def correlated_columns(spark: SparkSession, data_dir: str, threshold: float = 0.75) -> DataFrame:
    """Summary columns strongly correlated with an earlier column, for feature pruning."""
    return Pr.correlated_columns(summary_correlations(spark, data_dir), threshold=threshold)


def spend_quintile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per spend quintile: mean spend, completion rate and blind redemptions."""
    return Pr.spend_quintile_profile(Campaign.of(spark, data_dir).summary)


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histogram of purchase amounts below the 99th percentile, with untrimmed stats."""
    return Pr.amount_distribution(Campaign.of(spark, data_dir).events)


def age_density_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of age per gender on the ages 10 to 120."""
    return Pr.age_density_by_gender(Campaign.of(spark, data_dir).profiles)


def segment_profile(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ("age", "credit_card_limit", "account_age_days", "gender")
) -> DataFrame:
    """Spend, ticket and purchases of customers by age, credit limit, account age and gender."""
    c = Campaign.of(spark, data_dir)
    table = materialize(c.summary.join(c.profiles.drop("gender", "incomplete_profile"), "account_id"))
    return reduce(DataFrame.unionByName, [Pr.segment_profile(table, column) for column in columns])


def quantile_bins(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Exact quantile bin of every customer's age, credit limit and account age in years."""
    years = F.round(F.col("account_age_days") / 365.25, 2).alias("account_age_years")
    profiles = Campaign.of(spark, data_dir).profiles.select("account_id", "age", "credit_card_limit", years)
    return exact_bins(profiles, "account_id", ("age", "credit_card_limit", "account_age_years"), k)
