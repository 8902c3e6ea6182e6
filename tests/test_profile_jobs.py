"""Profile reports against DuckDB statements; sketches against exact counts; odd inputs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from offerlift.operators import campaign as C
from offerlift.operators import profiling as Pr
from offerlift.operators.ordering import percentiles, quantile_bins
from offerlift.plans import campaign_jobs, oracles, panel_jobs
from offerlift.plans import profile_jobs as J
from offerlift.plans.context import Campaign
from tests.conftest import data_root
from tests.helpers import assert_same, duck_frame

EXACT = {
    "profile_describe": J.profile_describe,
    "column_profile": J.column_profile,
    "value_shares": J.value_shares,
    "age_sentinel_audit": J.age_sentinel_audit,
    "age_histogram": J.age_histogram,
    "gender_year_crosstab": J.gender_year_crosstab,
    "limit_stats_by_gender": J.limit_stats_by_gender,
    "age_band_mix": J.age_band_mix,
    "generation_mix": J.generation_mix,
    "median_limit_pivot": J.median_limit_pivot,
    "registration_peak_day": J.registration_peak_day,
    "registration_cadence": J.registration_cadence,
    "limit_box_stats": J.limit_box_stats,
    "amount_distribution": J.amount_distribution,
    "age_density_by_gender": J.age_density_by_gender,
    "quantile_bins": J.quantile_bins,
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_job_matches_statement(spark, data_dir, name):
    actual = EXACT[name](spark, data_dir).toPandas()
    expected = duck_frame(data_dir, oracles.sql_text(name))
    assert_same(actual, expected, abs_tol=1e-6, rel_tol=1e-9)


def test_histogram_counts_every_profile(spark, data_dir):
    rows = J.age_histogram(spark, data_dir, bins=7).collect()
    assert sum(r.n for r in rows) == Campaign.of(spark, data_dir).profiles.count()
    assert sorted(r.bin for r in rows if r.bin is not None) == list(range(1, 8))


def test_histogram_on_small_rows(spark):
    # Ages 1..5 and one NULL; width 1 over [1, 5] with 4 bins: the last bin takes 4 and 5.
    df = spark.createDataFrame([(float(a),) for a in (1, 2, 2, 3, 4, 5)] + [(None,)], "age double")
    got = {r.bin: r.n for r in Pr.age_histogram(df, bins=4).collect()}
    assert got == {1: 1, 2: 2, 3: 1, 4: 2, None: 1}


def test_completion_rate_by_gender_matches_summary(spark, data_dir):
    c = Campaign.of(spark, data_dir)
    summary = C.customer_summary(c.profiles, c.events, c.attribution).toPandas()
    got = {r.gender: r for r in J.completion_rate_by_gender(spark, data_dir).collect()}
    rates = []
    for g, part in summary.groupby("gender"):
        r = got[g]
        assert r.n_rows == len(part) and r.n_events == int((part.completed_any == 1).sum())
        assert math.isclose(r.value, part.total_spend.sum(), rel_tol=1e-9)
        assert math.isclose(r.event_value, part.total_spend[part.completed_any == 1].sum(), rel_tol=1e-9, abs_tol=1e-9)
        rates.append(r.n_events / r.n_rows)
    for r in got.values():
        assert math.isclose(r.rate_range, max(rates) - min(rates), abs_tol=1e-12)


def test_amount_quantiles_within_rank_error(spark, data_dir):
    flat = Campaign.of(spark, data_dir).events
    amounts = sorted(
        r.amount for r in flat.filter((F.col("event") == "transaction") & F.col("amount").isNotNull()).collect()
    )
    n = len(amounts)
    for r in J.amount_quantiles_approx(spark, data_dir).collect():
        assert r.n == n
        lo = amounts.index(r.value)
        hi = n - 1 - amounts[::-1].index(r.value)
        # some rank of the value lies within 0.001 * n of p * n
        assert lo - 0.001 * n - 1 <= r.p * n <= hi + 1 + 0.001 * n, (r.p, r.value)


def test_daily_active_customers_within_five_percent(spark, data_dir):
    raw = Campaign.of(spark, data_dir).raw_events
    exact = {
        r.day: r
        for r in raw.groupBy(F.floor("time_since_test_start").cast("long").alias("day"))
        .agg(F.count(F.lit(1)).alias("e"), F.count_distinct("account_id").alias("c"))
        .collect()
    }
    got = J.daily_active_customers_approx(spark, data_dir).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert r.n_events == exact[r.day].e
        assert abs(r.n_customers - exact[r.day].c) <= 0.05 * exact[r.day].c


def odd_dir():
    odd = os.path.join(data_root(), "odd")
    if not os.path.exists(os.path.join(odd, "profiles.parquet")):
        pytest.skip("no odd copy of the tables")
    return odd


@pytest.mark.parametrize("name", sorted(EXACT) + ["amount_quantiles_approx", "daily_active_customers_approx"])
def test_job_runs_on_odd_rows(spark, name):
    fn = EXACT.get(name) or getattr(J, name)
    fn(spark, odd_dir()).collect()


def test_summary_reports_keep_customers_with_two_offers_in_one_wave(spark):
    # The odd copy holds a customer with two different offers at the same wave: two sends.
    c = Campaign.of(spark, odd_dir())
    assert C.customer_summary(c.profiles, c.events, c.attribution).count() == c.profiles.select("account_id").distinct().count()
    assert c.attribution.count() == c.sends.count()
    assert J.completion_rate_by_gender(spark, odd_dir()).count() > 0
    assert panel_jobs.pre_wave_purchases(spark, odd_dir()).count() == c.grid.count()
    with pytest.raises(ValueError, match="several offers in wave"):
        panel_jobs.wave_validation(spark, odd_dir())


def test_genders_are_compared_exactly(spark):
    rows = [("2020-01-01", "M"), ("2020-02-01", "m"), ("2021-01-01", "M")]
    profiles = spark.createDataFrame(rows, "registered_on string, gender string").withColumn("registered_on", F.to_date("registered_on"))
    found = {(r.year, r.gender): (r.n, r.row_share) for r in Pr.gender_year_crosstab(profiles).collect()}
    assert found == {(2020, "M"): (1, 0.5), (2020, "m"): (1, 0.5), (2021, "M"): (1, 1.0), (2021, "m"): (0, 0.0)}


def test_changed_input_files_give_new_results(spark, small_dir, tmp_path):
    for times in (1, 3):
        for table in ("offer_catalog", "profiles", "customer_events"):
            rows = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
            if table == "customer_events":
                for _ in range(times - 1):
                    rows = rows.union(spark.read.parquet(os.path.join(small_dir, f"{table}.parquet")))
            rows.write.mode("overwrite").parquet(str(tmp_path / f"{table}.parquet"))
        found = campaign_jobs.event_coverage(spark, str(tmp_path)).agg(F.sum("n_events")).first()[0]
        assert found == rows.count()


def test_summary_correlations_match_pairwise_pandas(spark, data_dir):
    c = Campaign.of(spark, data_dir)
    summary = C.customer_summary(c.profiles, c.events, c.attribution)
    table = summary.join(c.profiles.select("account_id", "age", "credit_card_limit", "account_age_days"), "account_id")
    frame = table.select(*Pr.SUMMARY_NUMBERS).toPandas().astype(float)
    want = frame.corr(method="pearson", min_periods=2)
    got = J.summary_correlations(spark, data_dir).collect()
    assert len(got) == len(Pr.SUMMARY_NUMBERS) * (len(Pr.SUMMARY_NUMBERS) - 1)
    for r in got:
        w = want.loc[r.col_a, r.col_b]
        assert r.n_pairs == int((frame[r.col_a].notna() & frame[r.col_b].notna()).sum())
        if math.isnan(w):
            assert r.corr is None
        else:
            assert math.isclose(r.corr, w, abs_tol=1e-9), (r.col_a, r.col_b, r.corr, w)


def test_summary_correlations_on_small_rows(spark):
    # Made-up rows: a constant column, a NULL that pairwise deletion drops, and a perfect line.
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 8.0, 5.0)]
    df = spark.createDataFrame(rows, "x double, y double, k double")
    got = {(r.col_a, r.col_b): (r.corr, r.n_pairs) for r in Pr.summary_correlations(df, ("x", "y", "k")).collect()}
    assert got[("x", "y")][1] == 3 and math.isclose(got[("x", "y")][0], 1.0)
    assert got[("y", "x")] == got[("x", "y")]
    assert got[("x", "k")] == (None, 4)


def test_correlated_columns_follow_the_pair_table(spark, data_dir):
    pairs = {(r.col_a, r.col_b): r.corr for r in J.summary_correlations(spark, data_dir).collect()}
    cols = Pr.SUMMARY_NUMBERS
    want = {}
    for j, b in enumerate(cols):
        for a in cols[:j]:
            v = pairs[(a, b)]
            if v is not None and abs(v) >= 0.5:
                want[b] = (a, abs(v))
                break
    got = {r.column: (r.partner, r.abs_corr) for r in J.correlated_columns(spark, data_dir, threshold=0.5).collect()}
    assert got.keys() == want.keys()
    for k, (a, v) in want.items():
        assert got[k][0] == a and math.isclose(got[k][1], v, abs_tol=1e-12)


def test_spend_quintile_profile_matches_pandas(spark, data_dir):
    c = Campaign.of(spark, data_dir)
    s = C.customer_summary(c.profiles, c.events, c.attribution).toPandas()
    s = s.sort_values(["total_spend", "account_id"]).reset_index(drop=True)
    n = len(s)
    r = s.index + 1
    s["q"] = [1 if n <= 1 else max(1, math.ceil((x - 1) * 5 / (n - 1))) for x in r]
    got = {row.quintile: row for row in J.spend_quintile_profile(spark, data_dir).collect()}
    cc = s.total_spend.corr(s.completed_any.astype(float))
    cb = s.total_spend.corr(s.n_blind.astype(float))
    assert set(got) == set(s.q)
    for q, part in s.groupby("q"):
        row = got[q]
        assert row.n == len(part)
        assert math.isclose(row.mean_spend, part.total_spend.mean(), rel_tol=1e-9)
        assert math.isclose(row.completion_rate, part.completed_any.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.mean_blind, part.n_blind.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.corr_completed, cc, abs_tol=1e-9)
        assert math.isclose(row.corr_blind, cb, abs_tol=1e-9)


def test_quantile_bins_with_ties_and_missing_values(spark):
    # Ten values, four of them equal: the edges at 2, 4, 6 and 8 of 10 are 1.5, 3, 3 and 6.5.
    values = [1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 3.0, 6.0, 7.0, 8.0]
    rows = [(str(i), v, None) for i, v in enumerate(values)] + [("x", None, None)]
    df = spark.createDataFrame(rows, "account_id string, a double, b double")
    found = quantile_bins(df, "account_id", ("a", "b")).collect()
    bins = {r.account_id: (r.bin, r.bin_min, r.bin_max) for r in found if r.feature == "a"}
    assert [bins[str(i)][0] for i in range(10)] == [0, 0, 1, 2, 2, 2, 2, 2, 3, 3]
    assert bins["3"] == (2, 3.0, 6.0) and bins["x"] == (-1, None, None)
    assert {(r.bin, r.bin_min) for r in found if r.feature == "b"} == {(-1, None)}


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (4, 1, 3, 2)] + [(None,)], "v double")
    assert percentiles(df, "v", (0.0, 0.5, 0.9, 1.0)) == pytest.approx([1.0, 2.5, 3.7, 4.0])
    assert percentiles(df.where("v IS NULL"), "v", (0.5,)) == [None]


def test_segments_are_quantile_bins_or_values(spark):
    rows = [(float(i), float(i % 2), 2.0) for i in range(10)] + [(None, None, 4.0)]
    table = spark.createDataFrame(rows, "many double, few double, total_spend double").withColumns({"avg_ticket": F.lit(1.0), "n_transactions": F.lit(1)})
    segments = lambda column: {r.segment: (r.lowest, r.highest, r.n_customers, r.mean_spend) for r in Pr.segment_profile(table, column).collect()}
    assert segments("few") == {"0.0": ("0.0", "0.0", 5, 2.0), "1.0": ("1.0", "1.0", 5, 2.0), "-1": (None, None, 1, 4.0)}
    assert segments("many") == {str(i): (f"{2 * i}.0", f"{2 * i + 1}.0", 2, 2.0) for i in range(5)} | {"-1": (None, None, 1, 4.0)}
