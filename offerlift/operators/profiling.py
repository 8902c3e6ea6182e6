"""Profiles of the raw and cleaned inputs: summary statistics, value shares, bands and histograms.

Every report here is a partial aggregate: each task combines its rows first and only one small
row per group crosses the shuffle, so the cost grows with the input and the result stays tiny.
Exact percentiles use Spark's ``percentile``, whose buffer holds one count per distinct value,
so its memory follows the number of distinct ages or limits, not the number of profiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.functions.columns import band_label, ratio
from offerlift.operators.ordering import percentiles, quantile_edges, rank_bands

QUANTILE_PS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def profile_describe(profiles: DataFrame, columns: Sequence[str] = ("age", "credit_card_limit", "account_age_days")) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per numeric column."""
    long = profiles.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("_c")
    ).select("_c.column", "_c.v")
    q = F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return long.groupBy("column").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        q.alias("_q"),
        F.max("v").alias("max"),
    ).select(
        "column", "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: its Spark type, distinct non-NULL values and percent of NULL rows."""
    names = raw.columns
    stats = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(names)],
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(names)],
    )
    types = dict(raw.dtypes)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(types[c]).alias("data_type"),
                F.col(f"_d{i}").cast("long").alias("n_distinct"),
                (F.lit(100.0) * ratio(F.col(f"_m{i}"), F.col("_rows"))).alias("pct_missing"),
            )
            for i, c in enumerate(names)
        ]
    )
    return stats.select(F.explode(rows).alias("_r")).select("_r.*")


def _shares(df: DataFrame, field: str, value) -> DataFrame:
    counted = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    return counted.select(
        F.lit(field).alias("field"), "value", "n", (F.col("n") / F.sum("n").over(total)).alias("share")
    )


def value_shares(profiles: DataFrame, offers: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Count and share of each gender, registration year, offer type and event kind.

    Each field is grouped on its own table; the share's denominator is summed over the few
    grouped rows, never over the raw rows.
    """
    year = F.coalesce(F.year("registered_on").cast("string"), F.lit(D.MISSING_BAND))
    return (
        _shares(profiles, "gender", F.col("gender"))
        .unionByName(_shares(profiles, "registration_year", year))
        .unionByName(_shares(offers, "offer_type", F.col("offer_type")))
        .unionByName(_shares(raw_events, "event", F.col("event")))
    )


def age_sentinel_audit(raw_profiles: DataFrame, sentinel: float = D.AGE_SENTINEL) -> DataFrame:
    """How many profiles carry the placeholder age, and how incomplete those profiles are."""
    s = F.col("age") == F.lit(sentinel)
    not_s = ~s | F.col("age").isNull()
    return raw_profiles.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(s).alias("n_sentinel"),
        F.count_if(s & F.col("gender").isNull()).alias("_g"),
        F.count_if(s & F.col("credit_card_limit").isNull()).alias("_l"),
        F.count_if(not_s).alias("_o"),
        F.count_if(not_s & (F.col("gender").isNull() | F.col("credit_card_limit").isNull())).alias("_on"),
    ).select(
        "n_rows",
        "n_sentinel",
        ratio(F.col("n_sentinel"), F.col("n_rows")).alias("sentinel_share"),
        ratio(F.col("_g"), F.col("n_sentinel")).alias("gender_null_rate"),
        ratio(F.col("_l"), F.col("n_sentinel")).alias("limit_null_rate"),
        ratio(F.col("_on"), F.col("_o")).alias("other_null_rate"),
    )


def age_histogram(profiles: DataFrame, bins: int = 20, col: str = "age") -> DataFrame:
    """Equal-width histogram over [min, max] with ``bins`` bins, empty ones kept, NULLs apart.

    A bin holds ``lo <= v < hi``; the last also takes ``v = max``. The bin of a value comes from
    ``floor((v - min) / width)`` and is then moved by one where rounding put it next to the
    bin whose edges hold it. The bounds are scalar subqueries, so nothing reaches the driver.
    """
    spark = profiles.sparkSession
    v_lo = profiles.select(F.min(col)).scalar()
    v_hi = profiles.select(F.max(col)).scalar()
    width = (v_hi - v_lo) / F.lit(float(bins))

    def lo_of(b):
        return v_lo + (b - 1) * width

    def hi_of(b):
        return v_lo + b * width

    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).select(
        "bin", lo_of(F.col("bin")).alias("lo"), hi_of(F.col("bin")).alias("hi")
    )
    v = F.col(col)
    raw_bin = F.when(width == 0, F.lit(bins)).otherwise(F.floor((v - v_lo) / width) + 1)
    b0 = F.col("_b0")
    fixed = (
        F.when(v.isNull(), F.lit(None))
        .when((v < lo_of(b0)) & (b0 > 1), b0 - 1)
        .when((v >= hi_of(b0)) & (b0 < bins) & (v < v_hi), b0 + 1)
        .otherwise(b0)
    )
    binned = profiles.select(v.alias(col), F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).cast("int").alias("_b0"))
    counts = binned.select(fixed.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    filled = edges.join(counts, "bin", "left").select("bin", "lo", "hi", F.coalesce("n", F.lit(0).cast("long")).alias("n"))
    missing = profiles.agg(F.count_if(v.isNull()).alias("n")).select(
        F.lit(None).cast("int").alias("bin"), F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), "n"
    )
    return filled.unionByName(missing)


def gender_year_crosstab(profiles: DataFrame) -> DataFrame:
    """Registration year by gender in long form, empty cells included, with row shares."""
    valid = profiles.filter(F.col("registered_on").isNotNull()).select(
        F.year("registered_on").alias("year"), "gender"
    )
    genders = valid.select(F.sort_array(F.collect_set("gender"))).scalar()
    cells = valid.select("year").distinct().select("year", F.explode(genders).alias("gender"))
    counts = valid.groupBy("year", "gender").agg(F.count(F.lit(1)).alias("n"))
    long = cells.join(counts, ["year", "gender"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    per_year = Window.partitionBy("year")
    return long.select("year", "gender", "n", (F.col("n") / F.sum("n").over(per_year)).alias("row_share"))


def limit_stats_by_gender(profiles: DataFrame) -> DataFrame:
    """Count, mean, exact median and sample std of credit limit per cleaned gender."""
    lim = F.col("credit_card_limit")
    return profiles.groupBy("gender").agg(
        F.count(lim).alias("n"),
        F.avg(lim).alias("mean"),
        F.percentile(lim, F.lit(0.5)).alias("median"),
        F.stddev_samp(lim).alias("std"),
    )


def age_band_mix(profiles: DataFrame) -> DataFrame:
    """Profiles per fixed age band and per fixed credit-limit band, with shares of all profiles."""
    age = band_label(F.col("age"), D.AGE_EDGES, D.AGE_LABELS, D.MISSING_BAND)
    lim = band_label(F.col("credit_card_limit"), D.LIMIT_EDGES, D.LIMIT_LABELS, D.MISSING_BAND)
    cells = F.array(
        F.struct(F.lit("age").alias("dimension"), age.alias("band")),
        F.struct(F.lit("limit").alias("dimension"), lim.alias("band")),
    )
    counted = profiles.select(F.explode(cells).alias("_c")).groupBy("_c.dimension", "_c.band").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_dim = Window.partitionBy("dimension")
    return counted.select("dimension", "band", "n", (F.col("n") / F.sum("n").over(per_dim)).alias("share"))


def generation_of(birth_year) -> F.Column:
    """Generation name of a birth year, from the fixed year bounds."""
    expr = None
    for bound, name in D.GENERATION_BOUNDS:
        cond = birth_year <= F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(D.GENERATION_LAST))


def generation_mix(profiles: DataFrame) -> DataFrame:
    """Generation of each complete profile from its birth year, and each generation's share."""
    complete = profiles.filter(F.col("incomplete_profile") == 0)
    birth = F.lit(float(D.GENERATION_YEAR)) - F.col("age")
    return _shares(complete, "generation", generation_of(birth)).select(
        F.col("value").alias("generation"), "n", "share"
    )


def completion_rate_by_gender(summary: DataFrame, category: str = "gender") -> DataFrame:
    """Share of customers who completed any offer, and the spend-weighted share, per category."""
    cat = F.coalesce(F.col(category), F.lit("Missing"))
    done = F.col("completed_any") == 1
    per = summary.groupBy(cat.alias(category)).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(done).alias("n_events"),
        F.sum("total_spend").alias("value"),
        F.coalesce(F.sum(F.when(done, F.col("total_spend"))), F.lit(0.0)).alias("event_value"),
    )
    rated = per.select(
        "*",
        ratio(F.col("n_events"), F.col("n_rows")).alias("event_rate"),
        ratio(F.col("event_value"), F.col("value")).alias("value_rate"),
    )
    every = Window.partitionBy()
    return rated.withColumn("rate_range", F.max("event_rate").over(every) - F.min("event_rate").over(every))


def amount_quantiles_approx(flat: DataFrame, ps: Sequence[float] = QUANTILE_PS, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of transaction amounts from a mergeable quantile sketch.

    Spark's ``approx_percentile`` keeps a bounded sketch per task and merges them, so a very
    large log never has to be sorted. The rank error is at most ``1 / accuracy`` of the rows.
    """
    tx = flat.filter((F.col("event") == D.TRANSACTION) & F.col("amount").isNotNull())
    got = tx.agg(
        F.percentile_approx("amount", [float(p) for p in ps], accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    return got.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_v").alias("value"))).alias("_z"),
        "n",
    ).select(F.col("_z.p").alias("p"), F.col("_z.value").alias("value"), "n")


def daily_active_customers_approx(raw_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Events and approximately distinct customers per day (HyperLogLog++ with error ``rsd``)."""
    return raw_events.groupBy(F.floor("time_since_test_start").cast("long").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"), F.approx_count_distinct("account_id", rsd).alias("n_customers")
    )


def _age_band() -> F.Column:
    return band_label(F.col("age"), D.AGE_EDGES, D.AGE_LABELS, D.MISSING_BAND)


def median_limit_pivot(profiles: DataFrame, genders: Sequence[str] = ("M", "F", "O")) -> DataFrame:
    """Exact median credit limit per age band, one column per gender (NULL for an empty cell)."""
    rows = profiles.filter(F.col("credit_card_limit").isNotNull()).select(
        _age_band().alias("age_band"), "gender", "credit_card_limit"
    )
    wide = rows.groupBy("age_band").pivot("gender", list(genders)).agg(F.percentile("credit_card_limit", F.lit(0.5)))
    return wide.select("age_band", *[F.col(f"`{g}`").cast("double").alias(g) for g in genders])


def registration_peak_day(profiles: DataFrame) -> DataFrame:
    """Per completeness group: busiest registration date (earliest on ties), its count and share."""
    per_day = (
        profiles.filter(F.col("registered_on").isNotNull())
        .groupBy("incomplete_profile", "registered_on")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    peak = F.min_by(F.struct("registered_on", "n"), F.struct((-F.col("n")).alias("k"), F.col("registered_on")))
    return per_day.groupBy("incomplete_profile").agg(
        peak.alias("_p"), F.sum("n").alias("_rows"), F.count(F.lit(1)).alias("n_days")
    ).select(
        "incomplete_profile",
        F.col("_p.registered_on").alias("peak_day"),
        F.col("_p.n").alias("peak_n"),
        ratio(F.col("_p.n"), F.col("_rows")).alias("peak_share"),
        "n_days",
    )


def registration_cadence(profiles: DataFrame) -> DataFrame:
    """Each registration month's share of its completeness group's registrations."""
    counted = (
        profiles.filter(F.col("registered_on").isNotNull())
        .groupBy("incomplete_profile", F.date_format("registered_on", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_group = Window.partitionBy("incomplete_profile")
    return counted.select("incomplete_profile", "month", "n", (F.col("n") / F.sum("n").over(per_group)).alias("share"))


def limit_box_stats(profiles: DataFrame) -> DataFrame:
    """Box-plot statistics of credit limit per age band: quartiles, mean, whiskers and outliers.

    The quartiles come from one grouped pass; a second pass over the rows, joined to the
    per-band fences, finds the whiskers and counts the outliers. There are at most as many
    bands as fixed age labels plus one, so the fences are a proven-small broadcast.
    """
    rows = profiles.filter(F.col("credit_card_limit").isNotNull()).select(
        _age_band().alias("age_band"), F.col("credit_card_limit").alias("v")
    )
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = rows.groupBy("age_band").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.avg("v").alias("mean")).select(
        "age_band", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "mean"
    )
    fenced = stats.select(
        "*",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    ends = (
        rows.join(F.broadcast(fenced.select("age_band", "_lo", "_hi")), "age_band")
        .groupBy("age_band")
        .agg(
            F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_lo"),
            F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_hi"),
            F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("n_outliers"),
        )
    )
    return stats.join(ends, "age_band").select(
        "age_band", "n", "q1", "median", "q3", "mean", "whisker_lo", "whisker_hi", "n_outliers"
    )


SUMMARY_NUMBERS = (
    "age",
    "credit_card_limit",
    "account_age_days",
    "n_transactions",
    "total_spend",
    "avg_ticket",
    "n_completed",
    "n_blind",
)


def summary_correlations(table: DataFrame, columns: Sequence[str] = SUMMARY_NUMBERS) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns``, with pairwise deletion.

    All pairs are one aggregation pass over the rows where both sides are present: sample
    covariance over the product of sample standard deviations, and a count that gives
    ``n_pairs``. A pair with fewer than two such rows, or with a constant side, gets NULL.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    both = [F.col(a).isNotNull() & F.col(b).isNotNull() for a, b in pairs]

    def kept(c, cond):
        return F.when(cond, F.col(c).cast("double"))

    stats = table.agg(
        *[F.covar_samp(kept(a, cond), kept(b, cond)).alias(f"_cov{i}") for i, ((a, b), cond) in enumerate(zip(pairs, both))],
        *[F.stddev_samp(kept(a, cond)).alias(f"_sa{i}") for i, ((a, b), cond) in enumerate(zip(pairs, both))],
        *[F.stddev_samp(kept(b, cond)).alias(f"_sb{i}") for i, ((a, b), cond) in enumerate(zip(pairs, both))],
        *[F.count_if(cond).alias(f"_n{i}") for i, cond in enumerate(both)],
    )
    cells = []
    for i, (a, b) in enumerate(pairs):
        value = F.when(F.col(f"_n{i}") >= 2, F.try_divide(F.col(f"_cov{i}"), F.col(f"_sa{i}") * F.col(f"_sb{i}")))
        for x, y in ((a, b), (b, a)):
            cells.append(
                F.struct(F.lit(x).alias("col_a"), F.lit(y).alias("col_b"), value.alias("corr"), F.col(f"_n{i}").alias("n_pairs"))
            )
    return stats.select(F.explode(F.array(*cells)).alias("_r")).select("_r.*")


def correlated_columns(
    correlations: DataFrame, columns: Sequence[str] = SUMMARY_NUMBERS, threshold: float = 0.75
) -> DataFrame:
    """Columns with an earlier column whose absolute correlation reaches ``threshold``.

    ``partner`` is the earliest such column in ``columns``; the input is the small pair table
    of :func:`summary_correlations`.
    """
    order = F.array(*[F.lit(c) for c in columns])
    pos_a = F.array_position(order, F.col("col_a"))
    pos_b = F.array_position(order, F.col("col_b"))
    strong = correlations.filter((pos_a < pos_b) & (F.abs(F.col("corr")) >= F.lit(threshold))).select(
        "col_a", "col_b", F.abs(F.col("corr")).alias("abs_corr"), pos_a.alias("_pa")
    )
    return strong.groupBy(F.col("col_b").alias("column")).agg(
        F.min_by(F.struct("col_a", "abs_corr"), F.col("_pa")).alias("_p")
    ).select("column", F.col("_p.col_a").alias("partner"), F.col("_p.abs_corr").alias("abs_corr"))


def spend_quintile_profile(summary: DataFrame, k: int = 5) -> DataFrame:
    """Per spend quintile of customers: mean spend, completion rate and blind redemptions.

    Quintiles cut the unique rank by ascending spend (ties by id) without a single-task window.
    Spend's correlations with completion and blind redemption come from one pass over all
    customers and are attached as scalar subqueries.
    """
    banded = rank_bands(
        summary.select("account_id", "total_spend", "completed_any", "n_blind"),
        [F.col("total_spend").asc(), F.col("account_id").asc()],
        k=k,
        band_col="quintile",
    )
    corrs = summary_correlations(summary, ("total_spend", "completed_any", "n_blind"))
    spend = F.col("col_a") == "total_spend"
    corr_completed = corrs.filter(spend & (F.col("col_b") == "completed_any")).select("corr").scalar()
    corr_blind = corrs.filter(spend & (F.col("col_b") == "n_blind")).select("corr").scalar()
    return banded.groupBy("quintile").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("total_spend").alias("mean_spend"),
        F.avg("completed_any").alias("completion_rate"),
        F.avg("n_blind").alias("mean_blind"),
    ).select("*", corr_completed.alias("corr_completed"), corr_blind.alias("corr_blind"))


def amount_distribution(flat: DataFrame, bins: int = 40, trim_p: float = 0.99) -> DataFrame:
    """Histogram of purchase amounts below the exact ``trim_p`` percentile, plus untrimmed stats.

    Each row repeats p99 and the untrimmed mean, median and maximum.
    """
    amounts = flat.filter((F.col("event") == D.TRANSACTION) & F.col("amount").isNotNull()).select("amount")
    stats = amounts.agg(F.avg("amount").alias("mean"), F.max("amount").alias("max"))
    p99, median = (F.lit(x).cast("double") for x in percentiles(amounts, "amount", (trim_p, 0.5)))
    trimmed = amounts.filter(F.col("amount") < p99)
    hist = age_histogram(trimmed, bins=bins, col="amount").filter(F.col("bin").isNotNull())
    return hist.select(
        "bin",
        "lo",
        "hi",
        "n",
        p99.alias("p99"),
        stats.select("mean").scalar().alias("mean"),
        median.alias("median"),
        stats.select("max").scalar().alias("max"),
    )


def age_density_by_gender(profiles: DataFrame, grid: Sequence[float] = tuple(float(x) for x in range(10, 121))) -> DataFrame:
    """Gaussian kernel density of age per gender on a fixed grid, Scott-style bandwidth.

    ``b = s * n^(-1/5)`` with ``s`` the sample standard deviation; genders with fewer than two
    ages or a constant age are left out. Ages are first counted per gender and distinct age,
    so the grid is spread over at most (genders x distinct ages) rows, never over profiles.
    """
    ages = profiles.filter(F.col("age").isNotNull()).select("gender", "age")
    counts = ages.groupBy("gender", "age").agg(F.count(F.lit(1)).alias("c"))
    stats = (
        ages.groupBy("gender")
        .agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("age").alias("s"))
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .select("gender", "n", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("b"))
    )
    z = (F.col("x") - F.col("age")) / F.col("b")
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit((2.0 * 3.141592653589793) ** 0.5)
    spread = counts.join(stats, "gender").select(
        "gender", "age", "c", "n", "b", F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("x")
    )
    return spread.groupBy("gender", "x", "n", "b").agg(F.sum(F.col("c") * phi).alias("_k")).select(
        "gender", "x", (F.col("_k") / (F.col("n") * F.col("b"))).alias("density")
    )


def segment_profile(summary: DataFrame, column: str, bins: int = 5) -> DataFrame:
    """Size and mean behaviour of the segments that one column of the customer summary makes.

    A number with more than ``bins`` different values is cut at its exact quantiles into bins from 0 on; equal values
    share a bin, so ties can leave fewer of them, and missing is -1. Text and numbers with few values make one
    segment for each value. The range is that of the values found.
    """
    value = F.col(column)
    segment = value.cast("string")
    if summary.schema[column].dataType.typeName() != "string":
        if summary.select(value).where(value.isNotNull()).distinct().limit(bins + 1).count() > bins:
            edges = quantile_edges(summary.select(F.lit(column).alias("feature"), value.cast("double").alias("value")), bins).first()["edges"]
            segment = sum(((value >= edge).cast("int") for edge in edges), F.when(value.isNotNull(), F.lit(0))).cast("string")
        segment = F.coalesce(segment, F.lit("-1"))
    return summary.groupBy(F.lit(column).alias("column"), segment.alias("segment")).agg(
        F.min(value).cast("string").alias("lowest"),
        F.max(value).cast("string").alias("highest"),
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("total_spend").alias("mean_spend"),
        F.avg("avg_ticket").alias("mean_ticket"),
        F.avg("n_transactions").alias("mean_transactions"),
    )
