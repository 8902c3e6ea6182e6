"""Treatment-effect estimators over the panel: pooled, per wave, per type, per horizon, per stratum.

Bootstrap intervals use the Poisson bootstrap: every resampled unit (a row, or a customer for
the clustered version) gets an independent Poisson(1) weight in each replicate, drawn from a
seeded hash of (seed, replicate, unit). This needs no index drawing on the driver: units and
replicates are spread over tasks, each task sums weighted values per replicate with partial
aggregation, and only (replicate x arm) sums cross the shuffle. The same seed gives the same
interval on any partitioning, and the replicate distribution matches resampling with
replacement up to the usual bootstrap approximation (Hanley and MacGibbon, 2006).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.functions.columns import hash_uniform, poisson_one, ratio
from offerlift.operators.ordering import percentiles

Y = f"y_net_h{D.TARGET_HORIZON}"


def comparison_pool(panel: DataFrame, isolated: bool = True) -> DataFrame:
    """Treated rows (without a live earlier offer when ``isolated``) plus clean controls."""
    treated = (F.col("W") == 1) & (F.col("n_active_offers") == 0) if isolated else F.col("W") == 1
    return panel.filter(treated | (F.col("control_clean") == 1))


def _arm_means(y: str):
    return [
        F.count_if(F.col("W") == 1).alias("n_treated"),
        F.count_if(F.col("W") == 0).alias("n_control"),
        F.avg(F.when(F.col("W") == 1, F.col(y))).alias("mean_treated"),
        F.avg(F.when(F.col("W") == 0, F.col(y))).alias("mean_control"),
    ]


def ate_pooled(pool: DataFrame, y: str = Y) -> DataFrame:
    """Treated mean minus control mean over all waves, unweighted; NULL if an arm is empty."""
    return pool.agg(*_arm_means(y)).withColumn("ate", F.col("mean_treated") - F.col("mean_control"))


# ----------------------------------------------------------------------------------------------
# Replicate weights
# ----------------------------------------------------------------------------------------------


def unit_group(unit: Column) -> Column:
    """One of a fixed number of groups for each unit that is resampled.

    Units are summed per group before they meet the replicates, so the cost of resampling stops growing
    with the data. Groups are random, so weighting whole groups spreads the estimate as weighting units does.
    """
    return F.pmod(F.xxhash64(unit), F.lit(D.BOOTSTRAP_GROUPS))


def replicate_weights(df: DataFrame, unit: Column, n: int, seed: int) -> DataFrame:
    """``df`` with one row per replicate ``rep`` in 1..n and the unit's Poisson(1) weight ``rw``.

    Rows of one unit share its weight in a replicate; rows with weight 0 are dropped since
    they add nothing to any sum.
    """
    keyed = df.withColumn("_unit", F.xxhash64(unit))
    reps = keyed.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(n)))).alias("rep"))
    weighted = reps.withColumn("rw", poisson_one(hash_uniform(F.lit(int(seed)), F.col("rep"), F.col("_unit"))))
    return weighted.filter(F.col("rw") > 0).drop("_unit")


def _percentiles(diff: Column) -> list[Column]:
    q = F.percentile(diff, F.array(F.lit(0.025), F.lit(0.975)))
    return [q[0].alias("ci_lo"), q[1].alias("ci_hi")]


def bootstrap_ci(pool: DataFrame, y: str = Y, n: int = D.BOOTSTRAP_REPLICATES, seed: int = D.BOOTSTRAP_SEED) -> DataFrame:
    """95% interval of the pooled difference in means, resampling rows within each arm.

    Replicates in which an arm drew no row are dropped; ``n_replicates`` counts those kept.
    """
    sums = _unit_sums(pool, y, F.struct("account_id", "wave"), F.col("W"))
    w = replicate_weights(sums, F.struct("unit", "label"), n, seed)
    per_rep = w.groupBy("rep").agg(*_arm_sums())
    diffs = per_rep.filter((F.col("nt") > 0) & (F.col("nc") > 0)).select(
        (ratio(F.col("st"), F.col("nt")) - ratio(F.col("sc"), F.col("nc"))).alias("diff")
    )
    interval = diffs.agg(*_percentiles(F.col("diff")), F.count(F.lit(1)).alias("n_replicates"))
    ate = ate_pooled(pool, y).select(F.max("ate")).scalar()
    return interval.select(ate.alias("ate"), "ci_lo", "ci_hi", "n_replicates")


def _unit_sums(pool: DataFrame, y: str, unit: Column, label: Column) -> DataFrame:
    """Per group of units and label: sum of y and rows (the pre-aggregation before resampling)."""
    return pool.groupBy(unit_group(unit).alias("unit"), label.alias("label")).agg(
        F.sum(F.col(y)).alias("s"), F.count(F.lit(1)).alias("c")
    )


def _arm_sums() -> list[Column]:
    """Weighted sum of y and rows of the treated (``st``, ``nt``) and of the controls (``sc``, ``nc``)."""
    return [
        F.sum(F.when(F.col("label") == arm, F.col("rw") * F.col(value))).alias(name)
        for name, arm, value in (("st", 1, "s"), ("nt", 1, "c"), ("sc", 0, "s"), ("nc", 0, "c"))
    ]


def cluster_bootstrap_ci(
    pool: DataFrame, y: str = Y, n: int = D.BOOTSTRAP_REPLICATES, seed: int = D.BOOTSTRAP_SEED
) -> DataFrame:
    """95% interval of the pooled difference, resampling customers with all their rows.

    Each replicate difference is sum of treated y / max(1, treated rows) minus the same for
    controls, both over the drawn customers.
    """
    sums = _unit_sums(pool, y, F.col("account_id"), F.col("W"))
    w = replicate_weights(sums, F.col("unit"), n, seed)
    per_rep = w.groupBy("rep").agg(*_arm_sums())
    diff = F.coalesce(F.col("st"), F.lit(0.0)) / F.greatest(F.lit(1), F.coalesce(F.col("nt"), F.lit(0))) - F.coalesce(
        F.col("sc"), F.lit(0.0)
    ) / F.greatest(F.lit(1), F.coalesce(F.col("nc"), F.lit(0)))
    interval = per_rep.agg(*_percentiles(diff))
    ate = ate_pooled(pool, y).select(F.max("ate")).scalar()
    n_customers = pool.select(F.count_distinct("account_id")).scalar()
    return interval.select(ate.alias("ate"), "ci_lo", "ci_hi", n_customers.alias("n_customers"))


# ----------------------------------------------------------------------------------------------
# Effects by wave, type and horizon
# ----------------------------------------------------------------------------------------------


def ate_by_wave(
    panel: DataFrame, y: str = Y, min_n: int = 50, n: int = D.BOOTSTRAP_REPLICATES, seed: int = D.BOOTSTRAP_SEED
) -> DataFrame:
    """Per wave: all treated and isolated treated against that wave's clean controls.

    No estimate (NULL effect and bounds) when either side has fewer than ``min_n`` rows.
    Intervals resample rows within each arm, one replicate set per wave.
    """
    rows = panel.filter((F.col("W") == 1) | (F.col("control_clean") == 1)).select(
        "wave",
        "account_id",
        F.col(y).alias("y"),
        (F.col("W") == 1).alias("t_all"),
        ((F.col("W") == 1) & (F.col("n_active_offers") == 0)).alias("t_iso"),
        (F.col("control_clean") == 1).alias("ctl"),
    )
    exact = rows.groupBy("wave").agg(
        F.count_if("t_all").alias("n_all"),
        F.count_if("t_iso").alias("n_iso"),
        F.count_if("ctl").alias("n_ctl"),
        F.avg(F.when(F.col("t_all"), F.col("y"))).alias("m_all"),
        F.avg(F.when(F.col("t_iso"), F.col("y"))).alias("m_iso"),
        F.avg(F.when(F.col("ctl"), F.col("y"))).alias("m_ctl"),
    )
    sums = rows.groupBy("wave", "ctl", unit_group(F.struct("account_id", "wave")).alias("unit")).agg(
        *[F.sum(F.when(F.col(flag), F.col("y"))).alias(f"s_{flag}") for flag in ("t_all", "t_iso", "ctl")],
        *[F.count_if(flag).alias(f"n_{flag}") for flag in ("t_all", "t_iso", "ctl")],
    )
    w = replicate_weights(sums, F.struct("wave", "ctl", "unit"), n, seed)

    def mean(flag):
        return ratio(F.sum(F.col("rw") * F.col(f"s_{flag}")), F.sum(F.col("rw") * F.col(f"n_{flag}")))

    per_rep = w.groupBy("wave", "rep").agg(mean("t_all").alias("a"), mean("t_iso").alias("i"), mean("ctl").alias("c"))
    qs = F.array(F.lit(0.025), F.lit(0.975))
    bounds = per_rep.groupBy("wave").agg(
        F.percentile(F.col("a") - F.col("c"), qs).alias("q_all"),
        F.percentile(F.col("i") - F.col("c"), qs).alias("q_iso"),
    )
    both = exact.join(bounds, "wave", "left")
    groups = F.array(
        F.struct(F.lit("all").alias("group"), F.col("n_all").alias("n_treated"), F.col("m_all").alias("m"), F.col("q_all").alias("q")),
        F.struct(F.lit("isolated").alias("group"), F.col("n_iso").alias("n_treated"), F.col("m_iso").alias("m"), F.col("q_iso").alias("q")),
    )
    long = both.select("wave", "n_ctl", "m_ctl", F.explode(groups).alias("g"))
    ok = (F.col("g.n_treated") >= min_n) & (F.col("n_ctl") >= min_n)
    return long.select(
        "wave",
        F.col("g.group").alias("group"),
        F.col("g.n_treated").alias("n_treated"),
        F.col("n_ctl").alias("n_control"),
        F.when(ok, F.col("g.m") - F.col("m_ctl")).alias("ate"),
        F.when(ok, F.col("g.q").getItem(0)).alias("ci_lo"),
        F.when(ok, F.col("g.q").getItem(1)).alias("ci_hi"),
    )


CONTROL_LABEL = "__control__"


def ate_by_type(pool: DataFrame, y: str = Y, n: int = D.BOOTSTRAP_REPLICATES, seed: int = D.BOOTSTRAP_SEED) -> DataFrame:
    """Each offer type against the one shared control pool, ranked by effect (1 = largest).

    Intervals resample customers: a drawn customer brings all their rows, treated and
    control, so one draw serves both arms.
    """
    control = pool.filter(F.col("W") == 0).select(F.avg(F.col(y))).scalar()
    treated = pool.filter(F.col("W") == 1).groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("n_treated"), F.avg(F.col(y)).alias("mean_treated")
    )
    exact = treated.withColumn("mean_control", control).withColumn("ate", F.col("mean_treated") - F.col("mean_control"))

    label = F.when(F.col("W") == 1, F.col("offer_type")).otherwise(F.lit(CONTROL_LABEL))
    sums = _unit_sums(pool, y, F.col("account_id"), label)
    w = replicate_weights(sums, F.col("unit"), n, seed)
    per_rep = w.groupBy("rep", "label").agg(
        F.sum(F.col("rw") * F.col("s")).alias("s"), F.sum(F.col("rw") * F.col("c")).alias("c")
    )
    mean = F.col("s") / F.greatest(F.lit(1), F.col("c"))
    ctl = per_rep.filter(F.col("label") == CONTROL_LABEL).select("rep", mean.alias("mc"))
    typ = per_rep.filter(F.col("label") != CONTROL_LABEL).select("rep", F.col("label").alias("offer_type"), mean.alias("mt"))
    # A replicate that drew no control customer has a control mean of 0 (denominator at least 1).
    diffs = typ.join(ctl, "rep", "left").select("offer_type", (F.col("mt") - F.coalesce(F.col("mc"), F.lit(0.0))).alias("d"))
    bounds = diffs.groupBy("offer_type").agg(*_percentiles(F.col("d")))
    ranked = exact.join(bounds, "offer_type", "left")
    rank = ranked.select(
        "offer_type",
        F.rank().over(_whole_table_by(F.col("ate").desc())).alias("rank"),
    )
    return ranked.join(rank, "offer_type").select(
        "offer_type", "n_treated", "mean_treated", "mean_control", "ate", F.col("rank").cast("int"), "ci_lo", "ci_hi"
    )


def _whole_table_by(*order: Column):
    """Ordering over a small aggregate (one row per offer type), where one partition is fine."""
    return Window.orderBy(*order)


def horizon_sensitivity(pool: DataFrame, horizons: Sequence[int] = D.HORIZONS) -> DataFrame:
    """Per horizon: control and treated means of spend net of the full reward, effect, lift, type ranking."""
    per_h = F.array(
        *[F.struct(F.lit(int(h)).alias("horizon"), (F.col(f"spend_h{h}") - F.col("reward_paid")).alias("y")) for h in horizons]
    )
    long = pool.select("W", "offer_type", F.explode(per_h).alias("x")).select("W", "offer_type", "x.horizon", "x.y")
    arms = long.groupBy("horizon").agg(
        F.avg(F.when(F.col("W") == 0, F.col("y"))).alias("mean_control"),
        F.avg(F.when(F.col("W") == 1, F.col("y"))).alias("mean_treated"),
    )
    types = long.filter(F.col("W") == 1).groupBy("horizon", "offer_type").agg(F.avg("y").alias("mt"))
    typed = types.join(arms.select("horizon", "mean_control"), "horizon").select(
        "horizon", "offer_type", (F.col("mt") - F.col("mean_control")).alias("ate_type")
    )
    ranking = typed.groupBy("horizon").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct((-F.col("ate_type")).alias("k"), F.col("offer_type").alias("t")))),
                lambda s: s.getField("t"),
            ),
            " > ",
        ).alias("type_ranking")
    )
    out = arms.withColumn("ate", F.col("mean_treated") - F.col("mean_control")).withColumn(
        "lift_pct", F.when(F.col("mean_control") != 0, F.lit(100.0) * F.col("ate") / F.col("mean_control"))
    )
    return out.join(ranking, "horizon", "left").select(
        F.col("horizon").cast("int"), "mean_control", "mean_treated", "ate", "lift_pct", "type_ranking"
    )


def interval_overlap(by_type: DataFrame) -> DataFrame:
    """With types in ascending effect, whether each interval's top exceeds the next one's bottom."""
    w = _whole_table_by(F.col("ate").asc(), F.col("offer_type").asc())
    seq = by_type.select(
        "offer_type",
        "ate",
        F.lead("offer_type").over(w).alias("next_type"),
        (F.col("ci_hi") > F.lead("ci_lo").over(w)).alias("overlaps_next"),
    )
    any_overlap = seq.select(F.coalesce(F.bool_or("overlaps_next"), F.lit(False))).scalar()
    return seq.withColumn("any_overlap", any_overlap)


def mix_shift_gain(pool: DataFrame, to_type: str = "discount", y: str = Y) -> DataFrame:
    """Gain from sending only ``to_type``: its effect over the pooled effect, minus 1."""
    stats = pool.agg(
        F.avg(F.when(F.col("W") == 1, F.col(y))).alias("mt"),
        F.avg(F.when((F.col("W") == 1) & (F.col("offer_type") == to_type), F.col(y))).alias("mtype"),
        F.avg(F.when(F.col("W") == 0, F.col(y))).alias("mc"),
    )
    return stats.select(
        F.lit(to_type).alias("to_type"),
        (F.col("mt") - F.col("mc")).alias("ate_mix"),
        (F.col("mtype") - F.col("mc")).alias("ate_type"),
    ).withColumn("gain", F.when(F.col("ate_mix") != 0, F.col("ate_type") / F.col("ate_mix") - 1))


def spend_strata(pool: DataFrame, col: str = "spend_pre") -> Column:
    """Stratum 0 for no spend, then 1 to 4 by quartiles of positive spend (right-closed).

    The quartiles are exact and found over many tasks.
    """
    q = [F.lit(x).cast("double") for x in percentiles(pool.filter(F.col(col) > 0), col, (0.25, 0.5, 0.75))]
    x = F.col(col)
    return (
        F.when(x == 0, 0)
        .when(x <= q[0], 1)
        .when(x <= q[1], 2)
        .when(x <= q[2], 3)
        .otherwise(4)
        .cast("int")
    )


def stratified_gain(pool: DataFrame, to_type: str = "discount", y: str = Y) -> DataFrame:
    """Per stratum of pre-wave spend: effect of the mix and of ``to_type``, and their difference."""
    s = pool.withColumn("stratum", spend_strata(pool))
    per = s.groupBy("stratum").agg(
        F.count_if(F.col("W") == 1).alias("n_treated"),
        F.count_if((F.col("W") == 1) & (F.col("offer_type") == to_type)).alias("n_type"),
        F.count_if(F.col("W") == 0).alias("n_control"),
        F.avg(F.when(F.col("W") == 1, F.col(y))).alias("mt"),
        F.avg(F.when((F.col("W") == 1) & (F.col("offer_type") == to_type), F.col(y))).alias("mtype"),
        F.avg(F.when(F.col("W") == 0, F.col(y))).alias("mc"),
    )
    per = per.select(
        "stratum",
        "n_treated",
        "n_type",
        "n_control",
        (F.col("mt") - F.col("mc")).alias("ate_mix"),
        (F.col("mtype") - F.col("mc")).alias("ate_type"),
    ).withColumn("diff", F.col("ate_type") - F.col("ate_mix"))
    n_positive = per.select(F.count_if(F.col("diff") > 0)).scalar()
    weighted = per.select(
        ratio(
            F.sum(F.when(F.col("diff").isNotNull(), F.col("n_treated") * F.col("diff"))),
            F.sum(F.when(F.col("diff").isNotNull(), F.col("n_treated"))),
        )
    ).scalar()
    return per.withColumn("n_positive", n_positive).withColumn("weighted_diff", weighted)
