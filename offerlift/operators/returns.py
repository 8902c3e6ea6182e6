"""What offers earned, from single sends next to customers who were sent nothing.

``sent`` is one row per send with its offer, wave, ``n_active_offers`` (earlier offers still live), ``reward_paid``,
``view_before_comp`` and ``net_spend``; ``unsent`` one row per customer and wave without a send, with
``n_active_offers`` and ``spend_h7``. Customers who hold no live offer are the clean comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVERY_TYPE = "all"
# Sum of the normal quantiles for a two-sided test at 5 % that finds a true effect in 80 % of cases.
TEST_Z = 2.801585


def unsent_rows(cells: DataFrame) -> DataFrame:
    """Customers and waves without a send, with the offers still live and the spend over the next days."""
    return cells.where("n_sends = 0").select("account_id", "wave", "n_active_offers", "spend_h7")


def offer_profit_report(sent: DataFrame, unsent: DataFrame, offers: DataFrame) -> DataFrame:
    """Coupons paid per offer, the part paid without a view first, and the gain over clean controls.

    The effect is the mean net spend of sends to customers without a live offer, minus the mean spend of all clean
    controls; the net gain applies it to all sends. Offers never sent are kept.
    """
    control = unsent.where("n_active_offers = 0").select(F.avg("spend_h7")).scalar()
    isolated = F.col("n_active_offers") == 0
    totals = sent.groupBy("offer_id").agg(
        F.count(F.lit(1)).alias("n_sends"),
        F.sum("reward_paid").alias("reward_cost"),
        F.sum(F.when(F.col("view_before_comp") == 0, F.col("reward_paid"))).alias("unseen_cost"),
        F.count_if(isolated).alias("n_isolated"),
        F.avg(F.when(isolated, F.col("net_spend"))).alias("mean_sent"),
    )
    filled = offers.select("offer_id", "offer_type").join(totals, "offer_id", "left").fillna(0, ["n_sends", "reward_cost", "unseen_cost", "n_isolated"])
    gained = filled.withColumn("effect", F.col("mean_sent") - control).withColumn("net_gain", F.col("effect") * F.col("n_sends"))
    return gained.select(
        "offer_id",
        "offer_type",
        "n_sends",
        "reward_cost",
        "unseen_cost",
        F.try_divide("unseen_cost", "reward_cost").alias("unseen_share"),
        "n_isolated",
        "effect",
        "net_gain",
        F.try_divide("net_gain", "reward_cost").alias("gain_per_cost"),
    )


def ab_test_plan(
    sent: DataFrame, unsent: DataFrame, offers: DataFrame, profiles: DataFrame, holdout_shares: Sequence[float] = (0.05, 0.1, 0.25, 0.5)
) -> DataFrame:
    """Customers that a test with a held-back group needs to confirm each type's measured effect.

    ``detectable`` is the smallest effect that the present customers could show, and ``enough`` says whether
    they suffice. Without two rows on both sides nothing but ``n_profiles`` is known.
    """
    labelled = lambda rows: rows.select("*", F.explode(F.array(F.col("offer_type"), F.lit(EVERY_TYPE))).alias("label"))
    arms = labelled(sent.where("n_active_offers = 0")).groupBy(F.col("label").alias("offer_type")).agg(
        F.count(F.lit(1)).alias("n_sent"), F.avg("net_spend").alias("mean_sent"), F.stddev_samp("net_spend").alias("sd_sent")
    )
    controls = unsent.where("n_active_offers = 0").agg(
        F.count(F.lit(1)).alias("n_unsent"), F.avg("spend_h7").alias("mean_unsent"), F.stddev_samp("spend_h7").alias("sd_unsent")
    ).first()  # one row of numbers
    types = labelled(offers.select("offer_type")).select(F.col("label").alias("offer_type")).distinct()
    plan = types.join(arms, "offer_type", "left").withColumn("holdout_share", F.explode(F.array(*[F.lit(float(h)) for h in holdout_shares])))
    known = (F.col("n_sent") >= 2) & F.lit(controls["n_unsent"] >= 2)
    of = lambda value: F.when(known, value)
    held = F.col("holdout_share")
    plan = plan.withColumns(
        {
            "effect": of(F.col("mean_sent") - F.lit(controls["mean_unsent"])),
            "sd_sent": of(F.col("sd_sent")),
            "sd_unsent": of(F.lit(controls["sd_unsent"])),
            "n_profiles": profiles.select(F.count(F.lit(1))).scalar(),
        }
    )
    variance = F.col("sd_sent") * F.col("sd_sent") / (1 - held) + F.col("sd_unsent") * F.col("sd_unsent") / held
    plan = plan.withColumn("v", variance).withColumn(
        "n_needed", F.when(F.col("effect") != 0, F.ceil(TEST_Z**2 * F.col("v") / (F.col("effect") * F.col("effect"))))
    )
    return plan.select(
        "offer_type",
        "holdout_share",
        "effect",
        "sd_sent",
        "sd_unsent",
        "n_needed",
        "n_profiles",
        (TEST_Z * F.sqrt(F.col("v") / F.col("n_profiles"))).alias("detectable"),
        F.when(F.col("effect").isNotNull(), F.coalesce(F.col("n_needed") <= F.col("n_profiles"), F.lit(False))).alias("enough"),
    )


def offer_overlap_effects(sent: DataFrame, unsent: DataFrame) -> DataFrame:
    """Effect of one more offer by how many the customer already holds.

    Customers who were sent nothing stand in for those with as many live offers. Only waves with both sides
    count, and the unsent means are weighted as the sends are spread over waves.
    """
    key = ["n_active_offers", "wave"]
    treated = sent.groupBy(*key).agg(F.count(F.lit(1)).alias("n_sent"), F.sum("net_spend").alias("total_sent"))
    others = unsent.groupBy(*key).agg(F.count(F.lit(1)).alias("n_unsent"), F.avg("spend_h7").alias("mean_unsent"))
    both = treated.join(others, key, "left")
    counts = lambda column: F.when(F.col("n_unsent").isNotNull(), F.col(column))
    n_sent = F.sum(counts("n_sent"))
    found = both.groupBy("n_active_offers").agg(
        F.coalesce(n_sent, F.lit(0)).alias("n_sent"),
        F.coalesce(F.sum("n_unsent"), F.lit(0)).alias("n_unsent"),
        (F.sum(counts("total_sent")) / n_sent).alias("mean_sent"),
        (F.sum(F.col("mean_unsent") * F.col("n_sent")) / n_sent).alias("mean_unsent"),
    )
    return found.withColumn("effect", F.col("mean_sent") - F.col("mean_unsent"))
