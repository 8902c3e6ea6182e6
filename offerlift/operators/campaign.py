"""Campaign reports: catalogue, event log, funnels, attribution outcomes and control groups.

All are grouped or global aggregates. Per-customer aggregates rely on partial aggregation, so
a customer with a very large share of events is combined on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.functions.columns import event_offer_id, hash_uniform, ratio
from offerlift.session import broadcast_bounded

# ----------------------------------------------------------------------------------------------
# Catalogue
# ----------------------------------------------------------------------------------------------


def channel_presence(raw_offers: DataFrame) -> DataFrame:
    """Offers per channel string as written; an offer listing a channel twice counts once."""
    return (
        raw_offers.select("id", F.explode(F.array_distinct("channels")).alias("channel"))
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n_offers"))
    )


def offer_economics(offers: DataFrame) -> DataFrame:
    """Per offer type: count, mean efficiency (min_value / discount_value) and mean terms."""
    eff = F.when(F.col("discount_value") != 0, F.col("min_value") / F.col("discount_value"))
    return offers.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.avg(eff).alias("mean_efficiency"),
        F.avg("min_value").alias("mean_min_value"),
        F.avg("discount_value").alias("mean_discount_value"),
        F.avg("duration").alias("mean_duration"),
    )


# ----------------------------------------------------------------------------------------------
# Event log
# ----------------------------------------------------------------------------------------------


def event_coverage(raw_events: DataFrame) -> DataFrame:
    """Per event kind: rows, first and last time, distinct customers."""
    return raw_events.groupBy("event").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("time_since_test_start").alias("first_t"),
        F.max("time_since_test_start").alias("last_t"),
        F.count_distinct("account_id").alias("n_customers"),
    )


def daily_events(raw_events: DataFrame) -> DataFrame:
    """Day by kind counts, every day from the first to the last present, zero-filled."""
    day = F.floor("time_since_test_start").cast("long")
    counts = raw_events.groupBy(day.alias("day")).agg(
        F.count_if(F.col("event") == D.RECEIVED).alias("n_received"),
        F.count_if(F.col("event") == D.VIEWED).alias("n_viewed"),
        F.count_if(F.col("event") == D.COMPLETED).alias("n_completed"),
        F.count_if(F.col("event") == D.TRANSACTION).alias("n_transactions"),
    )
    span = counts.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    zero = F.lit(0).cast("long")
    return (
        days.join(counts, "day", "left")
        .select(
            "day",
            *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_received", "n_viewed", "n_completed", "n_transactions")],
        )
        .withColumn("is_send_day", F.col("n_received") > 0)
    )


def _funnel_aggs():
    return [
        F.count_if(F.col("event") == D.RECEIVED).alias("n_received"),
        F.count_if(F.col("event") == D.VIEWED).alias("n_viewed"),
        F.count_if(F.col("event") == D.COMPLETED).alias("n_completed"),
    ]


def _funnel_rates(df: DataFrame) -> DataFrame:
    return df.withColumn("view_rate", ratio(F.col("n_viewed"), F.col("n_received"))).withColumn(
        "completion_rate", ratio(F.col("n_completed"), F.col("n_received"))
    )


def offer_funnel(flat: DataFrame) -> DataFrame:
    """Raw received, viewed and completed rows, and both rates over received."""
    return _funnel_rates(flat.agg(*_funnel_aggs()))


def funnel_by_type(flat: DataFrame, offers: DataFrame) -> DataFrame:
    """The funnel per catalogue offer type; events of unknown offers are left out."""
    catalogue = broadcast_bounded(offers.select("offer_id", "offer_type"), D.MAX_CATALOGUE_ROWS)
    per_type = (
        flat.filter(F.col("event").isin(D.RECEIVED, D.VIEWED, D.COMPLETED))
        .join(catalogue, "offer_id")
        .groupBy("offer_type")
        .agg(*_funnel_aggs())
    )
    types = offers.select("offer_type").distinct()
    zero = F.lit(0).cast("long")
    filled = types.join(per_type, "offer_type", "left").select(
        "offer_type", *[F.coalesce(F.col(c), zero).alias(c) for c in ("n_received", "n_viewed", "n_completed")]
    )
    return _funnel_rates(filled)


def event_issues(raw_events: DataFrame, offers: DataFrame) -> DataFrame:
    """Raw rows tagged with their data problems (see :func:`event_validation`).

    One row per group of identical raw rows: the raw columns, ``offer_id``, the number of
    copies ``n`` and boolean flags ``unknown_offer``, ``empty_offer_id``, ``missing_amount`` and
    ``unknown_kind``.
    """
    known = broadcast_bounded(offers.select(F.col("offer_id").alias("_known")), D.MAX_CATALOGUE_ROWS)
    tagged = raw_events.withColumn("offer_id", event_offer_id("value"))
    with_known = tagged.join(known, tagged["offer_id"] == known["_known"], "left")
    # Identical rows are counted per group; each group is one key, reduced map-side.
    grouped = with_known.groupBy("account_id", "event", "value", "time_since_test_start", "offer_id", "_known").agg(
        F.count(F.lit(1)).alias("n")
    )
    is_offer_event = F.col("event").isin(D.RECEIVED, D.VIEWED, D.COMPLETED)
    return grouped.select(
        "*",
        (is_offer_event & F.col("_known").isNull()).alias("unknown_offer"),
        (F.col("value").getField("offer id") == "").alias("empty_offer_id"),
        ((F.col("event") == D.TRANSACTION) & F.col("value").getField("amount").isNull()).alias("missing_amount"),
        (~F.col("event").isin(*D.EVENT_KINDS)).alias("unknown_kind"),
    )


def event_validation(raw_events: DataFrame, offers: DataFrame) -> DataFrame:
    """Rows per event kind and data problem that later jobs silently drop or double count.

    Issues: ``unknown_offer``, ``empty_offer_id``, ``repeated_row`` (copies beyond the first of
    identical rows), ``missing_amount``, ``unknown_kind``; ``ok`` counts rows with none. A row
    can count under several issues.
    """
    g = event_issues(raw_events, offers)
    flags = ("unknown_offer", "empty_offer_id", "missing_amount", "unknown_kind")
    any_flag = F.coalesce(F.col("unknown_offer"), F.lit(False))
    for f in flags[1:]:
        any_flag = any_flag | F.coalesce(F.col(f), F.lit(False))
    per_kind = g.groupBy("event").agg(
        *[F.sum(F.when(F.col(f), F.col("n")).otherwise(0)).alias(f) for f in flags],
        F.sum(F.col("n") - 1).alias("repeated_row"),
        # A row is 'ok' when it has no problem; the first of identical copies can still be ok.
        F.sum(F.when(~any_flag, F.lit(1)).otherwise(0)).alias("ok"),
    )
    issues = list(flags) + ["repeated_row", "ok"]
    long = per_kind.select(
        "event",
        F.explode(F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).cast("long").alias("n")) for i in issues])).alias("x"),
    ).select("event", "x.issue", "x.n")
    return long.filter(F.col("n") > 0)


def quarantine_rows(raw_events: DataFrame, offers: DataFrame) -> DataFrame:
    """Raw rows with an unknown offer or an unknown event kind, every copy kept."""
    g = event_issues(raw_events, offers).filter(F.col("unknown_offer") | F.col("unknown_kind"))
    return g.select(
        "account_id", "event", "value", "time_since_test_start", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_c")
    ).drop("_c")


# ----------------------------------------------------------------------------------------------
# Attribution outcomes
# ----------------------------------------------------------------------------------------------


def redemption_order(attribution: DataFrame, types: Sequence[str] = ("bogo", "discount")) -> DataFrame:
    """Completions after a view, never viewed, or viewed later; per type and for all, as shares."""
    sends = attribution.filter(F.col("offer_type").isin(*types))
    aggs = [
        F.count(F.lit(1)).alias("n_sends"),
        F.sum("completed").cast("long").alias("n_completed"),
        F.sum("view_before_comp").cast("long").alias("n_after_view"),
        F.count_if((F.col("completed") == 1) & F.col("first_view").isNull()).alias("n_never_viewed"),
        F.count_if((F.col("completed") == 1) & (F.col("first_view") > F.col("first_comp"))).alias("n_viewed_later"),
    ]
    per_type = sends.groupBy("offer_type").agg(*aggs)
    overall = sends.agg(*aggs).select(F.lit("all").alias("offer_type"), "*")
    both = per_type.unionByName(overall)
    out = both
    for short, col in (("after_view", "n_after_view"), ("never_viewed", "n_never_viewed"), ("viewed_later", "n_viewed_later")):
        out = out.withColumn(f"{short}_sends", ratio(F.col(col), F.col("n_sends")))
    for short, col in (("after_view", "n_after_view"), ("never_viewed", "n_never_viewed"), ("viewed_later", "n_viewed_later")):
        out = out.withColumn(f"{short}_comps", ratio(F.col(col), F.col("n_completed")))
    return out


SEND_OUTCOMES = ("viewed_and_used", "used_unseen", "seen_later", "viewed_only", "neither")


def send_outcome_mix(attribution: DataFrame, types: Sequence[str] = ("bogo", "discount")) -> DataFrame:
    """Share of sends in five exclusive outcomes; all five rows are returned, even when empty."""
    outcome = (
        F.when(F.col("view_before_comp") == 1, "viewed_and_used")
        .when((F.col("completed") == 1) & F.col("first_view").isNull(), "used_unseen")
        .when(F.col("completed") == 1, "seen_later")
        .when(F.col("viewed") == 1, "viewed_only")
        .otherwise("neither")
    )
    sends = attribution.filter(F.col("offer_type").isin(*types))
    counts = sends.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(outcome == o).alias(o) for o in SEND_OUTCOMES],
    )
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).alias("n")) for o in SEND_OUTCOMES])).alias("x"),
        "_total",
    ).select("x.outcome", "x.n", ratio(F.col("x.n"), F.col("_total")).alias("share"))


def attribution_rates(attribution: DataFrame, no_response_types: Sequence[str] = ("informational",)) -> DataFrame:
    """Per offer type: view, completion and response rates, and view-then-buy for informational."""
    info = F.col("offer_type").isin(*no_response_types)
    return attribution.groupBy("offer_type").agg(
        F.count(F.lit(1)).alias("n_sends"),
        F.avg("viewed").alias("view_rate"),
        F.avg("completed").alias("comp_rate"),
        F.when(~info, F.avg("view_before_comp")).alias("response_rate"),
        F.when(info, F.avg(((F.col("viewed") == 1) & (F.col("n_tx_after_view") > 0)).cast("int"))).alias(
            "view_then_buy_rate"
        ),
    )


# ----------------------------------------------------------------------------------------------
# Arms and control groups
# ----------------------------------------------------------------------------------------------


def arm_summary(panel: DataFrame) -> DataFrame:
    """Per arm: rows, rows with a response target, mean response, mean 7-day spend."""
    return panel.groupBy("W").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("y_response").alias("n_with_target"),
        F.avg("y_response").alias("mean_response"),
        F.avg("spend_h7").alias("mean_spend_h7"),
    )


def balance_check(panel: DataFrame, wave: float = 17.0) -> DataFrame:
    """All treated rows against clean controls at one wave, on pre-wave behaviour and profile."""
    rows = panel.filter((F.col("wave") == F.lit(float(wave))) & ((F.col("W") == 1) | (F.col("control_clean") == 1)))
    return rows.groupBy("W").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("spend_pre").alias("mean_spend_pre"),
        F.avg("n_tx_pre").alias("mean_n_tx_pre"),
        F.avg("age").alias("mean_age"),
        F.avg("incomplete_profile").alias("incomplete_rate"),
    )


def wave_cohorts(panel: DataFrame) -> DataFrame:
    """Per wave: treated, untreated and clean-control rows and the clean share of the base."""
    out = panel.groupBy("wave").agg(
        F.count_if(F.col("W") == 1).alias("n_treated"),
        F.count_if(F.col("W") == 0).alias("n_untreated"),
        F.count_if(F.col("control_clean") == 1).alias("n_clean_control"),
    )
    return out.withColumn("clean_share", ratio(F.col("n_clean_control"), F.col("n_treated") + F.col("n_untreated")))


def clean_control_members(cells: DataFrame) -> DataFrame:
    """Per wave, everyone minus that wave's recipients minus holders of a live earlier send."""
    return cells.where("n_sends = 0 AND n_active_offers = 0").select("wave", "account_id")


def send_level_effects(attribution: DataFrame, cells: DataFrame) -> DataFrame:
    """Per send, its outcome next to the mean spend of the customers that its wave left alone.

    ``cells`` has one row per customer and wave with the offers sent then, those still live and the spend over the
    next 7 days; customers without purchases count as 0. A wave without controls gives no mean and no effect.
    """
    controls = cells.where("n_sends = 0 AND n_active_offers = 0").groupBy("wave").agg(
        F.count(F.lit(1)).alias("n_control"), F.avg("spend_h7").alias("control_mean")
    )
    # One row per wave.
    sent = attribution.join(F.broadcast(controls), "wave", "left")
    filled = sent.withColumns(
        {"n_control": F.coalesce("n_control", F.lit(0)).cast("long"), "net_spend": F.col("spend_h7") - F.col("reward_paid")}
    )
    return filled.select(
        "account_id", "offer_id", "wave", "offer_type", "n_active_offers", "viewed", "completed", "view_before_comp",
        "reward_paid", "spend_h7", "net_spend", "n_control", "control_mean",
        (F.col("net_spend") - F.col("control_mean")).alias("effect"),
    )


def ever_control_count(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct customers who were a clean control in at least one wave, and their share."""
    n_customers = members.select(F.count_distinct("account_id")).scalar()
    return profiles.agg(F.count(F.lit(1)).alias("n_profiles")).select(
        n_customers.alias("n_customers"), "n_profiles", ratio(n_customers, F.col("n_profiles")).alias("share")
    )


def customer_summary(profiles: DataFrame, flat: DataFrame, attribution: DataFrame) -> DataFrame:
    """Whole-period behaviour per customer, customers without events included (missing is 0)."""
    is_tx = F.col("event") == D.TRANSACTION
    per_customer = flat.groupBy("account_id").agg(
        F.count_if(is_tx).alias("n_transactions"),
        F.sum(F.when(is_tx, F.col("amount"))).alias("total_spend"),
        F.avg(F.when(is_tx, F.col("amount"))).alias("avg_ticket"),
        F.count_if(F.col("event") == D.COMPLETED).alias("n_completed"),
    )
    blind = (
        attribution.filter(
            F.col("first_comp").isNotNull() & (F.col("first_view").isNull() | (F.col("first_view") > F.col("first_comp")))
        )
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_blind"))
    )
    out = profiles.select("account_id", "gender", "incomplete_profile").join(per_customer, "account_id", "left").join(
        blind, "account_id", "left"
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "account_id",
        "gender",
        "incomplete_profile",
        F.coalesce("n_transactions", zero).alias("n_transactions"),
        F.coalesce("total_spend", F.lit(0.0)).alias("total_spend"),
        F.coalesce("avg_ticket", F.lit(0.0)).alias("avg_ticket"),
        F.coalesce("n_completed", zero).alias("n_completed"),
        (F.coalesce("n_completed", zero) > 0).cast("int").alias("completed_any"),
        F.coalesce("n_blind", zero).alias("n_blind"),
    )


def sample_customers(panel: DataFrame, wave: float, w: int, n: int, seed: int) -> DataFrame:
    """A reproducible sample of ``n`` customers of one arm at one wave.

    Candidates are ranked by a seeded hash of their id and the first ``n`` are kept; the
    same seed and data give the same rows and every candidate can be drawn. Only the top
    ``n`` leave each task (a top-k, not a full sort).
    """
    cands = panel.filter((F.col("wave") == F.lit(float(wave))) & (F.col("W") == F.lit(int(w))))
    keyed = cands.select("account_id", "wave", "W", "offer_id", hash_uniform(F.lit(int(seed)), F.col("account_id")).alias("_u"))
    return keyed.orderBy("_u", "account_id").limit(int(n)).drop("_u")
