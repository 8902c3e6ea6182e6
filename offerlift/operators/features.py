"""Model inputs from the panel: the customer and offer features and how their gaps are filled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.operators import panel as P
from offerlift.session import broadcast_bounded

CUSTOMER_FEATURES = (
    "age_f",
    "gender_M",
    "gender_F",
    "limit_f",
    "incomplete_profile",
    "account_age_days",
    "has_history",
    "n_tx_pre",
    "spend_pre",
    "avg_ticket_pre",
    "active_days_pre",
    "recency_f",
    "n_received_pre",
    "n_viewed_pre",
    "n_completed_pre",
    "view_rate_f",
    "comp_rate_f",
    "n_active_offers",
)

OFFER_FEATURES = (
    "min_value",
    "discount_value",
    "duration",
    "n_channels",
    "ch_web",
    "ch_email",
    "ch_mobile",
    "ch_social",
)


def split_label(train_waves: Sequence[float] = D.TRAIN_WAVES) -> Column:
    """``train`` for the training waves, ``test`` for every other wave."""
    return F.when(F.col("wave").isin(*[float(w) for w in train_waves]), F.lit("train")).otherwise(F.lit("test"))


def train_median_age(panel: DataFrame, train_waves: Sequence[float] = D.TRAIN_WAVES) -> Column:
    """Exact median age over training rows, as a scalar subquery (evaluated once, never collected)."""
    train = panel.filter(F.col("wave").isin(*[float(w) for w in train_waves]))
    return train.select(F.percentile(F.col("age"), F.lit(0.5))).scalar()


def with_model_features(
    panel: DataFrame, train_waves: Sequence[float] = D.TRAIN_WAVES, median_age: Column | None = None
) -> DataFrame:
    """Panel rows with the filled feature columns added.

    Age gaps take ``median_age``, by default that of the training rows, limit 0, recency 30 days and the
    history rates -1. Offer features stay NULL on rows without a send.
    """
    median_age = train_median_age(panel, train_waves) if median_age is None else median_age
    return panel.select(
        "*",
        F.coalesce(F.col("age"), median_age).alias("age_f"),
        (F.col("gender") == "M").cast("int").alias("gender_M"),
        (F.col("gender") == "F").cast("int").alias("gender_F"),
        F.coalesce(F.col("credit_card_limit"), F.lit(D.LIMIT_FILL)).alias("limit_f"),
        F.coalesce(F.col("recency_days"), F.lit(D.RECENCY_FILL)).alias("recency_f"),
        F.coalesce(F.col("view_rate_pre"), F.lit(D.RATE_FILL)).alias("view_rate_f"),
        F.coalesce(F.col("comp_rate_pre"), F.lit(D.RATE_FILL)).alias("comp_rate_f"),
    )


def first_test_wave(waves: Sequence[float], train_waves: Sequence[float] = D.TRAIN_WAVES) -> float:
    """The earliest wave that is not a training wave."""
    test = [w for w in waves if float(w) not in {float(t) for t in train_waves}]
    if not test:
        raise ValueError("there is no test wave")
    return min(test)


def customer_snapshot(features: DataFrame, waves: Sequence[float], train_waves: Sequence[float] = D.TRAIN_WAVES) -> DataFrame:
    """One scoring row per customer: the feature row at the earliest test wave.

    Every customer has a row at every wave, so this is a filter, not a per-customer sort.
    """
    return features.filter(F.col("wave") == F.lit(first_test_wave(waves, train_waves)))


def customers_at(logs: DataFrame, times: Sequence[float]) -> DataFrame:
    """Every customer at every time: the profile, what happened before that time, and offers still live.

    The times need not be waves, and what is sent at them does not matter, so customers can be described on
    any day. :func:`with_model_features` turns the rows into model inputs. The customer's arrays stay in the rows.
    """
    rows = P.customers_at_waves(logs, sorted({float(t) for t in times}))
    return P.with_history(rows).withColumn("n_active_offers", P.active_offers())


def trial_rows(customers: DataFrame, offers: DataFrame, horizon: int = D.TARGET_HORIZON) -> DataFrame:
    """One row per send to a customer and per clean control, with features and net spend after it.

    ``customers`` has one row per customer and wave with all customer features and the customer's arrays. Unlike the
    panel, a customer who gets several offers in one wave has a row for each. ``W`` and ``control_clean`` tell the
    rows apart; ``first_view`` and ``first_comp`` say when the send was answered, and ``spend`` is what was bought
    within ``horizon`` days. Both kinds come out of one pass, so they lie side by side in every partition and a
    model of either kind is fitted on all of the cluster.
    """
    known = F.filter("sends", lambda c: (c["t"] == F.col("wave")) & (F.size(c["ends"]) > 0))
    offered = customers.select("*", F.explode_outer(known).alias("_sent")).withColumn("offer_id", F.col("_sent.offer_id"))
    sent = F.col("offer_id").isNotNull()
    catalogue = broadcast_bounded(offers.select("offer_id", *P.OFFER_COLUMNS), D.MAX_CATALOGUE_ROWS)
    trials = offered.where(sent | (F.col("n_active_offers") == 0)).join(catalogue, "offer_id", "left")
    answered = P.with_attribution(trials.withColumn("t_end", F.col("wave") + F.col("duration")))
    rows = answered.select(
        "account_id",
        "wave",
        *CUSTOMER_FEATURES,
        P.spend_within(horizon).alias("spend"),
        "offer_id",
        "offer_type",
        *OFFER_FEATURES,
        "first_view",
        "first_comp",
        F.when(sent, F.col("view_before_comp")).alias("view_before_comp"),
        "reward_paid",
        sent.cast("int").alias("W"),
        (~sent).cast("int").alias("control_clean"),
    )
    return rows.withColumn(f"y_net_h{horizon}", F.col("spend") - F.col("reward_paid"))
