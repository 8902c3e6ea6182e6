"""Cleaning of the three raw inputs: catalogue, profiles and event log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.functions.columns import event_offer_id


def encode_channels(offers: DataFrame, channels: Sequence[str] = D.KNOWN_CHANNELS) -> DataFrame:
    """Cleaned catalogue: ``id`` renamed ``offer_id`` and one 0/1 flag per known channel.

    ``n_channels`` sums the flags, so a channel outside the known list is not counted and a
    channel listed twice counts once.
    """
    flags = [F.array_contains(F.col("channels"), F.lit(c)).cast("int").alias(f"ch_{c}") for c in channels]
    out = offers.select(
        F.col("id").alias("offer_id"),
        "offer_type",
        "min_value",
        "discount_value",
        "duration",
        *flags,
    )
    total = None
    for c in channels:
        total = F.col(f"ch_{c}") if total is None else total + F.col(f"ch_{c}")
    return out.withColumn("n_channels", total.cast("int"))


def parse_yyyymmdd(col: str = "registered_on"):
    """A YYYYMMDD number as a date; NULL when it is not a real calendar date."""
    text = F.col(col).cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def clean_profiles(profiles: DataFrame, sentinel: float = D.AGE_SENTINEL) -> DataFrame:
    """Cleaned profiles with ``account_id``, parsed dates and account age.

    Age ``sentinel`` marks an incomplete profile: the flag is set and the age becomes NULL.
    A NULL gender becomes ``unknown``. ``account_age_days`` counts days from registration to
    the latest valid registration in the table; it comes from a one-row aggregate that Spark
    runs as a scalar subquery, so nothing is collected to the driver.
    """
    base = profiles.select(
        F.col("id").alias("account_id"),
        F.coalesce(F.col("gender"), F.lit(D.UNKNOWN_GENDER)).alias("gender"),
        F.when(F.col("age") == F.lit(sentinel), F.lit(None).cast("double")).otherwise(F.col("age")).alias("age"),
        "credit_card_limit",
        (F.col("age") == F.lit(sentinel)).cast("int").alias("incomplete_profile"),
        parse_yyyymmdd().alias("registered_on"),
    )
    latest = base.select(F.max("registered_on")).scalar()
    return base.withColumn("account_age_days", F.datediff(latest, F.col("registered_on")).cast("int"))


def flatten_payload(events: DataFrame) -> DataFrame:
    """One flat row per raw event: account_id, event, offer_id, amount, reward, t.

    Every input row is kept, exact repeats and unknown offers included.
    """
    return events.select(
        "account_id",
        "event",
        event_offer_id("value").alias("offer_id"),
        F.col("value").getField("amount").alias("amount"),
        F.col("value").getField("reward").alias("reward"),
        F.col("time_since_test_start").alias("t"),
    )


def split_events(flat: DataFrame) -> dict[str, DataFrame]:
    """The flat log split by kind: received, viewed, completed and transaction relations."""
    return {
        "received": flat.filter(F.col("event") == D.RECEIVED).select("account_id", "offer_id", "t"),
        "viewed": flat.filter(F.col("event") == D.VIEWED).select("account_id", "offer_id", "t"),
        "completed": flat.filter(F.col("event") == D.COMPLETED).select("account_id", "offer_id", "reward", "t"),
        "transaction": flat.filter(F.col("event") == D.TRANSACTION).select("account_id", "amount", "t"),
    }
