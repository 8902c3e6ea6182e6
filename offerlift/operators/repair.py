"""Repair of the flattened event log: damaged offer ids, repeated offer events, unusable rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.session import broadcast_bounded

OFFER_EVENTS = (D.RECEIVED, D.VIEWED, D.COMPLETED)
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def plain_id(offer_id: Column) -> Column:
    """An id without surrounding spaces and with A to Z in lower case."""
    return F.translate(F.trim(offer_id), LETTERS, LETTERS.lower())


def judge_events(flat: DataFrame, offers: DataFrame) -> DataFrame:
    """Every event with its repaired ``offer_id``, whether that was ``changed``, and the ``reason`` to set it aside.

    An offer event's id stands if the catalogue holds it as written. Otherwise it becomes the one catalogue
    id that differs only in surrounding spaces and the case of A to Z. An event is set aside if no
    id fits (``unknown_offer``) or several do (``ambiguous_offer``), if it is a purchase without an amount
    (``missing_amount``) or of any other kind (``unknown_kind``). ``raw_offer_id`` is the id as it came.
    """
    known = offers.where("offer_id IS NOT NULL").groupBy(plain_id(F.col("offer_id")).alias("plain")).agg(F.collect_set("offer_id").alias("ids"))
    known = broadcast_bounded(known, D.MAX_CATALOGUE_ROWS)
    is_offer = F.coalesce(F.col("event").isin(*OFFER_EVENTS), F.lit(False))
    joined = flat.withColumn("plain", F.when(is_offer, plain_id(F.col("offer_id")))).join(known, "plain", "left")
    as_written = F.array_contains("ids", F.col("offer_id"))
    repaired = F.when(as_written, F.col("offer_id")).when(F.size("ids") == 1, F.col("ids")[0])
    reason = (
        F.when(is_offer & F.col("ids").isNull(), "unknown_offer")
        .when(is_offer & repaired.isNull(), "ambiguous_offer")
        .when(is_offer, F.lit(None))
        .when(F.coalesce(F.col("event") != D.TRANSACTION, F.lit(True)), "unknown_kind")
        .when(F.col("amount").isNull(), "missing_amount")
    )
    return joined.select(
        "account_id",
        "event",
        F.when(is_offer, repaired).alias("offer_id"),
        "amount",
        "reward",
        "t",
        F.col("offer_id").alias("raw_offer_id"),
        F.coalesce(is_offer & (repaired != F.col("offer_id")), F.lit(False)).alias("changed"),
        reason.alias("reason"),
    )


def repaired_log(judged: DataFrame) -> DataFrame:
    """Events that stay: each offer event once, and every purchase, as equal ones can both be real."""
    kept = judged.where("reason IS NULL").drop("raw_offer_id", "changed", "reason")
    offer_events = kept.where(F.col("event") != D.TRANSACTION).distinct()
    return offer_events.unionByName(kept.where(F.col("event") == D.TRANSACTION))


def set_aside(judged: DataFrame) -> DataFrame:
    """Events that cannot be repaired, as they came, each with its reason."""
    return judged.where("reason IS NOT NULL").select("account_id", "event", F.col("raw_offer_id").alias("offer_id"), "amount", "reward", "t", "reason")


def repair_report(judged: DataFrame, n_kept: int) -> DataFrame:
    """Number of input rows, and how many were repaired, dropped as repeats, set aside and kept."""
    return judged.agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if("changed").alias("n_repaired"),
        (F.count_if(F.col("reason").isNull()) - n_kept).alias("n_repeats_dropped"),
        F.count("reason").alias("n_set_aside"),
        F.lit(n_kept).cast("long").alias("n_kept"),
    )
