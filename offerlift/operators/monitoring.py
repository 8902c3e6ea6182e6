"""Reports for a running programme: how features drift and how quickly each channel answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlift import defaults as D
from offerlift.operators.ordering import running_totals
from offerlift.session import materialize


def feature_drift(
    rows: DataFrame, features: Sequence[str], waves: Sequence[float], train_waves: Sequence[float] = D.TRAIN_WAVES
) -> DataFrame:
    """Distance of each feature's distribution in every later wave from that of the training rows.

    The distance is the largest gap between the two shares of rows at or below any value, from 0 (same
    distribution) to 1 (no overlap). Rows are first counted per distinct value; the training
    counts then stand beside those of each wave and both are summed along the values. NULLs are left out, and a
    side without values leaves its mean and the distance NULL.
    """
    trained = {float(w) for w in train_waves}
    later = [float(w) for w in waves if float(w) not in trained]
    if not later:
        raise ValueError("there is no wave after the training waves")
    later_waves = F.array(*[F.lit(w) for w in later])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    is_train = F.col("wave").isin(*trained)
    tall = rows.select(F.when(~is_train, F.col("wave")).alias("side"), F.inline(pairs)).where("value IS NOT NULL")
    counts = materialize(tall.groupBy("side", "feature", "value").agg(F.count(F.lit(1)).alias("n")))
    both = counts.select(
        F.explode(F.when(F.col("side").isNull(), later_waves).otherwise(F.array("side"))).alias("wave"),
        "feature",
        "value",
        F.when(F.col("side").isNull(), F.col("n")).otherwise(0).alias("train"),
        F.when(F.col("side").isNotNull(), F.col("n")).otherwise(0).alias("later"),
    )
    both = both.groupBy("wave", "feature", "value").agg(F.sum("train").alias("train"), F.sum("later").alias("later"))
    mean = lambda side: F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side))
    sides = both.groupBy("wave", "feature").agg(
        F.sum("train").alias("n_train"), F.sum("later").alias("n_wave"), mean("train").alias("mean_train"), mean("later").alias("mean_wave")
    )
    grid = rows.sparkSession.range(1).select(F.explode(later_waves).alias("wave"))
    grid = grid.select("wave", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    sides = grid.join(sides, ["wave", "feature"], "left").fillna(0, ["n_train", "n_wave"])

    run = running_totals(both, [F.col("value").asc()], ("wave", "feature"), sums={"train_upto": F.col("train"), "later_upto": F.col("later")})
    share = lambda upto, n: F.try_divide(F.col(upto), F.col(n))
    gaps = run.join(F.broadcast(sides), ["wave", "feature"])  # one row per wave and feature
    gaps = gaps.groupBy("wave", "feature").agg(F.max(F.abs(share("train_upto", "n_train") - share("later_upto", "n_wave"))).alias("distance"))
    return sides.join(gaps, ["wave", "feature"], "left").select("wave", "feature", "n_train", "n_wave", "mean_train", "mean_wave", "distance")


def channel_response_curve(
    attribution: DataFrame, offers: DataFrame, last_t: float, days: int = 10, redeemable: Sequence[str] = ("bogo", "discount")
) -> DataFrame:
    """Shares of sends viewed and redeemed up to each day after the send, per channel of the offer.

    ``offers`` is the catalogue with its ``channels`` lists, ``last_t`` the latest time in the log. A send counts on a
    day only if that day lies within the log, and once under each distinct channel. Sends are
    first counted per offer and the days on which they were known, viewed and completed, so that only those
    few counts are spread over channels and days.
    """
    every_day = F.sequence(F.lit(0), F.lit(days))
    held_days = lambda holds: F.size(F.filter(every_day, holds))
    reached = lambda t: held_days(lambda d: F.col(t) <= F.col("wave") + d)
    sends = attribution.groupBy(
        "offer_id",
        F.col("offer_type").isin(*redeemable).alias("redeemable"),
        held_days(lambda d: F.col("wave") + d <= last_t).alias("known"),
        F.when(F.col("first_view").isNull(), 0).otherwise(reached("first_view")).alias("viewed"),
        F.when(F.col("first_comp").isNull(), 0).otherwise(reached("first_comp")).alias("completed"),
    ).agg(F.count(F.lit(1)).alias("n"))
    listed = offers.select(F.col("id").alias("offer_id"), F.explode("channels").alias("channel")).where("channel IS NOT NULL").distinct()
    spread = sends.join(listed, "offer_id").select("*", F.explode(every_day).alias("day")).where("day < known")
    # A day counts as reached from the first on which the view or completion had happened.
    since = lambda event: F.col("day") > days - F.col(event)
    total = lambda holds: F.coalesce(F.sum(F.when(holds, F.col("n"))), F.lit(0))
    counts = spread.groupBy("channel", "day").agg(
        F.sum("n").alias("n_sends"),
        total(since("viewed")).alias("n_viewed"),
        total(F.col("redeemable")).alias("n_redeemable"),
        total(F.col("redeemable") & since("completed")).alias("n_completed"),
    )
    grid = listed.select("channel").distinct().select("channel", F.explode(every_day).alias("day"))
    filled = grid.join(counts, ["channel", "day"], "left").fillna(0)
    return filled.select(
        "channel",
        "day",
        "n_sends",
        F.try_divide("n_viewed", "n_sends").alias("viewed_share"),
        "n_redeemable",
        F.try_divide("n_completed", "n_redeemable").alias("completed_share"),
    )
