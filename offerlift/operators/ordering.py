"""Ranks, running sums and quantile bands over a global order, without a single-task window.

``Window.orderBy`` with no partition sends every row to one task. Here rows are first
range-partitioned on the full sort key; each range bucket is numbered and summed on its own,
and the totals of earlier buckets (one small row per bucket and group) are added back. The
bucket of every row is fixed by a reliable checkpoint, so a lost executor cannot move a row to
another bucket between the two passes. Boundaries only need to be roughly even; the ranks and
running sums are exact as long as the sort key is unique, which callers ensure by ending it
with the table's key.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlift.functions.columns import rank_band
from offerlift.session import broadcast_bounded, materialize

MAX_BUCKET_ROWS = 1_000_000


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    rank_col: str = "rank",
    n_buckets: int | None = None,
    size_col: str | None = None,
) -> DataFrame:
    """``df`` with the 1-based position ``rank_col`` in ``order`` within ``groups``, and the
    running (inclusive) sum of each expression in ``sums`` under its name.

    ``size_col``, if given, is the number of rows in the group.
    """
    sums = dict(sums or {})
    spark = df.sparkSession
    n = n_buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    base = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in sums.items()])
    ranged = materialize(
        base.repartitionByRange(n, *[F.col(g) for g in groups], *order).withColumn("_bucket", F.spark_partition_id())
    )
    local_w = Window.partitionBy("_bucket", *groups).orderBy(*order)
    cum_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = ranged.select(
        "*",
        F.row_number().over(local_w).alias("_local_rank"),
        *[F.sum(f"_v_{name}").over(cum_w).alias(f"_local_{name}") for name in sums],
    )
    totals = ranged.groupBy(*groups, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums]
    )
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_bucket",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_rank"),
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums],
        *([F.sum("_n").over(Window.partitionBy(*groups)).alias(size_col)] if size_col else []),
    )
    joined = numbered.join(broadcast_bounded(offsets, MAX_BUCKET_ROWS), [*groups, "_bucket"])
    out = joined.withColumn(rank_col, (F.col("_off_rank") + F.col("_local_rank")).cast("long"))
    for name in sums:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.col(f"_local_{name}"))
    helper = ["_bucket", "_local_rank", "_off_rank"] + [f"_{p}_{name}" for name in sums for p in ("v", "local", "off")]
    return out.drop(*helper)


def global_rank(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """1-based position of each row in ``order`` within ``groups``; ``order`` must be unique."""
    return running_totals(df, order, groups, rank_col=rank_col)


def rank_bands(
    df: DataFrame, order: Sequence[Column], k: int = 5, groups: Sequence[str] = (), band_col: str = "band"
) -> DataFrame:
    """Equal-frequency bands 1..k over the unique rank in ``order`` (band 1 first in the order).

    ``max(1, ceil((r - 1) * k / (n - 1)))``: ties in the score can straddle bands because the
    rank is unique. ``n`` is counted per group.
    """
    ranked = running_totals(df, order, groups, rank_col="_r", size_col="_size")
    return ranked.withColumn(band_col, rank_band(F.col("_r"), F.col("_size"), k)).drop("_r", "_size")


def order_statistics(
    rows: DataFrame, value: str, places: Callable[[Column], Sequence[Column]], groups: Sequence[str] = ()
) -> DataFrame:
    """Values at given places of the ascending order of all non-NULL values, repeats included.

    ``places`` turns a group's number of values into 1-based places. Rows are first counted per distinct
    value, and only those counts are put in order, over many tasks. Returns one row per group with its
    number of values ``n`` and the map ``at`` from place to value; a group without values has no row.
    """
    counts = materialize(rows.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value)).agg(F.count(F.lit(1)).alias("_c")))
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("n"))
    run = running_totals(counts, [F.col(value).asc()], groups, sums={"_upto": F.col("_c")})
    if groups:
        run = run.join(broadcast_bounded(sizes, MAX_BUCKET_ROWS), list(groups))
    else:
        run = run.withColumn("n", sizes.select("n").scalar())
    wanted = F.array_distinct(F.array(*[p.cast("long") for p in places(F.col("n"))]))
    held = F.filter(wanted, lambda p: (p > F.col("_upto") - F.col("_c")) & (p <= F.col("_upto")))
    found = run.select(*groups, "n", F.explode(held).alias("_place"), F.col(value).alias("_value"))
    return found.groupBy(*groups, "n").agg(F.map_from_entries(F.collect_list(F.struct("_place", "_value"))).alias("at"))


def percentiles(rows: DataFrame, value: str, shares: Sequence[float]) -> list[float | None]:
    """Exact percentiles with linear interpolation, None for each if there are no values."""
    low = lambda n, share: F.floor((n - 1) * F.lit(share)) + 1
    high = lambda n, share: F.ceil((n - 1) * F.lit(share)) + 1
    found = order_statistics(rows, value, lambda n: [place(n, s) for s in shares for place in (low, high)]).first()
    if found is None:
        return [None] * len(shares)
    out = []
    for share in shares:
        place = (found["n"] - 1) * share
        below, above = (found["at"][f(place) + 1] for f in (math.floor, math.ceil))
        out.append(below if below == above else below + (above - below) * (place - math.floor(place)))
    return out


def quantile_edges(tall: DataFrame, k: int) -> DataFrame:
    """For each ``feature``, the edges that cut its ``value`` into ``k`` bins with equally many rows.

    The i-th of ``k - 1`` edges lies where ``i / k`` of the values end: midway between two values if that is a whole
    number of them. Equal edges count once, and edges equal to the smallest or largest value cut nothing.
    """
    ends = lambda n, i: (F.ceil(n * i / k), F.floor(n * i / k) + 1)
    stats = order_statistics(tall, "value", lambda n: [F.lit(1), n, *(p for i in range(1, k) for p in ends(n, i))], ("feature",))
    value_at = lambda place: F.element_at("at", place.cast("long"))
    middles = [(value_at(a) + value_at(b)) / 2 for a, b in (ends(F.col("n"), i) for i in range(1, k))]
    edges = F.array_distinct(F.array(*middles)) if middles else F.array().cast("array<double>")
    return stats.select("feature", F.filter(edges, lambda e: (e != value_at(F.lit(1))) & (e != value_at(F.col("n")))).alias("edges"))


def quantile_bins(rows: DataFrame, key: str, features: Sequence[str], k: int = 5) -> DataFrame:
    """Every row's bin for each feature, cut at the feature's exact :func:`quantile_edges`; NULLs are in bin -1.

    A value's bin is the number of edges at or below it, so equal values share a bin. Returns key, feature, value,
    bin and the smallest and largest value in the bin.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    tall = rows.select(key, F.inline(pairs))
    above = F.size(F.filter("edges", lambda e: e <= F.col("value")))
    binned = tall.join(F.broadcast(quantile_edges(tall, k)), "feature", "left")  # one row per feature
    binned = binned.withColumn("bin", F.when(F.col("value").isNull(), -1).otherwise(above))
    ranges = binned.groupBy("feature", "bin").agg(F.min("value").alias("bin_min"), F.max("value").alias("bin_max"))
    # At most k + 1 rows per feature.
    return binned.join(F.broadcast(ranges), ["feature", "bin"]).select(key, "feature", "value", "bin", "bin_min", "bin_max")


def qini_points(
    rows: DataFrame,
    score: Column,
    y: str,
    treated: Column,
    groups: Sequence[str] = (),
    tie_break: Sequence[str] = ("account_id", "wave"),
) -> DataFrame:
    """Qini curve points: after the first k rows by descending score,
    ``qini = Yt - Yc * Nt / Nc`` (0 while Nc = 0), ``x = k / n``; a (0, 0) point first.

    Yt, Nt are the running sum of ``y`` and count of treated rows, Yc, Nc those of controls.
    """
    base = rows.select(*groups, *tie_break, score.alias("_score"), F.col(y).alias("_y"), treated.alias("_t"))
    order = [F.col("_score").desc_nulls_last(), *[F.col(c).asc() for c in tie_break]]
    run = running_totals(
        base,
        order,
        groups,
        sums={
            "_yt": F.when(F.col("_t"), F.col("_y")).otherwise(F.lit(0.0)),
            "_nt": F.col("_t").cast("long"),
            "_yc": F.when(~F.col("_t"), F.col("_y")).otherwise(F.lit(0.0)),
            "_nc": (~F.col("_t")).cast("long"),
        },
        rank_col="k",
        size_col="_size",
    )
    qini = F.when(F.col("_nc") == 0, F.lit(0.0)).otherwise(
        F.col("_yt") - F.col("_yc") * F.col("_nt").cast("double") / F.col("_nc").cast("double")
    )
    points = run.select(*groups, "k", (F.col("k") / F.col("_size")).alias("x"), qini.alias("qini"))
    origin = run.where("k = 1").select(*groups, F.lit(0).cast("long").alias("k"), F.lit(0.0).alias("x"), F.lit(0.0).alias("qini"))
    return points.unionByName(origin)
