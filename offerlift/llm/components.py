"""Connected components of a link table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlift.session import stored


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id.

    ``links`` has two long columns ``a`` and ``b``. Returns ``id`` and ``component``, one row for
    each id that is not itself the smallest of its component; other ids stand for themselves.
    Links with a null end or equal ends say nothing and are dropped.

    Each pass ties the larger neighbours of an id to its smallest neighbour, then the smaller
    ones, which halves long chains. Minima are taken with map-side combination and joined back,
    so that an id with very many links is split over tasks. Links never leave the cluster; each
    pass is written to the shared checkpoint folder.
    """
    links = stored(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    before = _signature(links)
    while before[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (
            links.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
            .select("x.a", "x.b")
            .where(F.col("a") != F.col("b"))
            .distinct()
        )
        links = stored(links, "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
