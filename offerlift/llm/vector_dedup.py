"""Groups of near-identical vectors by random-hyperplane sign hashing and exact cosine.

The signs of a vector's products with a few random hyperplanes name its bucket in one hash table.
Several tables are used, and their number follows from the bits per table, so that the chance to
miss a pair at the threshold stays the same at every size. Vectors that share a bucket are
compared by exact cosine in double precision.

Equal vectors are one class from the start. A bucket of any size is cut into blocks, and every
pair of blocks is a task of its own. A task returns one count and one tie per vector, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlift.llm.components import connected_components
from offerlift.llm.groups import group_bounds, spanning_links, whole_groups
from offerlift.session import stored

BUCKET_VECTORS = 256
BLOCK_VECTORS = 1024
SEED = 20


def table_shape(vectors: int, cosine: float, miss: float) -> tuple[int, int]:
    """Bits per hash table and number of tables for so many vectors.

    A pair at the threshold shares a table's bucket with probability ``p ** bits``; the tables
    together miss it with probability ``miss`` at most.
    """
    bits = max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET_VECTORS + 1)))
    same_side = 1 - math.acos(cosine) / math.pi
    return bits, math.ceil(math.log(miss) / math.log1p(-(same_side**bits)))


def sign_codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Bucket number of each vector (row) in each table (column)."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], bits * tables))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return signs.astype(np.int64) @ (np.int64(1) << np.arange(bits, dtype=np.int64))


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow for very large components."""
    values = values.astype(np.float64)
    _, exponent = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    values = np.ldexp(values, -exponent)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _codes(bits: int, tables: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                rows = pa.array(np.flatnonzero(sizes == size))
                values = lists.take(rows).flatten().to_numpy().reshape(len(rows), size)
                codes = sign_codes(unit_vectors(values), bits, tables)
                offsets = pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("class_no").take(rows), pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))],
                    ["class_no", "codes"],
                )

    return run


def _links_in_blocks(cosine: float):
    """Number of linked vectors and one tie of each class, from every task's pairs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            table = table.combine_chunks()
            bounds = group_bounds(table["task"].to_numpy())
            class_no, copies, hash_table, block, across = (
                table[c].to_numpy() for c in ("class_no", "copies", "hash_table", "block", "across")
            )
            vectors, codes = table["vector"].chunk(0), table["codes"].chunk(0)
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a < 2:
                    continue
                units = unit_vectors(vectors[a : b].flatten().to_numpy().reshape(b - a, -1))
                linked = units @ units.T >= cosine
                np.fill_diagonal(linked, False)
                if across[a]:
                    linked &= block[a:b, None] != block[None, a:b]
                if not linked.any():
                    continue
                # A pair that shares several buckets counts in the first of those tables only.
                own = codes[a:b].flatten().to_numpy().reshape(b - a, -1)
                for earlier in range(hash_table[a]):
                    linked &= own[:, None, earlier] != own[None, :, earlier]
                left, right = np.nonzero(linked)
                if not len(left):
                    continue
                links = linked @ copies[a:b]
                some = np.flatnonzero(links)
                found.append((class_no[a:b][some], links[some], class_no[a:b][some]))
                one, low = spanning_links(left, right, class_no[a:b])
                found.append((one, np.zeros_like(one), low))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "links", "b"])

    return run


def near_vector_groups(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = "label",
    cosine: float = 0.98,
    miss: float = 1e-6,
) -> DataFrame:
    """Components of vectors linked by a cosine of at least ``cosine``.

    Only vectors with equal, non-null ``within`` are compared; with ``within=None`` all are. Returns
    one row per input row: the id column, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (whether it is that smallest
    id). ``miss`` bounds the chance to miss a pair at the threshold; closer pairs are missed less.

    Vectors that are null, empty, zero, or hold null or non-finite components link with nothing,
    and so do rows with a null ``within``. Vectors of different lengths never link. Repeated rows
    are vectors of their own and link with each other. A null id takes part and gets the smallest
    id of its group; alone it stays null, with ``kept`` true. Other columns are ignored, whatever
    their names. An empty table gives an empty result.
    """
    vector = F.col(f"`{vector_column}`")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    group = F.lit(0) if within is None else F.col(f"`{within}`")
    rows = vectors.select(
        F.col(f"`{id_column}`").cast("long").alias("id"),
        group.alias("within"),
        F.when(usable & group.isNotNull(), F.transform(vector, lambda x: x + 0)).alias("vector"),
    )
    # Two hashes with different seeds name a class; -0.0 and 0.0 are equal after the addition.
    key = [F.xxhash64("within", "vector").alias("key"), F.xxhash64(F.lit(SEED), "vector", "within").alias("key2")]
    rows = rows.select("*", *key)
    classes = (
        rows.where("vector IS NOT NULL")
        .groupBy("key", "key2")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("within").alias("within"), F.first("vector").alias("vector"))
        .withColumn("class_no", F.monotonically_increasing_id())
    )
    classes = stored(classes, "vector-classes")
    bits, tables = table_shape(classes.count(), cosine, miss)
    codes = stored(classes.select("class_no", "vector").mapInArrow(_codes(bits, tables), "class_no long, codes array<long>"), "vector-codes")

    places = (
        codes.join(classes.select("class_no", "within", F.size("vector").alias("size")), "class_no")
        .select("class_no", "within", "size", F.posexplode("codes").alias("hash_table", "code"))
        .select("class_no", "hash_table", F.xxhash64("within", "size", "hash_table", "code").alias("bucket"))
    )
    buckets = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    buckets = buckets.select("bucket", F.ceil(F.col("held") / BLOCK_VECTORS).cast("int").alias("blocks"))
    tasks = (
        places.join(buckets, "bucket")
        .withColumn("block", F.pmod(F.xxhash64("class_no"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "class_no",
            "hash_table",
            "block",
            (F.col("block") != F.col("other")).alias("across"),
            F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        )
    )
    wide = tasks.join(classes.select("class_no", "copies", "vector"), "class_no").join(codes, "class_no")
    links = wide.repartition("task").sortWithinPartitions("task").mapInArrow(_links_in_blocks(cosine), "a long, links long, b long")
    links = stored(links, "vector-links")

    counts = links.groupBy(F.col("a").alias("class_no")).agg(F.sum("links").alias("links"))
    groups = stored(connected_components(links.where("a != b").select("a", "b")), "vector-groups")
    members = groups.union(groups.select("component", "component").distinct()).toDF("class_no", "component")
    lowest = members.join(classes, "class_no").groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = members.join(lowest, "component").select("class_no", "component_id")
    found = (
        classes.select("class_no", "key", "key2", "copies", "first_id")
        .join(counts, "class_no", "left")
        .join(members, "class_no", "left")
        .select(
            "key",
            "key2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    joined = rows.select("id", F.when(F.col("vector").isNotNull(), F.col("key")).alias("key"), "key2").join(found, ["key", "key2"], "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
