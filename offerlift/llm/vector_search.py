"""Exact search for the vectors with the highest inner products, by MaxScore.

Components are rounded down to whole numbers on a fixed grid, so that scores are exact and ties are real.
Vectors are spread over shards of a bounded size. In a shard every component is a posting list over
all its vectors, with the highest and lowest value in each block of vectors. For a query these
give a bound of what each component can add. Components whose bounds together cannot lift a vector
into the query's best are not traversed; they are only looked up for vectors that the others leave
in the race. Every shard returns its best, and these are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlift.llm.groups import group_bounds

SHARD_VALUES = 1 << 23
BLOCK_VECTORS = 8192
PROBED_TERMS = 8
EXACT = float(2**53)
HIGHEST = 2**63 - 1


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, of equal ones those with the smallest ids."""
    if len(scores) > k:
        held = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[held], ids[held]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


class PostingShard:
    """Posting lists of one shard's vectors, all of the same length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.postings = np.ascontiguousarray(vectors.T)
        self.reach = np.abs(vectors).max(initial=0) * vectors.shape[1]
        self.starts = range(0, len(ids), BLOCK_VECTORS)
        self.highest = [self.postings[:, a : a + BLOCK_VECTORS].max(axis=1) for a in self.starts]
        self.lowest = [self.postings[:, a : a + BLOCK_VECTORS].min(axis=1) for a in self.starts]

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Best scores and ids for one query, without the vectors that carry its own id."""
        postings, highest, lowest = self.postings, self.highest, self.lowest
        if self.reach * np.abs(query).max(initial=0) >= EXACT:
            # Sums could pass what doubles hold exactly: go on with Python's whole numbers.
            whole = np.frompyfunc(int, 1, 1)
            postings, query = whole(postings), whole(query)
            highest, lowest = [whole(h) for h in highest], [whole(x) for x in lowest]
        scores, ids = np.empty(0, dtype=postings.dtype), np.empty(0, dtype=np.int64)
        for a, high, low in zip(self.starts, highest, lowest):
            bounds = np.maximum(query * high, query * low)
            order = np.argsort(-np.abs(query * (high - low)), kind="stable")
            # What the components from each place on can add at most, and 0 after the last.
            rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
            needed = scores[-1] if len(scores) == k else None
            if needed is not None and rest[0] < needed:
                continue
            # Essential are the first components, up to where the others alone could not reach a place.
            done = len(order) if needed is None else int(np.argmax(rest < needed)) if (rest < needed).any() else len(order)
            block = slice(a, a + BLOCK_VECTORS)
            racing = np.flatnonzero(self.ids[block] != own)
            found = (query[order[:done]] @ postings[order[:done], block])[racing]
            while needed is not None:
                held = found + rest[done] >= needed
                racing, found = racing[held], found[held]
                if done == len(order) or not len(racing):
                    break
                probed = order[done : done + PROBED_TERMS]
                found = found + query[probed] @ postings[probed[:, None], a + racing]
                done += len(probed)
            scores, ids = best_rows(np.concatenate([scores, found]), np.concatenate([ids, self.ids[block][racing]]), k)
        return scores, ids


def _grid(vectors: pa.Array, scale: float) -> np.ndarray:
    values = np.floor(vectors.flatten().to_numpy() * scale)
    return values.reshape(len(vectors), -1)


def _search_shards(k: int, scale: float):
    """Each shard's vectors come first and become posting lists; its queries follow and are answered one by one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_no, held, shard = None, [], None
        for batch in batches:
            numbers, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("shard", "asks"))
            bounds = group_bounds(numbers * 2 + asks)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b == a:
                    continue
                ids, vectors = batch.column("id").slice(a, b - a).to_numpy(), _grid(batch.column("vector").slice(a, b - a), scale)
                if numbers[a] != shard_no:
                    shard_no, held, shard = numbers[a], [], None
                if not asks[a]:
                    held.append((ids, vectors))
                    continue
                if held:
                    shard, held = PostingShard(*(np.concatenate(c) for c in zip(*held))), []
                if shard is None:
                    continue
                found = [shard.search(own, query, k) for own, query in zip(ids, vectors)]
                queries = np.repeat(ids, [len(s) for s, _ in found])
                scores = np.clip(np.concatenate([s for s, _ in found]), -HIGHEST, HIGHEST) if len(queries) else np.empty(0)
                columns = [queries, np.concatenate([i for _, i in found]), scores.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return run


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For every query the ``k`` vectors with the highest inner product, exactly.

    Both tables hold the id and vector columns; others are ignored. Each component x counts as
    ``floor(scale * x)``. Returns query_id, rank (from 1), vec_id and score; equal scores are ranked by
    ascending vec_id. A query meets every vector of its length but those with its own id, and gets
    fewer rows where there are fewer.

    Rows without an id take no part, and neither do vectors that are null, empty or hold null or
    non-finite components (also after scaling). Repeated vectors are ranked each; of rows that repeat
    a query's id, the smallest vector asks. Scores beyond a long are set to its limit. An empty table
    gives an empty result.
    """

    def usable(table: DataFrame) -> DataFrame:
        vector = F.transform(F.col(f"`{vector_column}`"), lambda x: x.cast("double"))
        rows = table.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < float("inf")))
        return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)

    indexed = usable(vectors)
    values = indexed.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    shards = max(1, math.ceil(values / SHARD_VALUES))
    # Vectors of different lengths never share a shard.
    shard = lambda number: (F.size("vector").cast("long") * F.lit(2**31) + number).alias("shard")
    postings = indexed.select(shard(F.pmod(F.xxhash64("id"), F.lit(shards))), F.lit(False).alias("asks"), "id", "vector")
    asking = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asking = asking.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    asking = asking.select(shard(F.col("number")), F.lit(True).alias("asks"), "id", "vector")
    placed = postings.union(asking).repartition("shard").sortWithinPartitions("shard", "asks")
    found = placed.mapInArrow(_search_shards(k, scale), "query_id long, vec_id long, score long")

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
