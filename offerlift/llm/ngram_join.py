"""Groups of near-identical documents by exact Jaccard similarity of their word n-grams.

The global n-gram order (the order of the 64-bit n-gram hashes) is cut into vertical fragments,
and overlaps are counted fragment by fragment and then added up:

1. Per fragment of the order's first half, count how many n-grams of each document occur in any
   other document. A document that misses more of them than it may miss of a partner has none, so
   most documents drop out before any pair is formed.
2. The remaining documents are tied into candidate clusters by their rarest shared n-grams. Any
   two documents over the threshold share one of those.
3. Within a cluster, the overlap of each pair is the sum of its partial overlaps over the
   fragments, taken as products of small incidence matrices. Clusters of any size are cut into
   blocks, and every pair of blocks is a task of its own.

Identical n-gram sets are one class from the start, so copies cost one comparison, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlift.llm.components import connected_components
from offerlift.llm.groups import group_bounds, spanning_links, whole_groups
from offerlift.llm.words import mix, run_hashes, text_chunks, word_hashes
from offerlift.session import stored

FRAGMENT_NGRAMS = 2_000_000
BLOCK_DOCUMENTS = 1024
BLOCK_NGRAMS = 2_000_000
MATRIX_COLUMNS = 2048


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, back to back, and where each text's begin.

    A text of fewer than ``n`` words has its whole sequence as its only n-gram; a text without
    words has none.
    """
    words, first = word_hashes(texts, lower=True)
    runs = run_hashes(words, n)
    parts = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= n:
            part = np.sort(runs[start : end - n + 1])
            parts.append(part[np.concatenate(([True], part[1:] != part[:-1]))])
        elif end > start:
            parts.append(run_hashes(words[start:end], end - start))
        else:
            parts.append(words[:0])
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    return np.concatenate(parts or [words[:0]]), np.concatenate(([0], np.cumsum(sizes)))


def set_keys(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit key for each n-gram set; empty sets get 0."""
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(grams + np.uint64(1)))))
    sizes = np.diff(first).astype(np.uint64)
    return np.where(sizes > 0, mix(total[first[1:]] - total[first[:-1]] + sizes), np.uint64(0)).view(np.int64)


def _in_first_half(grams: np.ndarray) -> np.ndarray:
    return grams < np.uint64(1 << 63)


def _profiles(n: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch.column("text")):
                grams, first = ngram_sets(texts, n)
                counted = np.diff(np.concatenate(([0], np.cumsum(_in_first_half(grams))))[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(start, len(texts)), pa.array(np.diff(first)), pa.array(counted), pa.array(set_keys(grams, first))],
                    ["id", "n_shingles", "n_counted", "set_key"],
                )

    return run


def _fragments(n: int, count: int):
    """Rows of (fragment, set keys, n-grams per set, low halves of the n-grams), as packed arrays.

    The first half of the n-gram order is cut into ``count`` fragments.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                grams, first = ngram_sets(texts, n)
                keys = set_keys(grams, first)
                once = np.zeros(len(keys), dtype=bool)
                once[np.unique(keys, return_index=True)[1]] = True
                owner = np.repeat(np.arange(len(keys), dtype=np.int32), np.diff(first))
                keep = once[owner] & _in_first_half(grams)
                grams, owner = grams[keep], owner[keep]
                part = _spread(grams, 2 * count)
                order = np.argsort(part.astype(np.uint16) if count < 1 << 16 else part, kind="stable")
                part, owner, low = part[order], owner[order], grams[order].astype(np.uint32)
                rows: dict[str, list] = {"fragment": [], "keys": [], "sizes": [], "grams": []}
                bounds = group_bounds(part)
                for a, b in zip(bounds[:-1], bounds[1:]):
                    inner = group_bounds(owner[a:b])
                    rows["fragment"].append(int(part[a]))
                    rows["keys"].append(keys[owner[a + inner[:-1]]].tobytes())
                    rows["sizes"].append(np.diff(inner).astype(np.uint32).tobytes())
                    rows["grams"].append(low[a:b].tobytes())
                if rows["fragment"]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows["fragment"], pa.int32()), *(pa.array(rows[c], pa.binary()) for c in ("keys", "sizes", "grams"))],
                        ["fragment", "keys", "sizes", "grams"],
                    )

    return run


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_buffer() for chunk in column.chunks for v in chunk), dtype=kind)


def _spread(hashes: np.ndarray, count: int) -> np.ndarray:
    """Number from 0 to ``count - 1`` for each 64-bit hash, by its upper half."""
    return ((hashes.view(np.uint64) >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int32)


def _shared_in_fragment(count: int):
    """For each set, how many of its n-grams in this fragment are also in another set.

    The partial counts are packed into at most ``count`` rows, one for each part of the sets.
    """

    def run(table: pa.Table) -> pa.Table:
        keys, owner = np.unique(_joined(table["keys"], np.int64), return_inverse=True)
        owner = np.repeat(owner.astype(np.uint64), _joined(table["sizes"], np.uint32))
        pairs = np.sort(_joined(table["grams"], np.uint32).astype(np.uint64) << np.uint64(32) | owner)
        del owner
        pairs = pairs[np.concatenate(([True], pairs[1:] != pairs[:-1]))]
        same = np.flatnonzero(pairs[1:] >> np.uint64(32) == pairs[:-1] >> np.uint64(32))
        shared = np.zeros(len(pairs), dtype=bool)
        shared[same] = True
        shared[same + 1] = True
        counts = np.bincount((pairs[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=len(keys))
        keys, counts = keys[counts > 0], counts[counts > 0].astype(np.uint32)
        part = _spread(keys, count)
        order = np.argsort(part, kind="stable")
        part, keys, counts = part[order], keys[order], counts[order]
        bounds = group_bounds(part)
        cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
        return pa.table({"part": part[bounds[:-1]] if len(part) else part, "keys": cut(keys), "counts": cut(counts)})

    return run


def _sum_of_fragments(table: pa.Table) -> pa.Table:
    """Add up the partial counts of each set over all fragments."""
    keys, place = np.unique(_joined(table["keys"], np.int64), return_inverse=True)
    total = np.bincount(place, weights=_joined(table["counts"], np.uint32), minlength=len(keys))
    return pa.table({"set_key": keys, "shared": total.astype(np.int64)})


def _sets(n: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                grams, first = ngram_sets(texts, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(set_keys(grams, first)), pa.LargeListArray.from_arrays(first, pa.array(grams.view(np.int64))).cast(pa.list_(pa.int64()))],
                    ["set_key", "grams"],
                )

    return run


def partial_overlaps(grams: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets, summed over fragments of the n-gram order."""
    rows = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    values = np.concatenate(grams)
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    bounds = group_bounds(values)
    sizes = np.diff(bounds)
    column = np.repeat(np.cumsum(sizes > 1) - 1, sizes)
    several = np.repeat(sizes > 1, sizes)
    column, rows = column[several], rows[several]
    total = np.zeros((len(grams), len(grams)), dtype=np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, width, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [low, low + MATRIX_COLUMNS])
        fragment = np.zeros((len(grams), min(MATRIX_COLUMNS, width - low)), dtype=np.float32)
        fragment[rows[a:b], column[a:b] - low] = 1
        total += fragment @ fragment.T
    return total.astype(np.int64)


def _links_in_blocks(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            bounds = group_bounds(table["task"].to_numpy())
            keys, sizes = table["set_key"].to_numpy(), table["n_shingles"].to_numpy()
            lists = table["grams"].combine_chunks()
            if isinstance(lists, pa.ChunkedArray):
                lists = lists.chunk(0)
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            found = []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a < 2:
                    continue
                both = partial_overlaps([values[offsets[i] : offsets[i + 1]] for i in range(a, b)])
                union = sizes[a:b, None] + sizes[None, a:b] - both
                left, right = np.nonzero(np.triu(100 * both >= percent * union, 1))
                if len(left):
                    found.append(spanning_links(left, right, keys[a:b]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["a", "b"])

    return run


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Components of documents linked by ``100 * intersection >= percent * union`` of word n-grams.

    Words are runs of anything but space and control white space, with A-Z lower-cased. Returns
    one row per input row: the id column, ``n_shingles`` (size of the set) and ``component_id``
    (smallest id reachable by links, itself included). No pair over the threshold is missed.

    Null, empty and blank texts have an empty set and stand alone. Texts under ``n`` words have
    one n-gram, their whole sequence. Repeated rows and equal texts are one class and come back
    row by row. A null id takes part and gets the smallest id of its group, or null alone. Other
    columns are ignored, whatever their names. An empty table gives an empty result.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must lie over 50 and up to 100")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    profiles = stored(source.mapInArrow(_profiles(n), "id long, n_shingles long, n_counted long, set_key long"), "ngram-profiles")
    classes = profiles.where("n_shingles > 0").groupBy("set_key", "n_shingles", "n_counted").agg(F.min("id").alias("first_id"))

    total = profiles.agg(F.sum("n_counted")).first()[0] or 0
    count = 1 + total // FRAGMENT_NGRAMS
    fragments = source.select("text").mapInArrow(_fragments(n, count), "fragment int, keys binary, sizes binary, grams binary")
    shared = fragments.groupBy("fragment").applyInArrow(_shared_in_fragment(count), "part int, keys binary, counts binary")
    shared = shared.groupBy("part").applyInArrow(_sum_of_fragments, "set_key long, shared long")
    # A document may lack so many n-grams of a partner, and all of those may lie in the counted half.
    least = F.expr(f"n_counted - n_shingles + ({percent} * n_shingles + 99) div 100")
    candidates = stored(classes.join(shared, "set_key", "left").where(F.coalesce("shared", F.lit(0)) >= least), "ngram-candidates")

    texts = source.join(candidates.select(F.col("first_id").alias("id")).distinct(), "id").select("text")
    texts = texts.union(source.where("id IS NULL").select("text"))
    sets = texts.mapInArrow(_sets(n), "set_key long, grams array<long>").join(candidates.select("set_key"), "set_key", "left_semi")
    sets = stored(sets, "ngram-sets")
    grams = sets.select("set_key", F.explode("grams").alias("gram"))
    held_by = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("held_by")).where("held_by > 1")
    ranked = (
        grams.join(held_by, "gram")
        .groupBy("set_key")
        .agg(F.sort_array(F.collect_set(F.struct("held_by", "gram"))).getField("gram").alias("grams"))
        .join(candidates.select("set_key", "n_shingles"), "set_key")
    )
    # A document may miss so many n-grams of a partner; those found nowhere else are missed first.
    spare = F.expr(f"n_shingles - ({percent} * n_shingles + 99) div 100 + 1 - (n_shingles - size(grams))").cast("int")
    ranked = stored(ranked.withColumn("spare", spare).where("spare > 0"), "ngram-ranked")

    # The smaller document of a pair shares more of its n-grams, so it may miss fewer. An n-gram ties
    # documents only if it is among the few that one of them, as the smaller, cannot miss all of.
    fewer = F.expr(f"n_shingles - ({2 * percent} * n_shingles + {99 + percent}) div {100 + percent} + 1 - (n_shingles - size(grams))")
    rare = ranked.select("set_key", fewer.alias("fewer"), F.posexplode(F.slice("grams", F.lit(1), F.col("spare"))).alias("place", "gram"))
    first = rare.where("place < fewer").groupBy("gram").agg(F.min("set_key").alias("b"))
    tied = rare.join(first, "gram").select(F.col("set_key").alias("a"), "b")
    clusters = stored(connected_components(tied), "ngram-clusters")
    members = clusters.union(clusters.select("component", "component").distinct()).toDF("set_key", "cluster")
    members = members.join(ranked, "set_key")
    blocks = members.groupBy("cluster").agg(
        F.greatest(
            F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum(F.size("grams")) / BLOCK_NGRAMS)
        ).cast("int").alias("blocks")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = (
        members.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
        .select("set_key", "n_shingles", "grams", "cluster", "block", other)
        .select(F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "set_key", "n_shingles", "grams")
    )
    links = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_links_in_blocks(percent), "a long, b long")
    groups = connected_components(links)

    groups = stored(groups, "ngram-groups")
    linked = groups.union(groups.select("component", "component").distinct()).toDF("set_key", "component")
    linked = linked.join(classes.select("set_key", "first_id"), "set_key")
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = linked.join(lowest, "component").select("set_key", "group_id")
    by_class = classes.select("set_key", "first_id").join(linked, "set_key", "left")
    by_class = by_class.select("set_key", F.coalesce("group_id", "first_id").alias("component_id"))
    return (
        profiles.withColumn("set_key", F.when(F.col("n_shingles") > 0, F.col("set_key")))
        .join(by_class, "set_key", "left")
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )
