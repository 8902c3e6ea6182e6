"""Ranked search for texts by the words they share with a set of short items.

Scores are sums over an item's words of a weight (rare words count more) times an impact (how often a
document uses the word, for its length). For many items at once that is a matrix product: items by
vocabulary times vocabulary by documents. Items are grouped into tiles that keep only their own words,
documents are taken some hundred at a time, and BLAS multiplies the two as doubles. All values are
whole numbers, and tiles are cut so that every partial sum stays below 2**53, where doubles are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlift.session import stored

BLOCK_CHARS = 1 << 20
TILE_ITEMS = 64
TILE_WORDS = 4096
TILE_DOCUMENTS = 512
PIECE_BYTES = 1 << 20

TOP_IMPACT = 1_000_000
MOST_WEIGHT = (2**53 - 1) // TOP_IMPACT
LENGTH_SHARE = 25

# Letters and digits stay, A to Z in lower case, and so does every byte of other alphabets.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def term_lists(text: str | None) -> Iterator[list[bytes]]:
    """Terms of a text in order, in lists of about a megabyte."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple]]:
    """Items as (id, number of each term), in blocks of about a million characters or one item."""
    block, size = [], 0
    for item, text in items.select(F.col(f"`{id_column}`"), F.col(f"`{text_column}`").cast("string")).toLocalIterator():
        if block and size + len(text or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, sum((Counter(terms) for terms in term_lists(text)), Counter())))
        size += len(text or "")
    if block:
        yield block


def _document_terms(shared):
    """Length of each document in terms, and how often it holds each term of the vocabulary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            lengths, ends, terms, times = [], [0], [], []
            for text in batch.column("text"):
                n, held = 0, Counter()
                for found in term_lists(text.as_py()):
                    n += len(found)
                    held.update(map(vocabulary.get, found, repeat(-1)))
                held.pop(-1, None)
                terms.extend(held.keys())
                times.extend(held.values())
                lengths.append(n)
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            columns = [
                batch.column("id"),
                pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "times"])

    return run


@dataclass(frozen=True)
class ItemTile:
    """Weights of some items' words: one row per item, one column per term in ``terms``."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def item_tiles(counts: list[dict[int, int]], weights: np.ndarray) -> list[ItemTile]:
    """Cut items by vocabulary into tiles whose rows never sum to more than doubles hold exactly."""
    tiles = []
    for start in range(0, len(counts), TILE_ITEMS):
        group = counts[start : start + TILE_ITEMS]
        words = np.unique(np.fromiter((t for c in group for t in c), dtype=np.int64))
        for first in range(0, len(words), TILE_WORDS):
            terms = words[first : first + TILE_WORDS]
            left = np.array([[c.get(t, 0) for t in terms.tolist()] for c in group], dtype=np.int64) * weights[terms]
            while left.any():
                # A word repeated very often is shared out over several tiles.
                before = np.minimum(np.cumsum(left, axis=1) - left, MOST_WEIGHT)
                taken = np.minimum(left, MOST_WEIGHT - before)
                tiles.append(ItemTile(np.arange(start, start + len(group)), terms, taken.astype(np.float64)))
                left = left - taken
    return tiles


def _best_of_each(items: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` best of each item; equal scores go by ascending id."""
    order = np.lexsort((ids, -scores, items))
    items = items[order]
    heads = np.flatnonzero(np.append(True, items[1:] != items[:-1])) if len(items) else items
    place = np.arange(len(items)) - np.repeat(heads, np.diff(np.append(heads, len(items))))
    return order[place < k]


def _multiply(shared, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, n_items, n_terms, documents, length = shared.value
        best = [np.empty(0, dtype=np.int64)] * 3
        needed = np.ones(n_items, dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                ids, n = part.column("id").to_numpy(), part.column("n").to_numpy()
                held = part.column("terms")
                owner = np.repeat(np.arange(len(ids)), held.value_lengths().to_numpy())
                terms, times = held.flatten().to_numpy(), part.column("times").flatten().to_numpy()
                norm = 100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // length
                impacts = 1_000_000_000 * times // (1000 * times + 12 * norm[owner])
                scores = np.zeros((n_items, len(ids)), dtype=np.int64)
                for tile in tiles:
                    place = np.full(n_terms, -1, dtype=np.int64)
                    place[tile.terms] = np.arange(len(tile.terms))
                    row = place[terms]
                    some = row >= 0
                    dense = np.zeros((len(tile.terms), len(ids)))
                    dense[row[some], owner[some]] = impacts[some]
                    scores[tile.items] += (tile.weights @ dense).astype(np.int64)
                item, at = np.nonzero(scores >= needed[:, None])
                best = [np.concatenate(pair) for pair in zip(best, (item, scores[item, at], ids[at]))]
                kept = _best_of_each(*best, k)
                best = [column[kept] for column in best]
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == k)
                lasts = np.searchsorted(best[0], full, side="right") - 1
                needed[full] = best[1][lasts]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best], ["item", "score", "doc_id"])

    return run


def _search_block(spark: SparkSession, texts: DataFrame, block: list[tuple], k: int) -> DataFrame | None:
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for _, counts in block for t in counts))}
    shared = spark.sparkContext.broadcast(vocabulary)  # the terms of one block of items
    held = stored(texts.mapInArrow(_document_terms(shared), "id long, n long, terms array<int>, times array<long>"), "document-terms")
    shared.destroy()
    documents, length = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents or not vocabulary:
        return None
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    found = held.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toArrow()
    holding[found["term"].to_numpy()] = found["df"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], dtype=np.int64)

    tiles = item_tiles([{vocabulary[t]: n for t, n in counts.items()} for _, counts in block], weights)
    shared = spark.sparkContext.broadcast((tiles, len(block), len(vocabulary), documents, length))
    scored = held.where("id IS NOT NULL").mapInArrow(_multiply(shared, k), "item long, score long, doc_id long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item.

    Terms are runs of letters, digits and characters beyond ASCII, lower-cased from A to Z. Of ``N`` documents
    with any term, ``df`` hold a term; its weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document
    of ``n`` terms, where all have ``L``, has the norm ``m = 75 + 25nN / L``, and a term that it
    holds ``tf`` times the impact ``1000000000tf / (1000tf + 12m)``, both rounded down. The score sums
    weight times impact over the item's terms, repeats included.

    Returns item_id, rank (from 1), doc_id and score; equal scores are ranked by ascending doc_id. Null and
    empty texts have no terms. Documents without an id count in the statistics and are never found.
    Repeated documents are ranked each, and every repeated item is answered by itself. Other columns are
    ignored. If either table is empty, so is the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    item_id = items.select(F.col(f"`{item_id_column}`").alias("item_id")).schema["item_id"]
    schema = f"item_id {item_id.dataType.simpleString()}, rank int, doc_id long, score long"
    result = spark.createDataFrame([], schema)
    for block in item_blocks(items, item_id_column, item_text_column):
        ranked = _search_block(spark, texts, block, k)
        if ranked is not None:
            names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item long, item_id {item_id.dataType.simpleString()}")
            found = ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")
            result = result.union(stored(found, "ranked-documents"))
    return result
