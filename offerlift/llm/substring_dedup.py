"""Removal of long passages that repeat across documents, by seed and extend.

Seeds are winnowed anchors: of the word runs inside every window of ``length`` words, the one
with the smallest hash. Equal windows choose equal anchors, so documents that share a passage of
``length`` words meet when they are joined on anchors, while only a few per cent of all
positions take part.

A match is then extended both ways from its anchor. First in one step over the whole stretch of
windows that chose the anchor: equal stretches are equal passages. Where stretches of one anchor
differ, at the ends of a repeat, it is extended word by word, by comparing single windows. Only
the first document with a stretch goes into that second step, so a passage held by very many
documents costs one comparison. The repeats found side by side add up to the maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlift.llm.words import run_hashes, string_buffers, text_chunks, word_hashes, word_spans
from offerlift.session import stored

ANCHOR_WORDS = 10


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest of every ``width`` consecutive values, the first one on ties."""
    best, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = best[: len(best) - step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        reach += step
    return best


def stretches(words: np.ndarray, first: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows that choose the same anchor.

    Returns for each run its text's row, its first window (in words from the start of the
    text), its number of windows, the anchor's hash and a digest of its windows.
    """
    empty = np.empty(0, dtype=np.int64)
    if len(words) < length:
        return {"row": empty, "start": empty, "windows": empty, "anchor": empty, "digest": empty}
    anchors = run_hashes(words, ANCHOR_WORDS)
    chosen = smallest_in_windows(anchors, length - ANCHOR_WORDS + 1)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(chosen)]
    inside = np.arange(len(chosen)) + length <= first[1:][row]
    starts = np.flatnonzero(inside)
    row, chosen = row[starts], chosen[starts]
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(run_hashes(words, length)[starts])))
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])
    heads = np.flatnonzero(new)
    ends = np.concatenate((heads[1:], [len(starts)])) if len(heads) else heads
    return {
        "row": row[heads],
        "start": starts[heads] - first[:-1][row[heads]],
        "windows": ends - heads,
        "anchor": anchors[chosen[heads]].view(np.int64),
        "digest": (total[ends] - total[heads]).view(np.int64),
    }


def _anchors(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in text_chunks(batch.column("text")):
                found = stretches(*word_hashes(texts), length)
                ids = batch.column("id").take(pa.array(found["row"] + offset))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(found[c]) for c in ("anchor", "digest")), *(pa.array(found[c].astype(np.int32)) for c in ("start", "windows"))],
                    ["id", "anchor", "digest", "start", "windows"],
                )

    return run


def _windows(length: int):
    """Hash of each window in the listed stretches of a text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in text_chunks(batch.column("text")):
                words, first = word_hashes(texts)
                hashes = run_hashes(words, length)
                spans = batch.column("spans").slice(offset, len(texts))
                rows = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy(zero_copy_only=False))
                spans = spans.flatten()
                start, size = spans.field("start").to_numpy().astype(np.int64), spans.field("windows").to_numpy()
                rows, start = np.repeat(rows, size), np.repeat(start, size)
                start += np.arange(len(start)) - np.repeat(np.cumsum(size) - size, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(rows + offset)), pa.array(hashes[first[rows] + start].view(np.int64)), pa.array(start.astype(np.int32))],
                    ["id", "window", "start"],
                )

    return run


def _cut(length: int):
    """Cut the words covered by repeated windows out of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in text_chunks(batch.column("text")):
                data, offsets = string_buffers(texts)
                starts, _, first = word_spans(data, offsets)
                spans = batch.column("spans").slice(offset, len(texts))
                removed = np.zeros(len(texts), dtype=np.int64)
                kept = texts
                touched = np.flatnonzero(spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                if len(touched):
                    kept = texts.to_pylist()
                    for i in touched.tolist():
                        own = spans[i].values
                        low = own.field("start").to_numpy().astype(np.int64)
                        depth = np.zeros(first[i + 1] - first[i] + 1, dtype=np.int64)
                        np.add.at(depth, low, 1)
                        np.add.at(depth, low + own.field("windows").to_numpy() + length - 1, -1)
                        covered = np.cumsum(depth[:-1]) > 0
                        removed[i] = covered.sum()
                        # A word goes with the white space after it.
                        edges = np.concatenate((starts[first[i] : first[i + 1]], [offsets[i + 1]]))
                        stays = np.concatenate(([True], ~covered))
                        pieces = np.repeat(stays, np.diff(np.concatenate(([offsets[i]], edges))))
                        kept[i] = data[offsets[i] : offsets[i + 1]][pieces].tobytes().decode()
                    kept = pa.array(kept, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(offset, len(texts)), kept.cast(pa.string()), pa.array(np.diff(first)), pa.array(removed)],
                    ["row", "text", "n_words", "n_removed"],
                )

    return run


def repeated_windows(source: DataFrame, length: int) -> DataFrame:
    """Stretches of windows (``id``, ``start``, ``windows``) that also occur under a smaller id."""
    found = source.where("id IS NOT NULL").mapInArrow(
        _anchors(length), "id long, anchor long, digest long, start int, windows int"
    )
    shared = found.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    # Written first, so that the join below can split an anchor that very many documents hold.
    shared = stored(shared.select("anchor"), "repeat-shared")
    met = stored(found.join(shared, "anchor"), "repeat-anchors")

    stretch = met.groupBy("anchor", "digest").agg(F.min("id").alias("first_id"))
    stretch = stored(stretch, "repeat-stretches")
    met = met.join(stretch, ["anchor", "digest"])
    whole = met.where("id > first_id").select("id", "start", "windows")

    uneven = stretch.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor")
    ends = met.where("id = first_id").join(uneven, "anchor").groupBy("id")
    ends = ends.agg(F.collect_set(F.struct("start", "windows")).alias("spans"))
    windows = source.join(ends, "id").mapInArrow(_windows(length), "id long, window long, start int")
    windows = stored(windows, "repeat-windows")
    earliest = windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    single = windows.join(earliest, "window").where("id > low").select("id", "start", F.lit(1).alias("windows"))
    return whole.union(single)


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50
) -> DataFrame:
    """Cut every word covered by a run of ``length`` words that also occurs under a smaller id.

    Words are runs of anything but space and control white space, compared unchanged. All runs
    are judged on the input, so the first document with a passage keeps it. Returns the input
    rows with the cut text, ``n_words`` (words before) and ``n_removed``; input columns of those
    two names are replaced, all others pass through. A removed word goes with the white space
    after it; the rest of the text stays as it is.

    A null text comes back as an empty text. Texts under ``length`` words lose nothing. Rows of
    equal id never cut one another, and a null id neither cuts nor is cut. An empty table gives
    an empty result.
    """
    if length < 2 * ANCHOR_WORDS:
        raise ValueError(f"length must be at least {2 * ANCHOR_WORDS} words")
    docs = docs.drop("n_words", "n_removed")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    cuts = repeated_windows(source, length).groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    rows = docs.select(
        F.struct(*others).alias("row"),
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    schema = rows.select("row", "text").schema.add("n_words", "long").add("n_removed", "long")
    cut = rows.join(cuts, "id", "left").mapInArrow(_cut(length), schema)
    names = [F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns]
    return cut.select(*names, "n_words", "n_removed")
