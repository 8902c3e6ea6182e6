"""Context-triggered piecewise hashing: short fingerprints of whole texts that can be compared.

A rolling hash over the last seven bytes decides where a text is cut, so an edit moves only the
cuts around it. Each piece gives one character of the signature. The block size, a power of two,
is the smallest one that leaves at most 64 pieces. A fingerprint holds the signatures at that
size and at twice the size: ``size:signature:signature``. Texts whose block sizes differ by a
factor of two can still be compared, by the signatures for the size they share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlift.llm.groups import group_bounds
from offerlift.llm.words import mix, string_buffers, text_chunks

WINDOW = 7
PIECES = 64
COMMON_RUN = 4
CHUNK_BYTES = 1 << 20
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
ROLLING_MULTIPLIER = np.uint32(0x01000193)


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """Hash of the window that ends at each byte; the first windows start before the data."""
    padded = np.concatenate((np.zeros(WINDOW - 1, dtype=np.uint32), data.astype(np.uint32)))
    found = padded[: len(data)].copy()
    for i in range(1, WINDOW):
        found *= ROLLING_MULTIPLIER
        found += padded[i : i + len(data)]
    found ^= found >> np.uint32(15)
    found *= np.uint32(0x2C1B3C6D)
    found ^= found >> np.uint32(13)
    return found


def text_fingerprints(texts: pa.Array, below: int = 2) -> list[str]:
    """Fingerprint of every text of an Arrow string array; equal texts have equal fingerprints.

    The search for a text's block size starts ``below`` powers of two under the size that its length suggests.
    Texts that repeat themselves may need a smaller one still and go through a second search.
    """
    data, offsets = string_buffers(texts)
    sizes = np.diff(offsets)
    # Empty bytes between the texts keep a window from reaching into the text before.
    starts = offsets[:-1] + (WINDOW - 1) * np.arange(len(sizes))
    spaced = np.zeros(len(data) + (WINDOW - 1) * len(sizes), dtype=np.uint8)
    place = np.arange(len(data)) + np.repeat((WINDOW - 1) * np.arange(len(sizes)), sizes)
    spaced[place] = data
    rolled = rolling_hash(spaced)
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(rolled, dtype=np.uint64)))

    level = np.maximum(0, np.log2(np.maximum(sizes, 1) / PIECES).astype(np.int64) - below)
    lowest = level.copy()
    mask = np.repeat(((np.int64(1) << level) - 1).astype(np.uint32), sizes)
    inside = rolled[place]
    cuts = np.flatnonzero((inside & mask) == 0)
    row = np.searchsorted(offsets, cuts, side="right") - 1
    hashes = inside[cuts] | np.uint32(1 << 31)
    zeros = np.log2((hashes & (~hashes + np.uint32(1))).astype(np.float64)).astype(np.int64)
    cuts = place[cuts]
    while True:
        crowded = np.bincount(row[zeros >= level[row]], minlength=len(sizes)) >= PIECES
        crowded &= level < 31
        if not crowded.any():
            break
        level[crowded] += 1

    some = np.flatnonzero(sizes)
    signatures = []
    for extra in (0, 1):
        chosen = zeros >= np.minimum(level + extra, 31)[row]
        ends = np.unique(np.concatenate((cuts[chosen], starts[some] + sizes[some] - 1)))
        owner = np.searchsorted(starts, ends, side="right") - 1
        begins = np.concatenate(([0], ends[:-1] + 1))
        first = group_bounds(owner)[:-1] if len(ends) else np.empty(0, dtype=np.int64)
        begins[first] = starts[owner[first]]
        pieces = mix(total[ends + 1] - total[begins]) >> np.uint64(58)
        letters = ALPHABET[pieces.astype(np.int64)].tobytes().decode()
        at = np.searchsorted(owner, np.arange(len(sizes) + 1)).tolist()
        signatures.append([letters[a : min(b, a + PIECES)] for a, b in zip(at, at[1:])])
    found = [f"{1 << n}:{one}:{two}" for n, one, two in zip(level.tolist(), *signatures)]
    again = np.flatnonzero((level == lowest) & (level > 0))
    if len(again):
        for i, smaller in zip(again.tolist(), text_fingerprints(texts.take(pa.array(again)), below + 6)):
            found[i] = smaller
    return found


def signature_likeness(left: list[str], right: list[str]) -> np.ndarray:
    """1 minus the edit distance over the joint length, where an edit inserts or deletes a character.

    Signatures without a common run of four characters (all of a shorter one) get 0: so much
    likeness arises by chance. All pairs go through one bit-parallel pass over the characters.
    """
    size_a, size_b = (np.array([len(s) for s in side], dtype=np.int64) for side in (left, right))
    a, b = (np.frombuffer("".join(s.ljust(PIECES, "\0") for s in side).encode(), dtype=np.uint8).reshape(-1, PIECES) for side in (left, right))
    rows, one = np.arange(len(a)), np.uint64(1)
    places = np.zeros((len(a), 128), dtype=np.uint64)
    for i in range(PIECES):
        places[rows, a[:, i]] |= one << np.uint64(i)
    places[:, 0] = 0
    free = np.full(len(a), ~np.uint64(0))
    runs = [np.zeros(len(a), dtype=np.uint64) for _ in range(COMMON_RUN)]
    longest = np.zeros(len(a), dtype=np.int64)
    for i in range(PIECES):
        match = places[rows, b[:, i]]
        free = (free + (free & match)) | (free & ~match)
        runs = [match, *((run << one) & match for run in runs[:-1])]
        for n, run in enumerate(runs, 1):
            longest = np.where(run != 0, np.maximum(longest, n), longest)
    common = np.bitwise_count(~free).astype(np.float64)
    alike = 2 * common / np.maximum(size_a + size_b, 1)
    return np.where(longest >= np.minimum(COMMON_RUN, np.maximum(np.minimum(size_a, size_b), 1)), alike, 0.0)


def fingerprint_likeness(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness from 0 to 1 of fingerprints, by the signatures for a block size that both hold."""
    found = np.zeros(len(left))
    jobs: tuple[list, list, list] = ([], [], [])
    for i, (x, y) in enumerate(zip(left, right)):
        if x == y:
            found[i] = 1.0
            continue
        (size_x, *own), (size_y, *other) = x.split(":"), y.split(":")
        size_x, size_y = int(size_x), int(size_y)
        for one, a in zip((size_x, 2 * size_x), own):
            for two, b in zip((size_y, 2 * size_y), other):
                if one == two:
                    for column, value in zip(jobs, (i, a, b)):
                        column.append(value)
    if jobs[0]:
        np.maximum.at(found, jobs[0], signature_likeness(jobs[1], jobs[2]))
    return found


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(start, len(texts)), pa.array(text_fingerprints(texts), pa.string())], ["row", "found"]
            )


def _likeness(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [batch.column(c).fill_null("1::").to_pylist() for c in ("left", "right")]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(fingerprint_likeness(*sides))], ["row", "found"])


def _with_column(df: DataFrame, function, into: str, kind: str, **inputs: str) -> DataFrame:
    others = [c for c in df.columns if c != into]
    rows = df.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), *(F.col(f"`{c}`").cast("string").alias(n) for n, c in inputs.items()))
    found = rows.mapInArrow(function, rows.select("row").schema.add("found", kind))
    return found.select(*(F.col(f"row.`{c}`") for c in others), F.col("found").alias(into))


def add_fingerprints(docs: DataFrame, text_column: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text.

    Equal texts have equal fingerprints. Null and empty texts get ``1::``. An input column named
    ``into`` is replaced, all others pass through, and row order within a partition is kept. An
    empty table gives an empty result.
    """
    return _with_column(docs, _fingerprints, into, "string", text=text_column)


def add_likeness(pairs: DataFrame, left: str, right: str, into: str = "likeness") -> DataFrame:
    """Add the likeness (0 to 1) of two fingerprint columns; a null counts as an empty text's."""
    return _with_column(pairs, _likeness, into, "double", left=left, right=right)
