"""Words of many texts at once as 64-bit hashes, and hashes of runs of words, in NumPy.

A word is a maximal run of bytes other than space and the control characters tab, line feed,
vertical tab, form feed and carriage return (``[^\\x20\\x09-\\x0D]+``). All five are single bytes
in UTF-8, so words can be found in the encoded text. The functions work on one Arrow string
array inside a task and never leave NumPy, so their cost is a few passes over the bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
RUN_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
CHUNK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string array; nulls become empty texts."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or len(texts) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES):
    """Cut an array into (first row, slice) pieces of about ``size`` bytes, one row at least."""
    _, offsets = string_buffers(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, texts.slice(start, end - start)
        start = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word.

    The last array has one entry more than there are texts.
    """
    if len(data) == 0:
        none = np.empty(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    solid = ~_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] |= solid[rows]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[inner > 0]
    last[inner - 1] |= solid[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the index of each text's first word."""
    data, offsets = string_buffers(texts)
    starts, ends, first = word_spans(data, offsets)
    if len(starts) == 0:
        return np.empty(0, dtype=np.uint64), first
    lengths = ends - starts
    solid = np.flatnonzero(~_SPACE[data])
    letters = data[solid]
    if lower:
        letters = _LOWER[letters]
    heads = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(letters)) - np.repeat(heads, lengths)
    values = (letters.astype(np.uint64) + np.uint64(1)) * powers(WORD_MULTIPLIER, int(lengths.max()))[place]
    return mix(np.add.reduceat(values, heads) + lengths.astype(np.uint64)), first


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; entry i is for the run that starts at i.

    Runs may cross from one text into the next; callers keep those that do not.
    """
    if len(words) < length:
        return np.empty(0, dtype=np.uint64)
    out = np.zeros(len(words) - length + 1, dtype=np.uint64)
    factor = powers(RUN_MULTIPLIER, length)
    if length <= 8:
        for i in range(length):
            out += words[i : i + len(out)] * factor[i]
        return mix(out)
    # Doubling: a run of 2n words is two runs of n words, so long runs take few passes.
    have, power, done = words, 1, 0
    rest = length
    while rest:
        if rest & 1:
            out += have[done : done + len(out)] * factor[done] if done else have[: len(out)]
            done += power
        rest >>= 1
        if rest:
            have = have[: len(have) - power] + have[power:] * factor[power]
            power *= 2
    return mix(out)
