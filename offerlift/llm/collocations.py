"""Phrases whose words stand together more often than the counts of their parts suggest.

Counting goes level by level. A phrase can only be frequent if the two phrases that are one word shorter
are, so a pass over the texts lists only phrases whose parts passed. Tasks know frequent parts as
marks in a bit field of fixed size: phrases may share a mark, which lets some through too many and
loses none. The phrases that are left become double-array tries of a bounded size. Each trie is
broadcast in turn, and tasks walk it from all words of their texts at once.

Until the end a word is a 64-bit hash of its language and letters.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlift.llm.words import mix, string_buffers, text_chunks, word_hashes, word_spans
from offerlift.session import stored

NO_LANGUAGE = "und"
MARK_BITS = 27
HELD_ROWS = 2_000_000
TRIE_PHRASES = 2_000_000
DIGIT_BITS = 4
SALTS = 64

# Bytes that end a piece of text become line feeds, tabs become blanks, A to Z lower case.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = 10
_PLAIN[9] = 32

# A phrase of two words has 0 as its third, a single word also as its second.
WORDS = ["w1", "w2", "w3"]
COUNTED = "w1 long, w2 long, w3 long, n long"


@dataclass(frozen=True)
class Tokens:
    """All words of some texts."""

    symbols: np.ndarray  # number of the language and word
    left: np.ndarray  # words from here to the end of the piece
    row: np.ndarray  # text that holds the word
    letters: pa.Array  # every word, and between two words what separates them


def _language_number(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def tokens(texts: pa.Array, langs: pa.Array) -> Tokens:
    """Words of every text, split into pieces at punctuation and line breaks."""
    data, offsets = string_buffers(texts)
    data, offsets = _PLAIN[data], offsets.astype(np.int64)
    hashes, first = word_hashes(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)))
    starts, ends, _ = word_spans(data, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    known = langs.dictionary_encode()
    numbers = np.array([_language_number(x) for x in known.dictionary.to_pylist()], dtype=np.uint64)
    symbols = mix(hashes + numbers[known.indices.to_numpy(zero_copy_only=False)[row]])
    piece = np.searchsorted(np.flatnonzero(data == 10), starts) + row
    place = np.arange(len(piece))
    ends_piece = np.append(np.flatnonzero(piece[1:] != piece[:-1]), len(piece) - 1)
    left = ends_piece[np.searchsorted(ends_piece, place)] - place + 1 if len(piece) else place
    bounds = np.stack([starts, ends], axis=1).ravel()
    letters = pa.LargeStringArray.from_buffers(max(len(bounds) - 1, 0), pa.py_buffer(bounds), pa.py_buffer(data))
    return Tokens(symbols, left, row, letters)


def _each_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Tokens]]:
    for batch in batches:
        for start, texts in text_chunks(batch.column("text")):
            langs = batch.column("lang").slice(start, len(texts))
            found = tokens(texts, langs)
            if len(found.symbols):
                yield langs, found


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word, summed over many texts before they leave the task."""
    held: list[pa.Table] = []

    def summed() -> list[pa.RecordBatch]:
        counts = pa.concat_tables(held).group_by(["lang", "word", "w1"]).aggregate([("n", "sum")])
        return counts.select(["lang", "word", "w1", "n_sum"]).rename_columns(["lang", "word", "w1", "n"]).to_batches()

    for langs, found in _each_chunk(batches):
        symbols, at, n = np.unique(found.symbols, return_index=True, return_counts=True)
        words = found.letters.take(pa.array(2 * at)).cast(pa.string())
        columns = [langs.take(pa.array(found.row[at])), words, pa.array(symbols.view(np.int64)), pa.array(n)]
        held.append(pa.table(columns, ["lang", "word", "w1", "n"]))
        if sum(len(t) for t in held) >= HELD_ROWS // 4:
            yield from summed()
            held = []
    if held:
        yield from summed()


# ----------------------------------------------------------------------------------------------
# Candidates
# ----------------------------------------------------------------------------------------------


def _mark(words: list[np.ndarray]) -> np.ndarray:
    """Bit of each phrase in the field of marks; the same as :func:`_mark_column`."""
    bit = words[0]
    for i, word in enumerate(words[1:], 1):
        bit = bit ^ (word >> np.uint64(7 * i))
    return bit & np.uint64((1 << MARK_BITS) - 1)


def _mark_column(length: int) -> Column:
    bit = F.col(WORDS[0])
    for i, word in enumerate(WORDS[1:length], 1):
        bit = bit.bitwiseXOR(F.shiftrightunsigned(word, 7 * i))
    return bit.bitwiseAND(F.lit((1 << MARK_BITS) - 1))


def marked_phrases(phrases: DataFrame, length: int) -> np.ndarray:
    """Bit field with the marks of all phrases: 16 MB, however many there are."""
    bits = phrases.select(_mark_column(length).alias("bit"))
    slots = bits.groupBy(F.shiftright("bit", 5).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 31 AS int)))").alias("ones"))
    found = slots.toArrow()
    marks = np.zeros(1 << (MARK_BITS - 5), dtype=np.uint32)
    marks[found["slot"].to_numpy()] = found["ones"].to_numpy().astype(np.uint32)
    return marks


def _summed_phrases(words: list[np.ndarray]) -> pa.RecordBatch:
    key = words[0].copy()
    for word in words[1:]:
        key = mix(key) + word
    _, at, n = np.unique(key, return_index=True, return_counts=True)
    columns = [word[at].view(np.int64) for word in words]
    columns += [np.zeros(len(at), dtype=np.int64)] * (len(WORDS) - len(words))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in [*columns, n]], [*WORDS, "n"])


def _possible_phrases(length: int, shared):
    """Phrases of ``length`` words whose two parts of one word less are marked, with their number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        held: list[list[np.ndarray]] = []
        for _, found in _each_chunk(batches):
            if len(found.symbols) < length:
                continue
            bit = _mark([found.symbols[i : len(found.symbols) - length + 2 + i] for i in range(length - 1)])
            frequent = (marks[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
            at = np.flatnonzero(frequent[:-1] & frequent[1:] & (found.left[: len(frequent) - 1] >= length))
            held.append([found.symbols[at + i] for i in range(length)])
            if sum(len(h[0]) for h in held) >= HELD_ROWS:
                yield _summed_phrases([np.concatenate(c) for c in zip(*held)])
                held = []
        if held:
            yield _summed_phrases([np.concatenate(c) for c in zip(*held)])

    return run


# ----------------------------------------------------------------------------------------------
# Tries
# ----------------------------------------------------------------------------------------------


@dataclass(frozen=True)
class PhraseTrie:
    """Double-array trie over words.

    A word's number in the trie is its place among the trie's words by frequency. The first word of a
    phrase leads to a state of its own; each further word is read as digits of four bits, so
    that a state has few successors. The successor of ``state`` by ``digit`` is ``base[state] + digit`` if
    ``check`` there names ``state``. Ranges of successors never overlap.
    """

    hashes: np.ndarray
    numbers: np.ndarray
    digits: int
    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray
    phrases: np.ndarray

    @classmethod
    def build(cls, phrases: np.ndarray) -> "PhraseTrie":
        """``phrases`` has one row each: the hashes of its words, 0 where it has no more."""
        hashes, uses = np.unique(phrases[phrases != 0], return_counts=True)
        numbers = np.empty(len(hashes), dtype=np.int32)
        numbers[np.argsort(-uses, kind="stable")] = np.arange(len(hashes), dtype=np.int32)
        spelled = np.where(phrases != 0, numbers[np.minimum(np.searchsorted(hashes, phrases), len(hashes) - 1)], -1)
        order = np.lexsort(spelled.T[::-1])
        phrases, spelled = phrases[order], spelled[order]
        digits = max(1, math.ceil(len(hashes).bit_length() / DIGIT_BITS))

        # State 0 is the root, states 1 to n follow it by each of the n words.
        base = np.zeros(len(hashes) + 1, dtype=np.int32)
        check = np.zeros(len(hashes) + 1, dtype=np.int32)
        check[0] = -1
        ends = np.zeros(len(phrases), dtype=np.int64)
        alive, state = np.arange(len(phrases)), 1 + spelled[:, 0].astype(np.int64)
        for word in spelled.T[1:]:
            ends[alive] = state
            more = word[alive] >= 0
            alive, state = alive[more], state[more]
            if not len(alive):
                break
            for shift in reversed(range(0, digits * DIGIT_BITS, DIGIT_BITS)):
                digit = (word[alive] >> shift) & ((1 << DIGIT_BITS) - 1)
                heads = np.flatnonzero(np.append(True, state[1:] != state[:-1]))
                tails = np.append(heads[1:], len(state)) - 1
                spans = digit[tails] - digit[heads] + 1
                base[state[heads]] = len(base) + np.cumsum(spans) - spans - digit[heads]
                base = np.append(base, np.zeros(spans.sum(), dtype=np.int32))
                check = np.append(check, np.full(spans.sum(), -1, dtype=np.int32))
                following = base[state] + digit
                check[following] = state
                state = following
        ends[alive] = state
        room = 1 << DIGIT_BITS
        base, check = np.append(base, np.zeros(room, dtype=np.int32)), np.append(check, np.full(room, -1, dtype=np.int32))
        accepts = np.full(len(base), -1, dtype=np.int32)
        accepts[ends] = np.arange(len(phrases))
        return cls(hashes, numbers, digits, base, check, accepts, phrases)

    def count(self, symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Occurrences of every phrase in a row of words, found from all words at once."""
        at = np.minimum(np.searchsorted(self.hashes, symbols), len(self.hashes) - 1)
        number = np.where(self.hashes[at] == symbols, self.numbers[at], -1)
        place = np.flatnonzero(number >= 0)
        state = 1 + number[place]
        counts = np.zeros(len(self.phrases), dtype=np.int64)
        for word in range(self.phrases.shape[1]):
            if word:
                inside = left[place] > word
                place, state = place[inside], state[inside]
                following = number[place + word]
                known = following >= 0
                place, state, following = place[known], state[known], following[known]
                for shift in reversed(range(0, self.digits * DIGIT_BITS, DIGIT_BITS)):
                    reached = self.base[state] + ((following >> shift) & ((1 << DIGIT_BITS) - 1))
                    held = self.check[reached] == state
                    place, state, following = place[held], reached[held], following[held]
            accepted = self.accepts[state]
            counts += np.bincount(accepted[accepted >= 0], minlength=len(counts))
        return counts


def _count_phrases(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared.value
        counts = np.zeros(len(trie.phrases), dtype=np.int64)
        for _, found in _each_chunk(batches):
            counts += trie.count(found.symbols, found.left)
        some = np.flatnonzero(counts)
        columns = [pa.array(c.view(np.int64)) for c in np.ascontiguousarray(trie.phrases[some].T)]
        yield from pa.table([*columns, pa.array(counts[some])], [*WORDS, "n"]).to_batches(max_chunksize=100_000)

    return run


def count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Exact occurrences of every phrase in the texts, by one trie for each block of phrases."""
    blocks = max(1, math.ceil(phrases.count() / TRIE_PHRASES))
    counted = []
    for block in range(blocks):
        part = phrases.where(F.pmod(F.xxhash64(*WORDS), F.lit(blocks)) == block).select(*WORDS).toArrow()
        if not len(part):
            continue
        trie = PhraseTrie.build(np.stack([part[w].to_numpy() for w in WORDS], axis=1).view(np.uint64))
        shared = texts.sparkSession.sparkContext.broadcast(trie)
        found = texts.mapInArrow(_count_phrases(shared), COUNTED)
        counted.append(stored(found.groupBy(*WORDS).agg(F.sum("n").alias("n")), "phrase-counts"))
        shared.destroy()
    return reduce(DataFrame.union, counted) if counted else phrases.select(*WORDS, "n")


# ----------------------------------------------------------------------------------------------
# Scores
# ----------------------------------------------------------------------------------------------


def _with_weakest_cut(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add counts ``l`` and ``r`` of the parts at the cut with the lowest score, and that score."""
    none = F.lit(0).cast("long")
    part = lambda cut, side, *words: F.struct(
        F.lit(cut).alias("cut"), F.lit(side).alias("side"), *((words[i] if i < len(words) else none).alias(f"p{i + 1}") for i in range(3))
    )
    w1, w2, w3 = (F.col(w) for w in WORDS)
    parts = F.when(w3 == 0, F.array(part(1, "l", w1), part(1, "r", w2))).otherwise(
        F.array(part(1, "l", w1), part(1, "r", w2, w3), part(2, "l", w1, w2), part(2, "r", w3))
    )
    known = counts.select(*(F.col(w).alias(f"p{i + 1}") for i, w in enumerate(WORDS)), F.col("n").alias("held"))
    cuts = phrases.select(*WORDS, F.col("n").alias("a"), F.explode(parts).alias("part")).select(*WORDS, "a", "part.*").join(known, ["p1", "p2", "p3"])
    side = lambda cut, name: F.max(F.when((F.col("cut") == cut) & (F.col("side") == name), F.col("held"))).cast("decimal(19,0)")
    sides = cuts.groupBy(*WORDS, "a").agg(*(side(cut, name).alias(f"{name}{cut}") for cut in (1, 2) for name in "lr"))
    squared = "CAST(1000000 AS decimal(7,0)) * CAST(a AS decimal(15,0)) * CAST(a AS decimal(15,0))"
    scored = sides.withColumns({f"s{cut}": F.expr(f"({squared}) div (l{cut} * r{cut})") for cut in (1, 2)})
    second = F.coalesce(F.col("s2") < F.col("s1"), F.lit(False))
    chosen = lambda name: F.when(second, F.col(f"{name}2")).otherwise(F.col(f"{name}1")).cast("long")
    return scored.select(*WORDS, "a", chosen("l").alias("l"), chosen("r").alias("r"), chosen("s").alias("score"))


def mine_collocations(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = 10, inside_percent: int = 50, k: int = 2000
) -> DataFrame:
    """The ``k`` strongest phrases of two or three words in each language.

    Texts are lower-cased from A to Z, cut into pieces at ``. , ; : ! ?`` and line breaks, and those into
    words at blanks and tabs. With ``n`` words in a language, a phrase that stands there ``a >= least``
    times is cut in two parts that stand there ``l`` and ``r`` times; its score is ``1000000 * a * a / (l * r)``
    rounded down, at the cut where that is lowest (of equal ones the first). A phrase is left out
    if a longer one that contains it has ``inside_percent`` of its occurrences or more.

    Returns lang, rank (from 1, by score, then ``a``, both falling, then phrase), phrase, a, l, r, n
    and score. A null language counts as ``und``. Null and empty texts hold no words, repeated rows count
    each time, and an empty table gives an empty result. Other columns are ignored.
    """
    lang = F.coalesce(F.col(f"`{lang_column}`").cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.col(f"`{text_column}`").cast("string").alias("text"))
    context = docs.sparkSession.sparkContext
    none = F.lit(0).cast("long")

    words = texts.mapInArrow(_word_counts, "lang string, word string, w1 long, n long")
    words = stored(words.groupBy("lang", "word", "w1").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)
    single = frequent.select("w1", none.alias("w2"), none.alias("w3"), "n")

    levels = [single]
    for length in (2, 3):
        shared = context.broadcast(marked_phrases(levels[-1], length - 1))
        possible = texts.mapInArrow(_possible_phrases(length, shared), COUNTED)
        possible = possible.groupBy(*WORDS).agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        levels.append(stored(possible, "possible-phrases"))
        shared.destroy()
    phrases = count_phrases(texts, levels[1].union(levels[2])).where(F.col("n") >= least)

    scored = _with_weakest_cut(phrases, single.union(phrases))
    longer = phrases.where("w3 != 0").select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "n")
    longer = longer.groupBy("p.w1", "p.w2").agg(F.max("n").alias("inside")).withColumn("w3", none)
    kept = scored.join(longer, WORDS, "left").where(F.coalesce(100 * F.col("inside") < inside_percent * F.col("a"), F.lit(True)))
    for i, column in enumerate(WORDS, 1):
        spelled = frequent.select(F.col("w1").alias(column), F.col("word").alias(f"word{i}"), *([F.col("lang")] if i == 1 else []))
        kept = kept.join(spelled, column, "left")
    kept = kept.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "l", "r", "score")

    # The best of each share first, so that one task never sorts all phrases of a common language.
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SALTS))
    kept = kept.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best))).where(F.col("place") <= k)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= k)
    return kept.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score"
    )
