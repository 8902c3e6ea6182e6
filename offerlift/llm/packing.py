"""Packing of documents into training sequences of several permitted lengths, by best fit.

Pieces are placed by falling size, each into the open sequence with the least room that still
holds it. Where none does, the permitted length is opened that costs least for each token it can
be filled with: long ones while many pieces wait, short ones for the last. In the end every
sequence shrinks to the shortest permitted length that holds its contents.

Each task packs the documents of its own partition, a window of some megabytes at a time, so
nothing is shuffled and a task's memory does not grow with the input.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlift.llm.byte_bpe import SPLIT_PATTERN, character_ends, default_rank_file, read_ranks
from offerlift.llm.words import text_chunks

WINDOW_BYTES = 16 << 20
CHARACTER_TOKENS = 4  # no character has more bytes, so none has more tokens
# Up to the last place where white space follows a solid character. No token reaches over such a place, and
# the texts on both sides have the same tokens apart as together.
WORD_END = re.compile(r"(?s:.*)[\S\x1c-\x1f](?=[^\S\x1c-\x1f])")

Encode = Callable[[str], np.ndarray]


def best_fit(sizes: Sequence[int], lengths: Sequence[int], overhead: int) -> list[tuple[int, list[int]]]:
    """Sequences as (length, indexes of their pieces); no size may be over the largest length."""
    lengths = sorted(lengths)
    waiting = sum(sizes)
    bins: list[list[int]] = []
    filled: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit n is set if an open sequence has room for n tokens
    for piece in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[piece]
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: ((n + overhead) / max(min(n, waiting), 1), n))
            chosen = len(bins)
            bins.append([])
            filled.append(0)
        bins[chosen].append(piece)
        filled[chosen] += size
        waiting -= size
        by_room.setdefault(room - size, []).append(chosen)
        rooms |= 1 << (room - size)
    return [(next(n for n in lengths if n >= used), pieces) for used, pieces in zip(filled, bins)]


def _fitting(text: str, longest: int, encode: Encode) -> Iterator[tuple[np.ndarray, str]]:
    """(tokens, text) of the whole text, or of its halves where it has too many tokens."""
    ids = encode(text)
    if len(ids) <= longest:
        yield ids, text
    else:
        yield from _fitting(text[: len(text) // 2], longest, encode)
        yield from _fitting(text[len(text) // 2 :], longest, encode)


def cut_text(text: str, ids: np.ndarray, ends: np.ndarray, longest: int, encode: Encode) -> Iterator[tuple[np.ndarray, str]]:
    """(tokens, text) of pieces with at most ``longest`` tokens each, cut between words where possible.

    ``ids`` are the text's tokens and ``ends`` their ``character_ends``. A word is cut only if it is too long for a
    piece; what is left and right of such a cut can have other tokens than before, so it is encoded again.
    """
    start = first = 0
    between_words = True
    while start < len(text):
        cut, after, cut_between = len(text), len(ends), True
        if after - first > longest:
            cut = int(ends[first + longest - 1])
            cut -= int(ends[first + longest] == cut)  # the last character goes on in the next token
            word_end = WORD_END.match(text, start, cut + 1)
            cut_between = word_end is not None
            cut = word_end.end() if word_end else cut
            after = int(np.searchsorted(ends, cut, side="right"))
        if between_words and cut_between:
            yield ids[first:after], text[start:cut]
        else:
            yield from _fitting(text[start:cut], longest, encode)
        start, first, between_words = cut, after, cut_between


def _pieces(doc_ids: pa.Array, texts: pa.Array, longest: int, encode: Encode, token_bytes: np.ndarray) -> Iterator[tuple]:
    """(id, tokens before it, tokens, text) of each document or, if it is too long, of its pieces."""
    for doc_id, text in zip(doc_ids.to_pylist(), texts.to_pylist()):
        text = text or ""
        ids = encode(text)
        if len(ids) <= longest:
            yield doc_id, 0, ids, text
            continue
        before = 0
        for piece, part in cut_text(text, ids, character_ends(text.encode(), token_bytes[ids]), longest, encode):
            yield doc_id, before, piece, part
            before += len(piece)


def _pack(lengths: tuple[int, ...], overhead: int, ranks: dict[bytes, int], separator: int):
    def packed(pieces: list[tuple]) -> pa.RecordBatch:
        bins = best_fit([len(p[2]) + 1 for p in pieces], lengths, overhead)
        column = lambda k, kind: pa.array([[pieces[i][k] for i in members] for _, members in bins], pa.list_(kind))
        sizes = [sum(len(pieces[i][2]) + 1 for i in members) for _, members in bins]
        end = np.array([separator], dtype=np.int32)
        ids = np.concatenate([part for _, members in bins for i in members for part in (pieces[i][2], end)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([length for length, _ in bins], pa.int32()),
                pa.array(sizes, pa.int32()),
                pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(ids)),
                column(0, pa.int64()),
                column(1, pa.int32()),
                column(3, pa.string()),
            ],
            ["length", "n_tokens", "ids", "doc_ids", "first_tokens", "texts"],
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int32)
        token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        window: list[tuple] = []
        held = 0
        for batch in batches:
            for start, texts in text_chunks(batch.column("text")):
                window.extend(_pieces(batch.column("id").slice(start, len(texts)), texts, max(lengths) - 1, encode, token_bytes))
                held += texts.nbytes
                if held > WINDOW_BYTES:
                    yield packed(window)
                    window, held = [], 0
        if window:
            yield packed(window)

    return run


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lengths: tuple[int, ...] = (512, 1024, 2048),
    overhead: int = 16,
    rank_file: str | None = None,
) -> DataFrame:
    """Training sequences of at most ``length`` tokens, filled with whole documents where possible.

    Tokens are those of the byte-level vocabulary in ``rank_file``, by default ``byte_bpe_50k.tiktoken`` in
    the folder that ``TOKENIZER_DIR`` names. Returns one row per sequence: ``length`` (one of ``lengths``),
    ``n_tokens``, the token ``ids``, and for every piece in it ``doc_ids``, ``first_tokens`` (how many tokens of its
    document come before the piece) and ``texts``. Each text is tokenized by itself, and the first id that the
    vocabulary leaves free stands after every piece; it counts in ``n_tokens``.
    ``overhead`` is the cost of a sequence in tokens, besides its length.

    A document over the largest length is cut between words, and a word over it between characters;
    the pieces in order give back the whole text. Null and empty texts leave only
    their separator. Repeated rows and null ids are packed like others. Other columns are ignored,
    whatever their names. An empty table gives an empty result.
    """
    if not lengths or min(lengths) < 1 or max(lengths) <= CHARACTER_TOKENS:
        raise ValueError(f"lengths must be positive, and the largest over {CHARACTER_TOKENS}")
    with open(rank_file or default_rank_file(), "rb") as lines:
        ranks = read_ranks(lines)
    source = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    return source.mapInArrow(
        _pack(tuple(lengths), overhead, ranks, max(ranks.values()) + 1),
        "length int, n_tokens int, ids array<int>, doc_ids array<long>, first_tokens array<int>, texts array<string>",
    )
