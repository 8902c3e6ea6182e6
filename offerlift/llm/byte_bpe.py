"""Byte-level BPE encoding and decoding of whole texts.

A byte-level vocabulary writes each byte as one printable character, so that merges can work on
text. The vocabulary comes as a rank file (one ``base64(token) rank`` per line); its merges follow
from the ranks, since a token is always joined from the two tokens that the lower ranks make of
it. In each Arrow batch, the ``tokenizers`` library encodes every word that is new to the task's
process, and known words are looked up. Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from offerlift.llm.words import text_chunks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space and what follows it up to the next white space. No match of the split pattern goes on from
# a solid character into white space, so these words can be encoded one by one. U+001C to U+001F
# are white space to Python only.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
KNOWN_WORDS = 1_000_000
KNOWN_WORD_CHARS = 64


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(lines: Iterable[bytes]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens that ``token`` is joined from; None for a single byte."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        joined = [r if r < ranks[token] else len(ranks) for r in joined]
        at = joined.index(min(joined))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def build_tokenizer(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Tokenizer:
    characters = byte_characters()
    spelled = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.get):
        if pair := halves(token, ranks):
            merges.append((spelled[pair[0]], spelled[pair[1]]))
    tokenizer = Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


def load_vocabulary(rank_file: str, pattern: str = SPLIT_PATTERN) -> tuple[str, np.ndarray]:
    """The tokenizer's definition for ``word_encoder``, and the number of bytes of each token."""
    with open(rank_file, "rb") as lines:
        ranks = read_ranks(lines)
    sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int32)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return build_tokenizer(ranks, pattern).to_str(), sizes


def split_words(text: str) -> list[str]:
    """Cut a text into the words of ``WORD``, or into runs of them where that is faster."""
    if "\0" in text or text[:1] == " " or any(c + " " in text for c in (SPACES[:10] if text.isascii() else SPACES)):
        return WORD.findall(text)
    return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=2)
def word_encoder(definition: str, by_letters: bool = False) -> Callable[[list[str]], list[bytes]]:
    """Function from texts to their ids, as packed 32-bit integers.

    Ids of short words are kept for the next texts, up to a fixed number of words. ``by_letters`` says
    that the vocabulary splits by ``SPLIT_PATTERN``.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
    splitting = Tokenizer.from_str(definition)
    whole = Tokenizer(splitting.model)
    characters = dict(enumerate(byte_characters()))
    known: dict[str, bytes] = {}
    long: list[str] = []

    def add(tokenizer: Tokenizer, words: list[str], spelled: list[str]) -> None:
        if not words:
            return
        found = tokenizer.encode(spelled, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, dtype=np.int32).tobytes()
        ends = (4 * np.searchsorted(np.array(found.word_ids), np.arange(len(words)), side="right")).tolist()
        known.update(zip(words, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        long.extend(word for word in words if len(word) > KNOWN_WORD_CHARS)

    def learn(words: list[str]) -> None:
        """Add new words. Letters and the punctuation after them are two matches of the usual pattern, so they need no search for it."""
        marked, letters, others = [], set(), []
        for word in words:
            stem = word.rstrip(punctuation)
            if not by_letters or not stem.removeprefix(" ").isalpha():
                others.append(word)
                continue
            letters.add(stem)
            if len(stem) < len(word):
                marked.append((word, stem, word[len(stem) :]))
        add(splitting, others, others)
        stems = list(letters.difference(known))
        add(whole, stems, "\n".join(stems).encode().decode("latin-1").translate(characters).split(characters[10]))
        marks = list({mark for _, _, mark in marked}.difference(known))
        add(splitting, marks, marks)
        known.update((word, known[stem] + known[mark]) for word, stem, mark in marked)
        long.extend(word for word, _, _ in marked if len(word) > KNOWN_WORD_CHARS)

    def encode(texts: list[str]) -> list[bytes]:
        split = [split_words(text) for text in texts]
        words = set().union(*split)
        if len(known) + len(words) > KNOWN_WORDS:
            known.clear()
        learn(list(words.difference(known)))
        packed = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in long:
            known.pop(word, None)
        long.clear()
        return packed

    return encode


def character_ends(text: bytes, token_bytes: np.ndarray) -> np.ndarray:
    """For each token, how many characters of the text have begun where the token ends.

    A character split over several tokens counts from its first byte on.
    """
    begun = np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)
    return begun[np.cumsum(token_bytes) - 1].astype(np.int32) if len(token_bytes) else np.empty(0, dtype=np.int32)


def _encode(definition: str, by_letters: bool, sizes: bytes, offsets: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition, by_letters)
        token_sizes = np.frombuffer(sizes, dtype=np.int32)
        for batch in batches:
            for start, texts in text_chunks(batch.column("text")):
                texts = [t or "" for t in texts.to_pylist()]
                packed = encode(texts)
                bounds = pa.array(np.cumsum([0, *map(len, packed)], dtype=np.int64) // 4, pa.int32())
                columns = [batch.column("row").slice(start, len(texts)), pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))]
                if offsets:
                    ends = [character_ends(t.encode(), token_sizes[np.frombuffer(p, dtype=np.int32)]) for t, p in zip(texts, packed)]
                    columns.append(pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ends))))
                yield pa.RecordBatch.from_arrays(columns, ["row", "ids", "ends"][: len(columns)])

    return run


def encode_texts(
    docs: DataFrame,
    rank_file: str,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
    offsets: bool = False,
) -> DataFrame:
    """Replace each whole text by its token ids.

    Returns the input rows with column ``ids`` in place of the text. With ``offsets``, column ``ends`` says
    for each token how many characters of the text have begun where the token ends. Input
    columns of those names are replaced, all others pass through.

    Strings that look like special tokens are ordinary text. Null and empty texts give no ids. The
    rank file is read where the job starts and sent to the tasks; its size is that of the
    vocabulary. An empty table gives an empty result.
    """
    definition, sizes = load_vocabulary(rank_file, pattern)
    others = [c for c in docs.columns if c not in (text_column, "ids", "ends")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(f"`{text_column}`").cast("string").alias("text"))
    schema = rows.select("row").schema.add("ids", ArrayType(IntegerType()))
    if offsets:
        schema = schema.add("ends", ArrayType(IntegerType()))
    found = rows.mapInArrow(_encode(definition, pattern == SPLIT_PATTERN, sizes.tobytes(), offsets), schema)
    return found.select(*(F.col(f"row.`{c}`") for c in others), *found.columns[1:])


def _decode(tokens: list[bytes], ids_field: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("row").field(ids_field)
            ids, bounds = lists.flatten().to_numpy(), np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())))
            for start in range(0, len(lists), 256):
                ends = bounds[start : start + 257].tolist()
                decoded = [b"".join(map(tokens.__getitem__, ids[a:b].tolist())) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(start, len(decoded)), pa.array(decoded, pa.binary())], ["row", "decoded"])

    return run


def decode_ids(encoded: DataFrame, rank_file: str, ids_column: str = "ids") -> DataFrame:
    """Add column ``decoded``: the bytes that a row's token ids stand for.

    Bytes are joined before anything reads them as text, so characters split over tokens come back
    whole; ids cut inside a character give its first bytes. Null ids give no bytes. An unknown id stops the job.
    """
    with open(rank_file, "rb") as lines:
        ranks = read_ranks(lines)
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
    if ranks[tokens[-1]] != len(tokens) - 1:
        raise ValueError("the ranks must be 0, 1, 2 and so on")
    rows = encoded.select(F.struct(*(F.col(f"`{c}`") for c in encoded.columns)).alias("row"))
    found = rows.mapInArrow(_decode(tokens, encoded.columns.index(ids_column)), rows.select("row").schema.add("decoded", "binary"))
    return found.select(*(F.col(f"row.`{c}`") for c in encoded.columns if c != "decoded"), "decoded")
