"""Secret scan: fixed patterns, and formats learned from the credentials that these find.

The patterns label credentials of each kind. A prefix tree of their character classes, with counts,
becomes a probabilistic automaton by merging states whose futures are statistically compatible.
One automaton is inferred for each kind and one for ordinary long strings. Every long string is
then scored: it is a secret if a kind's automaton gives it a likelihood typical for that kind and
clearly above that of ordinary strings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

from offerlift.llm.words import text_chunks
from offerlift.session import stored

KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"
ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LONG = 16
KEYWORDS = ("passw", "secret", "token", "api")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20
LONGEST_EXAMPLE = 128
SECRETS = ArrayType(
    StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()).add("by_pattern", BooleanType())
)

#: Character classes that the automata read, with the number of characters in each.
CLASSES = {"0": "0123456789", "a": "abcdef", "g": "ghijklmnopqrstuvwxyz", "A": "ABCDEF", "G": "GHIJKLMNOPQRSTUVWXYZ"}
_TO_CLASS = str.maketrans({c: name for name, members in CLASSES.items() for c in members})
_CLASS_BITS = {name: math.log2(len(members)) for name, members in CLASSES.items()}


def strings_from(length: int) -> re.Pattern:
    """Pattern of whole strings of at least ``length`` characters that credentials are made of."""
    return re.compile(rf"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{{{length},}}")


def covered_characters(strings: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[int]:
    """How many characters of each string lie in any span. Both lists are in order; strings do not overlap."""
    merged: list[list[int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    counts, first = [], 0
    for start, end in strings:
        while first < len(merged) and merged[first][1] <= start:
            first += 1
        covered, at = 0, first
        while at < len(merged) and merged[at][0] < end:
            covered += min(end, merged[at][1]) - max(start, merged[at][0])
            at += 1
        counts.append(covered)
    return counts


def pattern_spans(text: str, strings: re.Pattern = strings_from(LONG)) -> tuple[list[tuple[int, int, int, str]], list[tuple[int, int]]]:
    """Spans that the fixed patterns find, as (start, end, kind's number, credential), and all spans of ``strings``."""
    found, long = [], [m.span() for m in strings.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        found += [(*m.span(), 0, m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    # Both other kinds are made of characters of long strings, and are long themselves.
    for start, end in long:
        if text.find("AKIA", start, end) >= 0:
            found += [(*m.span(), 1, m[0]) for m in ACCESS.finditer(text, start, end) if len(m[0]) >= LEAST_ACCESS]
        if end - start >= 24:
            found += [(*m.span(), 2, m[0]) for m in HEX.finditer(text, start, end)]
    return sorted(found), long


@dataclass
class Automaton:
    """Deterministic probabilistic automaton; state 0 is the start."""

    count: list[int] = field(default_factory=lambda: [0])
    ends: list[int] = field(default_factory=lambda: [0])
    moves: list[dict[str, int]] = field(default_factory=lambda: [{}])
    taken: list[dict[str, int]] = field(default_factory=lambda: [{}])

    def add(self, symbols: str, times: int) -> None:
        """Count a string along its path in the prefix tree."""
        state = 0
        self.count[0] += times
        for symbol in symbols:
            following = self.moves[state].get(symbol)
            if following is None:
                following = self.moves[state][symbol] = len(self.count)
                for values, new in ((self.count, 0), (self.ends, 0), (self.moves, {}), (self.taken, {})):
                    values.append(new)
            self.taken[state][symbol] = self.taken[state].get(symbol, 0) + times
            self.count[following] += times
            state = following
        self.ends[state] += times

    def score(self, text: str) -> float:
        """Mean log2-likelihood of a string's characters and its end."""
        total, state = 0.0, 0
        for symbol in text.translate(_TO_CLASS):
            seen = self.count[state] if state is not None else 0
            took = self.taken[state].get(symbol, 0) if seen else 0
            total += math.log2((took + 0.01) / (seen + 0.1)) - _CLASS_BITS.get(symbol, 0.0)
            state = self.moves[state].get(symbol) if seen else None
        seen, ended = (self.count[state], self.ends[state]) if state is not None else (0, 0)
        return (total + math.log2((ended + 0.01) / (seen + 0.1))) / (len(text) + 1)


def _differ(a: int, n: int, b: int, m: int, doubt: float) -> bool:
    """Hoeffding's bound on the difference of two observed shares."""
    return n > 0 and m > 0 and abs(a / n - b / m) > math.sqrt(0.5 * math.log(2 / doubt)) * (n**-0.5 + m**-0.5)


def _compatible(tree: Automaton, one: int, two: int, doubt: float) -> bool:
    waiting = [(one, two)]
    while waiting:
        one, two = waiting.pop()
        n, m = tree.count[one], tree.count[two]
        if _differ(tree.ends[one], n, tree.ends[two], m, doubt):
            return False
        for symbol in tree.taken[one].keys() | tree.taken[two].keys():
            if _differ(tree.taken[one].get(symbol, 0), n, tree.taken[two].get(symbol, 0), m, doubt):
                return False
            if symbol in tree.moves[one] and symbol in tree.moves[two]:
                waiting.append((tree.moves[one][symbol], tree.moves[two][symbol]))
    return True


def _fold(tree: Automaton, into: int, state: int) -> None:
    """Add the counts of a subtree to the part of the automaton it is merged with."""
    waiting = [(into, state)]
    while waiting:
        into, state = waiting.pop()
        tree.count[into] += tree.count[state]
        tree.ends[into] += tree.ends[state]
        for symbol, times in tree.taken[state].items():
            tree.taken[into][symbol] = tree.taken[into].get(symbol, 0) + times
            if symbol in tree.moves[into]:
                waiting.append((tree.moves[into][symbol], tree.moves[state][symbol]))
            else:
                tree.moves[into][symbol] = tree.moves[state][symbol]


def infer_automaton(examples: dict[str, int], doubt: float = 0.05) -> Automaton:
    """Merge compatible states of the examples' prefix tree, from the start outwards."""
    tree = Automaton()
    for symbols in sorted(examples):
        tree.add(symbols, examples[symbols])
    settled = [0]
    border = [(0, symbol) for symbol in sorted(tree.moves[0])]
    while border:
        parent, symbol = border.pop(0)
        state = tree.moves[parent][symbol]
        if state in settled:
            continue
        for old in settled:
            if _compatible(tree, old, state, doubt):
                tree.moves[parent][symbol] = old
                _fold(tree, old, state)
                break
        else:
            settled.append(state)
        border = [(s, c) for s in settled for c in sorted(tree.moves[s]) if tree.moves[s][c] not in settled]
    return tree


@dataclass(frozen=True)
class SecretFormats:
    """An automaton, the least typical score and the shortest typical length for each kind, and the automaton of ordinary strings."""

    automata: dict[str, Automaton]
    least: dict[str, float]
    shortest: dict[str, int]
    ordinary: Automaton | None
    margin: float

    def kind_of(self, text: str) -> int | None:
        """Number of the kind whose format fits best, if one fits."""
        scores = [(self.automata[k].score(text), -i) for i, k in enumerate(KINDS) if len(text) >= self.shortest.get(k, math.inf)]
        fitting = [(score, i) for score, i in scores if score >= self.least[KINDS[-i]]]
        if not fitting or self.ordinary is not None and max(fitting)[0] < self.ordinary.score(text) + self.margin:
            return None
        return -max(fitting)[1]

    def candidates(self) -> re.Pattern:
        """Pattern of all strings as long as a credential of any kind."""
        return strings_from(min([LONG, *self.shortest.values()]))


def _examples(length: int):
    strings = strings_from(length)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                seen: set[tuple[str, str]] = set()
                for text in texts.to_pylist():
                    found, long = pattern_spans(text or "", strings)
                    seen.update((KINDS[kind], credential) for _, _, kind, credential in found if len(credential) <= LONGEST_EXAMPLE)
                    covered = covered_characters(long, [(start, end) for start, end, _, _ in found])
                    seen.update((ORDINARY, text[a:b]) for (a, b), known in zip(long, covered) if not known and b - a <= LONGEST_EXAMPLE)
                if seen:
                    yield pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*seen)], ["kind", "string"])

    return run


def learn_formats(docs: DataFrame, text_column: str = "text", max_examples: int = 1000, margin: float = 0.3) -> SecretFormats:
    """Infer the formats of the credentials that the fixed patterns find in whole texts.

    Each automaton learns from at most ``max_examples`` different strings of up to 128 characters,
    chosen by hash; a string's number of uses does not count. A kind without credentials gets no
    automaton. ``margin`` is how many bits a character a secret must be likelier than ordinary strings.
    """
    source = docs.select(F.col(f"`{text_column}`").cast("string").alias("text"))

    def examples(length: int) -> DataFrame:
        return stored(source.mapInArrow(_examples(length), "kind string, string string").distinct(), "secret-examples")

    def chosen(found: DataFrame, kind: str) -> list[str]:
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("string"), "string").limit(max_examples)
        return [row["string"] for row in rows.select("string").collect()]

    def automaton(strings: list[str]) -> Automaton:
        return infer_automaton(Counter(string.translate(_TO_CLASS) for string in strings))

    found = examples(LONG)
    automata, least, shortest = {}, {}, {}
    for kind in KINDS:
        strings = chosen(found, kind)
        if strings:
            automata[kind] = automaton(strings)
            least[kind] = sorted(map(automata[kind].score, strings))[len(strings) // 100]
            shortest[kind] = sorted(map(len, strings))[len(strings) // 100]
    if min(shortest.values(), default=LONG) < LONG:  # shorter strings are candidates too, so learn what ordinary ones look like
        found = examples(min(shortest.values()))
    strings = chosen(found, ORDINARY)
    return SecretFormats(automata, least, shortest, automaton(strings) if strings else None, margin)


def all_spans(text: str, formats: SecretFormats, strings: re.Pattern) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans by pattern, and these together with the spans by format, each as (start, kind's number, end).

    ``strings`` finds the candidates. Those that the patterns cover only in part are scored as a whole.
    """
    found, long = pattern_spans(text, strings)
    base = sorted((start, kind, end) for start, end, kind, _ in found)
    more = []
    for (start, end), covered in zip(long, covered_characters(long, [(start, end) for start, _, end in base])):
        if covered < end - start:
            kind = formats.kind_of(text[start:end])
            if kind is not None:
                more.append((start, kind, end))
    return base, sorted(base + more)


def _scan(formats: SecretFormats, hide: bool):
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])

    def hidden(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind]} removed]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = formats.candidates()
        for batch in batches:
            for start, texts in text_chunks(batch.column("text")):
                spans, cleaned = [], []
                for text in texts.to_pylist():
                    base, every = all_spans(text or "", formats, strings)
                    by_pattern = set(base)
                    spans.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": (a, k, b) in by_pattern} for a, k, b in every])
                    if hide:
                        cleaned.append(hidden(text, every) if every else text)
                columns = [batch.column("row").slice(start, len(texts)), pa.array(spans, pa.list_(span))]
                if hide:
                    columns.append(pa.array(cleaned, pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["row", "secrets", "text"][: len(columns)])

    return run


def scan_secrets(docs: DataFrame, formats: SecretFormats, text_column: str = "text", hide: bool = False) -> DataFrame:
    """Add column ``secrets``: every secret in each whole text.

    A secret has ``kind``, ``start`` and ``end`` (code points, end exclusive) and ``by_pattern`` (whether a fixed
    pattern or only its learned format gave it away), ordered by start and kind. With ``hide``, the text comes
    back with a note in place of each secret; else it is left out.

    Null and empty texts hold no secrets; a null text stays null. An input column named ``secrets``
    is replaced, all others pass through. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c not in (text_column, "secrets")]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(f"`{text_column}`").cast("string").alias("text"))
    schema = rows.select("row").schema.add("secrets", SECRETS)
    found = rows.mapInArrow(_scan(formats, hide), schema.add("text", "string") if hide else schema)
    names = [F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns if c in others or hide and c == text_column]
    return found.select(*names, "secrets")
