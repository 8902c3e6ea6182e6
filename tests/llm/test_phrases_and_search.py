"""Collocations, vector search and text search against plain versions over small rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from offerlift.llm import collocations, lexical_search, vector_search


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


# Collocations ---------------------------------------------------------------------------------


def plain_collocations(rows, least, inside, k):
    held, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                held[lang].update(zip(*(words[i:] for i in range(n))))
    for lang, f in held.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= inside * f[q]}
        ranked = []
        for p, a in frequent.items():
            cuts = [(1000000 * a * a // (f[p[:i]] * f[p[i:]]), i, f[p[:i]], f[p[i:]]) for i in range(1, len(p))]
            score, _, left, right = min(cuts)
            if p not in inner:
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        ranked = sorted(ranked)[:k]
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(ranked, 1)]
    return sorted(out)


def phrase_rows(n=400):
    draw = random.Random(5)
    vocabulary = ["New", "york", "city", "the", "a", "état", "d'art", "x" * 3000, "hall", " ", "of", "Ünion"]
    rows = []
    for i in range(n):
        words = draw.choices(vocabulary, weights=[5, 5, 4, 9, 7, 2, 2, 1, 3, 1, 6, 1], k=draw.randrange(0, 30))
        rows.append((draw.choice(["en", "fr", None, "und"]), "".join(w + draw.choice([" ", "  ", "\t", ", ", "\n", " ", " "]) for w in words)))
    return rows + [("en", None), ("en", ""), (None, " .,; "), ("fr", "new york city hall " * 200)] + rows[:50]


@pytest.mark.parametrize("trie_phrases, k", [(2_000_000, 2000), (17, 5)])
def test_collocations_equal_plain_counts(spark, monkeypatch, trie_phrases, k):
    monkeypatch.setattr(collocations, "TRIE_PHRASES", trie_phrases)
    rows = phrase_rows()
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n long, word string")
    found = sorted(tuple(r) for r in collocations.mine_collocations(docs, k=k).collect())
    expected = plain_collocations(rows, 10, 50, k)
    assert found == expected and len(found) > 10


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    counts = {(1, 0, 0): 9_000_000_019, (2, 0, 0): 8_000_000_003, (1, 2, 0): 7_000_000_001}
    table = spark.createDataFrame([(*p, n) for p, n in counts.items()], "w1 long, w2 long, w3 long, n long")
    row = collocations._with_weakest_cut(table.where("w2 != 0"), table).first()
    assert row["score"] == 1_000_000 * 7_000_000_001**2 // (9_000_000_019 * 8_000_000_003)


def test_collocations_of_an_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


# Vector search --------------------------------------------------------------------------------


def plain_search(rows, k, scale=1024):
    usable = [(i, [math.floor(x * scale) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for own, query in usable:
        if own % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != own and len(v) == len(query))
            out += [(own, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def vector_rows():
    draw = np.random.default_rng(3)
    rows = [(i, draw.standard_normal(6).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, [0.5, -0.5, 0.0, 0.1, 0.0, 0.2]) for i in range(40)]  # many ties
    rows += [(400, [0.0] * 6), (401, None), (410, []), (402, [1.0, None] * 3), (403, [float("nan")] * 6), (420, [float("inf")] * 6)]
    return rows + [(430, [1.0, 2.0]), (431, [3.0, 4.0]), (440, [7.0]), (None, [9.0] * 6), (450, [1e9] * 6), (460, [-1e9, 1e9] * 3)]


@pytest.mark.parametrize("shard_values", [1 << 23, 200])
def test_search_equals_comparing_all(spark, monkeypatch, shard_values):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", shard_values)
    rows = vector_rows()
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    found = vector_search.top_inner_products(table, table.where("vec_id % 10 = 0"), k=7)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(rows, 7)


def test_search_over_many_blocks_skips_nothing(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 16)
    draw = np.random.default_rng(8)
    vectors = np.floor(draw.standard_normal((500, 24)) * 20)
    shard = vector_search.PostingShard(np.arange(500), vectors)
    for own in range(0, 500, 25):
        scores, ids = shard.search(own, vectors[own], 5)
        everything = vectors @ vectors[own]
        order = [i for i in np.lexsort((np.arange(500), -everything)) if i != own][:5]
        assert ids.tolist() == order and scores.tolist() == everything[order].tolist()


def test_search_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_inner_products(empty, empty).collect() == []


# Text search ----------------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, k):
    texts = [(i, Counter(TERM.findall(lower(text)))) for i, text in docs]
    n_docs, length = sum(bool(c) for _, c in texts), sum(c.total() for _, c in texts)
    holding, out = Counter(t for _, c in texts for t in c), []
    for item, text in items:
        scored = []
        for i, counts in texts:
            norm = 75 + 25 * counts.total() * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * norm))
                for t in TERM.findall(lower(text))
                if t in counts
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def search_rows():
    draw = random.Random(9)
    words = ["Alpha", "beta2", "Γάμμα", "delta", "eps-ilon", "x_y", " ", "東京", "one", "two"]
    text = lambda most: " ".join(draw.choices(words, k=draw.randrange(most)))
    docs = [(i, text(40)) for i in range(300)] + [(300 + i, "alpha beta2 one") for i in range(30)]
    docs += [(400, None), (401, ""), (402, "... !"), (None, "alpha alpha"), (403, "two " * 400_000), (5, "delta delta")]
    items = [(i, text(12)) for i in range(20)] + [(20, None), (21, ""), (22, "unseen"), (23, "beta2 " * 50), (24, "ALPHA alpha one")]
    return docs, items


@pytest.mark.parametrize("block_chars", [1 << 20, 40])
def test_text_search_equals_scoring_all(spark, monkeypatch, block_chars):
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block_chars)
    docs, items = search_rows()
    if block_chars == 40:
        items = items[:4] + items[-3:]
    documents = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int")
    found = lexical_search.rank_documents(documents, spark.createDataFrame(items, "item_id long, text string"), k=6)
    assert sorted(tuple(r) for r in found.collect()) == plain_ranking(docs, items, 6)


def test_tiles_keep_every_sum_exact():
    counts = [{0: 3_000_000, 1: 5, 2: 2}, {1: 1}]
    weights = np.array([9_000, 7, 11])
    tiles = lexical_search.item_tiles(counts, weights)
    total = np.zeros((2, 3), dtype=np.int64)
    for tile in tiles:
        assert (tile.weights.sum(axis=1) * lexical_search.TOP_IMPACT < 2**53).all()
        total[np.ix_(tile.items, tile.terms)] += tile.weights.astype(np.int64)
    assert total.tolist() == [[27_000_000_000, 35, 22], [0, 7, 0]] and len(tiles) > 1


def test_text_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items).collect() == []
    assert lexical_search.rank_documents(items.toDF("doc_id", "text"), items.where("false")).collect() == []
