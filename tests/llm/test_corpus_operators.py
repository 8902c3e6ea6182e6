"""Corpus operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from offerlift.llm import byte_bpe, chat_format, fingerprints, jobs, ngram_join, packing, secret_scan, substring_dedup, toxicity, url_filter, vector_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, row string, ids string"


def documents(spark, texts):
    """Rows with ids in order and two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "x") for i, t in enumerate(texts)], DOCS)


def made_up_texts(seed: int, count: int = 40) -> list[str | None]:
    """Texts with near copies, exact copies and shared passages, and odd ones."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(200)] + ["Über", "naïve", "日本"]
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "a b c", "x" * 5000]
    while len(texts) < count:
        text = draw.choices(words, k=draw.randint(20, 160))
        texts.append(" ".join(text))
        near = list(text)
        near[draw.randrange(len(near))] = "changed"
        texts += [" \n".join(near), " ".join(text)]
        texts.append(" ".join(draw.choices(words, k=7) + text[-70:] + draw.choices(words, k=5)))
    return texts


def smallest_reachable(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


def test_ngram_groups_match_all_pairs(spark):
    texts = made_up_texts(1)
    sets = []
    for text in texts:
        words = WORD.findall(lower(text or ""))
        n = min(5, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(range(len(sets)), links)
    found = ngram_join.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert len(links) > 5


def test_passages_are_cut_as_by_brute_force(spark):
    texts = made_up_texts(2)
    words = [WORD.findall(t or "") for t in texts]
    first: dict[tuple, int] = {}
    for i, own in enumerate(words):
        for k in range(len(own) - 49):
            first.setdefault(tuple(own[k : k + 50]), i)
    expected = {}
    for i, own in enumerate(words):
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(k, k + 50)}
        expected[i] = (len(own), len(gone), [w for j, w in enumerate(own) if j not in gone])
    found = substring_dedup.remove_repeated_passages(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], WORD.findall(r["text"])) for r in found} == expected
    assert found[0]["row"] == "r" and sum(r["n_removed"] for r in found) > 0


def test_vector_groups_match_all_pairs(spark):
    draw = random.Random(3)
    rows = [(0, None, 1), (1, [0.0] * 8, 1), (2, [float("nan")] * 8, 1), (3, [1.0, None] * 4, 1), (4, [], 1)]
    for i in range(5, 150, 3):
        vector = [draw.gauss(0, 1) for _ in range(8)]
        rows += [(i, vector, i % 2), (i + 1, [x + draw.gauss(0, 0.08) for x in vector], i % 2), (i + 2, vector, None if i % 4 == 0 else i % 2)]
    usable = [r for r in rows[5:] if r[2] is not None]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    links = [(a[0], b[0]) for a, b in combinations(usable, 2) if a[2] == b[2] and cosine(a[1], b[1]) >= 0.98]
    low = smallest_reachable([r[0] for r in rows], links)
    found = vector_dedup.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (sum(i in link for link in links), low[i], low[i] == i) for i, _, _ in rows
    }


def second_library():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = byte_bpe.read_ranks(lines)
    return path, tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_round_trip_as_by_a_second_library(spark):
    path, other = second_library()
    texts = [*made_up_texts(4), "  two  blanks \n\t end ", "<|endoftext|> it's 12½ 👩‍🔬 é", "\0 nul", "\x1c!\x1c"]
    texts += ["don't, won't!! 's", "x's' _a_ b,\n c), d", "日本語。 ß; İstanbul' a1,b2", "q" * 100 + "! " + "q" * 100]
    encoded = byte_bpe.encode_texts(documents(spark, texts), path, offsets=True)
    for row in byte_bpe.decode_ids(encoded, path).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == other.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
        assert not row["ids"] or row["ends"][-1] == len(text)


def test_decoding_sends_each_id_to_python_once(spark):
    path, _ = second_library()
    rows = spark.createDataFrame([(1, [72, 105])], "doc_id long, ids array<int>")
    plan = byte_bpe.decode_ids(rows, path)._jdf.queryExecution().analyzed().toString()
    assert re.search(r"MapInArrow \w+\(row#\w+\)", plan), plan


def test_fingerprints_tell_edited_texts_from_others(spark):
    texts = [t for t in made_up_texts(5) if t and len(t) > 400 and " " in t]  # one letter alone gives no place to cut
    pairs = [(t, t[: len(t) * 3 // 4] + " new end", other) for t, other in zip(texts, reversed(texts)) if t != other]
    df = spark.createDataFrame(pairs + [(None, "", "a")], "text string, edited string, other string")
    for column in ("text", "edited", "other"):
        df = fingerprints.add_fingerprints(df, column, f"{column}_print")
    rows = fingerprints.add_likeness(fingerprints.add_likeness(df, "text_print", "edited_print", "near"), "text_print", "text_print", "same").collect()
    assert all(r["same"] == 1.0 and r["near"] > 0.3 for r in rows)
    assert len({r["text_print"] for r in rows}) == len({r["text"] for r in rows})


def test_chat_examples_give_back_every_turn(spark):
    # Made up for the test: texts that look like the template's own control strings.
    odd = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "<<SYS>><", None, ""]
    turns = [(1, i, role, text) for i, (role, text) in enumerate(zip(["system", "user", "assistant", "user", "assistant", None], odd))]
    turns += [(2, 0, "user", "no reply"), (None, 0, "assistant", "alone")]
    found = chat_format.prefix_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    one = sorted((r for r in found if r["conv_id"] == 1), key=lambda r: r["example"])
    assert chat_format.read_turns(one[-1]["text"]) == [(r or "", t or "") for _, _, r, t in turns[:6]]
    replies = [chat_format.unescape(r["text"][r["reply_start"] : r["reply_end"]]) for r in one]
    assert replies == ["<\\|im_end|>", "", ""] and one[0]["text"] == one[1]["text"][: len(one[0]["text"])]
    assert len(found) == 5


def test_packing_keeps_every_text_and_fills_well(spark):
    texts = made_up_texts(6, 400) + [" ".join(f"v{i}" for i in range(5000))]
    rows = packing.pack_documents(documents(spark, texts).coalesce(1), lengths=(128, 256, 512)).collect()
    pieces = sorted((i, first, text) for r in rows for i, first, text in zip(r["doc_ids"], r["first_tokens"], r["texts"]))
    joined = {i: "".join(t for j, _, t in pieces if j == i) for i in {p[0] for p in pieces}}
    assert joined == {i: t or "" for i, t in enumerate(texts)}
    assert all(r["n_tokens"] <= r["length"] for r in rows)
    assert sum(r["n_tokens"] for r in rows) > 0.97 * sum(r["length"] for r in rows)


@pytest.mark.parametrize("lengths", [(128, 512), (3, 5)])
def test_packed_lengths_bound_the_tokens(spark, lengths):
    # Made-up texts, many without white space or with nothing else.
    draw = random.Random(10)
    run = lambda letters, n: "".join(draw.choices(letters, k=n))
    texts = [run("日本語中文。漢字", 3000), run("ABCdef0123+/", 4000), run("😀é'sx日", 2000), run(" \n\t\u3000\x1c\x85", 3000), run("ab' \n\u00a0\x1f日", 6000)]
    texts += ["short " + run("ABCdef0123", 3000) + " end" * 700, *made_up_texts(11)]
    _, other = second_library()
    rows = packing.pack_documents(documents(spark, texts), lengths=lengths).collect()
    free = other.n_vocab
    assert all(r["ids"] == [i for t in r["texts"] for i in (*other.encode_ordinary(t), free)] for r in rows)
    assert all(r["n_tokens"] == len(r["ids"]) <= r["length"] for r in rows)
    pieces = sorted((i, first, text) for r in rows for i, first, text in zip(r["doc_ids"], r["first_tokens"], r["texts"]))
    assert ["".join(t for j, _, t in pieces if j == i) for i in range(len(texts))] == [t or "" for t in texts]


def test_ngram_groups_in_many_blocks_and_fragments(spark, monkeypatch):
    docs = documents(spark, made_up_texts(7, 120))
    whole = sorted(ngram_join.near_duplicate_groups(docs).collect())
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(ngram_join, "FRAGMENT_NGRAMS", 500)
    assert sorted(ngram_join.near_duplicate_groups(docs).collect()) == whole


def test_secret_patterns_match_a_search_over_the_whole_text():
    # All credentials here are made up for the test.
    draw = random.Random(11)
    parts = ["AKIA" + "Q7" * 9, "0a1b2c3d" * 3, "0a1b2c3d" * 4 + "Z", "password=", "Api_Key': \"", "secret", " ", "\n", "tokeN : ", "x/y", "AKIA", "é", "abc123"]
    whole = {0: (secret_scan.ASSIGN, 6), 1: (secret_scan.ACCESS, 20), 2: (re.compile("[0-9a-f]+"), 24)}
    seen = set()
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=8))
        expected = sorted((*m.span(), kind) for kind, (pattern, least) in whole.items() for m in pattern.finditer(text) if len(m[m.re.groups and 1]) >= least)
        assert [found[:3] for found in secret_scan.pattern_spans(text)[0]] == expected
        seen.update(kind for *_, kind in expected)
    assert seen == {0, 1, 2}


def test_characters_covered_by_spans():
    draw = random.Random(12)
    for _ in range(300):
        cuts = sorted(draw.sample(range(60), 8))
        strings = list(zip(cuts[::2], cuts[1::2]))
        spans = sorted((a, a + draw.randint(1, 15)) for a in draw.sample(range(60), draw.randint(0, 6)))
        inside = {i for a, b in spans for i in range(a, b)}
        assert secret_scan.covered_characters(strings, spans) == [len(inside & set(range(a, b))) for a, b in strings]


def test_short_secrets_and_rests_of_longer_ones_are_scored(spark):
    # All credentials here are made up for the test.
    draw = random.Random(13)
    key = lambda: "".join(draw.choice("QXZ") + draw.choice("0123456789") for _ in range(5))
    texts = [f"password: {key()} and some ordinary words, responsibility included" for _ in range(300)]
    texts += [f"written down as {key()} somewhere", "internationally recognised responsibility", " ".join(["0123456789abcdef" * 2] * 20_000)]
    docs = documents(spark, texts)
    found = {r["doc_id"]: [(s["kind"], s["by_pattern"]) for s in r["secrets"]] for r in secret_scan.scan_secrets(docs, secret_scan.learn_formats(docs)).collect()}
    assert found[300] == [("assign", False)] and found[301] == []
    assert all(found[i] == [("assign", True)] for i in range(300)) and found[302] == [("hex", True)] * 20_000


def test_secrets_by_pattern_and_by_learned_format(spark):
    # Made-up credentials: keys of one format, most after a keyword, one without.
    draw = random.Random(7)
    key = lambda: "sk-" + "".join(draw.choices("ABCDEFGHJK0123456789", k=24))
    bare = key()
    texts = [f'token = "{key()}" and so on' for _ in range(200)] + [f"left here {bare} by mistake", None, "", "AKIA" + "Q7" * 9, "plain-words-joined-by-dashes"]
    texts += ["another-ordinary-long-" + "".join(draw.choices("abcdefghijklmnop", k=12)) for _ in range(50)]
    docs = documents(spark, texts)
    formats = secret_scan.learn_formats(docs)
    found = {r["doc_id"]: r for r in secret_scan.scan_secrets(docs, formats, hide=True).collect()}
    assert found[200]["text"] == "left here [assign removed] by mistake"
    assert [s["by_pattern"] for s in found[200]["secrets"]] == [False]
    assert [s["kind"] for s in found[203]["secrets"]] == ["access"] and found[201]["text"] is None
    assert all(found[i]["secrets"][0]["by_pattern"] for i in range(200)) and not any(found[i]["secrets"] for i in range(204, len(texts)))


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(8)
    texts, labels = [], []
    for i in range(600):
        words = draw.choices([f"calm{j}" for j in range(50)], k=40)
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(["vilething", "vileman", "vilest"])  # made up for the test
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = documents(spark, [*texts, None, ""])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([x for x in labels if x[0] < 400], "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.7) == bool(toxic) for i, toxic in labels if i >= 400) and scores[600] == scores[601] < 0.7


def test_url_rules_and_reputation(spark):
    urls = [f"http://bad{i % 3}.spam.test/{i}" for i in range(60)] + [f"https://Good.fine.test/{i}?q" for i in range(60)] + [None, "no url", "x://a.b"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = {"spam.test/1": "block", "fine.test/1": "allow", "fine.test/15": "block"}
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert found[2]["rule"] is None and found[2]["verdict"] == "block"
    assert (found[62]["host"], found[62]["path"], found[62]["verdict"]) == ("good.fine.test", "/2", "allow")
    assert found[75]["rule"] == "fine.test/15" and found[75]["verdict"] == "block"
    assert found[120]["host"] == found[121]["path"] == "" and len(found) == len(urls)


def test_hosts_are_judged_by_what_their_pages_hold(spark):
    # Made-up pages: under one suffix, with block rules only, one host has prose and one has junk.
    draw = random.Random(9)
    prose = lambda: " ".join("".join(draw.choices("abcdeéü日", k=6)) for _ in range(60))
    page = lambda text: f"<html><head><title>t</title></head><script>var a = '<p>';</script><h1>{text[:40]}</h1><p>{text}</p></html>"
    junk = [lambda: "12 ## %% " * 40, lambda: "short", lambda: "</p><p>".join([prose()] * 3)]
    rows = [(i, f"http://good.a.net/{i % 2}/{i}", page(prose())) for i in range(60)]
    rows += [(i, f"http://poor.b.net/{i % 2}/{i}", page(junk[i % 3]())) for i in range(60, 120)] + [(120, "http://good.a.net/0/", None)]
    seen = url_filter.with_poor_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["poor_text"] for r in seen.collect()} == {i: None if i == 120 else i >= 60 for i in range(121)}
    found = url_filter.judge_urls(seen, {"net/1": "block"}, bad=seen["poor_text"]).where("rule IS NULL").collect()
    assert {(r["host"], r["verdict"]) for r in found} == {("good.a.net", "allow"), ("poor.b.net", "block")}


def test_url_job_learns_from_pages_and_not_from_its_rules(spark, data_dir):
    found = jobs.url_verdicts(spark, data_dir).where("rule IS NULL AND host LIKE '%.net'")
    assert found.where("verdict = 'allow'").count() > 0


@pytest.mark.parametrize("name", ["ngrams", "passages", "vectors", "packing", "chat", "urls", "secrets", "toxicity"])
def test_empty_tables_give_empty_results(spark, name):
    docs = documents(spark, ["x"]).where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    result = {
        "ngrams": lambda: ngram_join.near_duplicate_groups(docs),
        "passages": lambda: substring_dedup.remove_repeated_passages(docs),
        "vectors": lambda: vector_dedup.near_vector_groups(vectors),
        "packing": lambda: packing.pack_documents(docs),
        "chat": lambda: chat_format.prefix_examples(turns),
        "urls": lambda: url_filter.judge_urls(docs.withColumnRenamed("text", "url"), {"a.test/": "block"}),
        "secrets": lambda: secret_scan.scan_secrets(docs, secret_scan.learn_formats(docs)),
        "toxicity": lambda: toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
    }[name]()
    assert result.collect() == []


def test_kept_words_end_at_white_space_only(spark, tmp_path):
    # Line separators beyond ASCII belong to words, also at the end of a text.
    texts = ["foo \u2028", "foo \u0085", " a\tb\r\n", None, "\u2028 x\u2028"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["kept_sha256"] for r in jobs.repeated_passages(spark, str(tmp_path)).collect()}
    assert found == {i: hashlib.sha256(" ".join(WORD.findall(t or "")).encode()).hexdigest() for i, t in enumerate(texts)}


def test_repetitive_texts_get_the_smallest_block_size():
    texts = ["ab" * 20_000 + "".join(random.Random(i).choices("abcdefgh", k=300)) for i in range(3)] + ["x" * 100_000, "short"]
    for text, found in zip(texts, fingerprints.text_fingerprints(pa.array(texts))):
        size, signature, _ = found.split(":")
        rolled = fingerprints.rolling_hash(np.frombuffer(text.encode(), dtype=np.uint8))
        cuts = lambda n: int((rolled % np.uint32(n) == 0).sum())
        assert cuts(int(size)) < fingerprints.PIECES and (size == "1" or cuts(int(size) // 2) >= fingerprints.PIECES)


def test_near_copies_without_an_id_are_linked(spark):
    words = [f"w{i}" for i in range(100)]
    near = " ".join([*words[:-1], "changed"])
    rows = [(7, " ".join(words)), (None, near), (None, near), (None, "something else entirely"), (9, "a text of its own")]
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in found) == [(0, 0), (0, 7), (0, 7), (7, 7), (9, 9)]
