"""The text operators against brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from plantpulse.llm import chunk_dedup, components, curriculum, fm_index, maxent_lm, simhash, token_blocks, url_filter
from plantpulse.llm.common import tokens, words

ODD_TEXTS = [None, "", "  \n ", "a", "a", "Ünï çödé, 日本 x", "word " * 3000, "x" * 9000]


def some_texts(n, seed=1, size=40):
    """Texts of invented words, some of them near copies of others."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeghirst", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, size))) for _ in range(n)]
    for i in range(0, n, 5):
        texts[i] = texts[(i * 7 + 1) % n] + rng.choice(["", " end", ", " + vocabulary[0]])
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD_TEXTS + some_texts(150)
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 4}", "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[20], (None, "no id", "s1", "x"), (7, "same id, other text", "s1", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string")


def test_exact_groups(docs):
    rows = docs.collect()
    got = chunk_dedup.chunk_dedup(docs).collect()
    assert len(got) == len(rows)
    groups = {}
    for r in rows:
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    want = {(i, max((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g}
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got} == want
    assert sum(r["kept"] for r in got) == len(groups)
    assert chunk_dedup.chunk_dedup(docs.limit(0)).count() == 0


def test_chunks_of_every_script_follow_their_content(spark):
    rng = random.Random(8)
    letters = {"ru": "абвгдежзийклмнопрст ", "el": "αβγδεζηθικλμνξοπρ ", "zh": [chr(c) for c in range(0x4E00, 0x9000, 7)], "ar": "ابتثجحخدذرزسشصضطظعغفقكلم "}
    for script, alphabet in letters.items():
        text = "".join(rng.choices(alphabet, k=40_000))
        df = spark.createDataFrame([(text,), ("x" + text,)], "text string")
        one, other = (set(r[0]) for r in df.select(chunk_dedup.chunks(F.col("text"))).collect())
        assert len(one & other) >= 0.9 * len(one) > 20, script


def test_chunks_give_the_text_again_and_identifiers_are_verified(spark):
    text = "the quick brown fox, jumps 7 over it\n" * 900
    df = spark.createDataFrame([(text,), ("other",), ("z" * 5000,)], "text string")
    assert {r[0] for r in df.select(F.array_join(chunk_dedup.chunks(F.col("text")), "")).collect()} == {text, "other", "z" * 5000}
    weak = lambda seed: chunk_dedup.digest(seed) if seed else lambda chunk: F.struct(F.length(chunk).alias("a"), F.lit(0).alias("b"))
    same_length = spark.createDataFrame([(1, "abc"), (2, "abd")], "doc_id long, text string")
    assert {r["group_size"] for r in chunk_dedup.chunk_dedup(same_length, digests=weak).collect()} == {1}


def plain_fingerprint(text):
    toks = tokens(text)
    runs = [b" ".join(toks[i : i + 4]) for i in range(max(1, len(toks) - 3))] if toks else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {n: find(n) for n in nodes}


def test_near_groups(docs):
    got = simhash.simhash_groups(docs).collect()
    rows = docs.collect()
    assert len(got) == len(rows)
    prints = {(r["doc_id"], plain_fingerprint(r["text"])) for r in rows}
    assert {(r["doc_id"], int(r["fingerprint"], 16)) for r in got} == prints
    roots = plain_components({p for _, p in prints}, lambda a, b: (a ^ b).bit_count() <= 4)
    first = {}
    for i, p in prints:
        if i is not None:
            first[roots[p]] = min(i, first.get(roots[p], i))
    assert all(r["component_id"] == first.get(roots[int(r["fingerprint"], 16)]) for r in got)
    kept = simhash.near_unique(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(roots.values()))
    assert simhash.near_unique(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [3, 2048])
def test_fingerprints_at_a_crowded_variant_keep_their_links(spark, crowd):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(15)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "print long"), crowd=crowd)
    found = {frozenset(r) for r in links.collect()}
    linked = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    nodes = [p for p, in signed]
    joined = plain_components(nodes, lambda a, b: frozenset((a, b)) in found)
    assert joined == plain_components(nodes, linked)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_test_passages(spark, docs):
    rows = docs.collect()
    long = next(r["text"] for r in rows if r["text"] and len(words(r["text"])) > 25 and "word" not in r["text"])
    items = [(1, " ".join(long.upper().split()[3:18])), (2, "a"), (3, None), (4, ""), (5, "other text"), (6, "word " * 12), (6, "not there at all")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = fm_index.test_passages(docs, table).withColumn("hit", fm_index.hit_words()).collect()
    windows = {}
    for i, t in items:
        w = words(t)
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(str(i))

    def brute(text):
        w, hit, found = words(text), set(), set()
        for phrase, names in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit |= set(range(k, k + len(phrase)))
                    found |= names
        return len(w), len(hit), sorted(found)

    assert [(r["leak"]["n_words"], r["hit"], r["leak"]["items"]) for r in got] == [brute(r["text"]) for r in got]
    rest = [r["leak"]["rest"] for r in got if r["hit"]]
    assert rest and all(len(words(x)) == r["leak"]["n_words"] - r["hit"] for x, r in zip(rest, [r for r in got if r["hit"]]))
    assert all(r["leak"]["n_words"] is not None for r in fm_index.test_passages(docs, table.limit(0)).collect())


def test_mix_meets_targets_and_is_repeatable(docs):
    mixed = curriculum.curriculum_mix(docs, slice_rows=20)
    rows = mixed.collect()
    assert len(rows) == docs.count()
    total, by_source = 0, {}
    for r in rows:
        assert r["mix"]["size"] == len((r["text"] or "").encode().split())
        total += r["mix"]["size"]
        by_source.setdefault(r["source"], []).append(r)
    assert math.isclose(sum(x[0]["mix"]["target"] for x in by_source.values()), total)
    for found in by_source.values():
        mix = found[0]["mix"]
        assert mix["source_size"] == sum(r["mix"]["size"] for r in found) and mix["target"] <= 3 * mix["source_size"] + 1e-6
        taken = sum(r["mix"]["size"] * r["mix"]["copies"] for r in found)
        assert abs(taken - mix["target"]) <= max(r["mix"]["size"] for r in found)
        assert all(len(r["mix"]["positions"]) == r["mix"]["copies"] <= 3 for r in found)
    assert sorted(map(str, rows)) == sorted(map(str, curriculum.curriculum_mix(docs, slice_rows=7).collect()))
    ordered = curriculum.in_training_order(mixed)
    assert ordered.columns == docs.columns and ordered.count() == sum(r["mix"]["copies"] for r in rows)
    assert curriculum.curriculum_mix(docs.limit(0)).count() == 0


def test_token_blocks_round_trip():
    rng = np.random.default_rng(5)
    for ids in ([7], [0, 2**32 - 1], [5] * 300, rng.integers(0, 2**32, 9000), rng.zipf(1.3, 5000) % 49408):
        ids = np.array(ids, np.uint32)
        assert (token_blocks.unpack_ids(token_blocks.pack_ids(ids, 1000)) == ids).all()


def test_token_files(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = str(tmp_path / "tokens")
    token_blocks.write_token_files(docs, path)
    got = token_blocks.read_token_files(spark, path).withColumn("f", token_blocks.unpacked_facts()("blocks")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(token_blocks.default_tokenizer())
    want = sorted(
        (r["doc_id"] is not None, r["doc_id"] or 0, zlib.crc32(np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
        for r in docs.collect()
    )
    assert sorted((r["doc_id"] is not None, r["doc_id"] or 0, r["f"]["ids_crc32"]) for r in got) == want
    assert [r["doc_id"] or -1 for r in got] == sorted(r["doc_id"] or -1 for r in got)
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(got, got[1:])) and got[0]["start"] == 0


def test_token_files_keep_the_training_order(spark, docs):
    mixed = corpus_pipeline.mixed_sources(spark, docs, "").checkpoint()
    got = corpus_pipeline.token_ids(spark, mixed, "").orderBy("start").collect()
    want = [r["doc_id"] for r in mixed.orderBy("position", F.col("doc_id").asc_nulls_first()).collect()]
    assert [r["doc_id"] for r in got] == want != sorted(want, key=lambda i: i or -1)


def test_text_scores(docs):
    held = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    rows, got = docs.collect(), maxent_lm.score_texts(docs, held).collect()
    split = {(r["doc_id"], r["text"]): [*tokens(r["text"]), b""] for r in rows}
    counts = {}
    for r in rows:
        if r["doc_id"] is None or r["doc_id"] % 5 != 2:
            for w in split[r["doc_id"], r["text"]]:
                counts[w] = counts.get(w, 0) + 1
    n = sum(counts.values())
    base = lambda ws: round(sum(math.log10((counts.get(w, 0) + 1) / (n + len(counts) + 1)) for w in ws), 6)
    want = sorted((r["doc_id"] or -1, len(split[r["doc_id"], r["text"]]), base(split[r["doc_id"], r["text"]])) for r in rows)
    assert sorted((r["doc_id"] or -1, r["n_tokens"], round(r["base_score"], 6)) for r in got) == want
    assert all(r["train_tokens"] == n and r["score"] < 0 for r in got)
    assert maxent_lm.score_texts(docs.limit(0), held).count() == 0


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(1).normal(size=(4 * maxent_lm.FEATURES + 1, maxent_lm.CLASSES)).astype(np.float32)
    codes = np.arange(50, dtype=np.uint16) * 77
    odds = maxent_lm.class_odds(weights, maxent_lm.contexts(codes, np.array([20, 30])))
    assert np.allclose(np.exp(odds).sum(1), 1, atol=1e-4)


def test_url_rules_and_terms(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    want = {
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/casino": ("www.example.com", "/en/casino", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://my-casino.org/": ("my-casino.org", "/", None, "block"),
        "http://casinos.org/free": ("casinos.org", "/free", None, "allow"),
        "http://free-bets.org#top/x": ("free-bets.org", "", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in want], "url string, url_verdict string")
    got = url_filter.url_filter(pages, rules).collect()
    assert {r["url"]: tuple(r["url_verdict"][c] for c in ("host", "path", "rule", "verdict")) for r in got} == want


def test_ids_equal_the_tokenizer_on_odd_texts():
    encoder = token_blocks.worker_encoder(open(token_blocks.default_tokenizer(), encoding="utf-8").read())
    rng = random.Random(1)
    texts = ["İ.", "'salut it's", "a\xa0b", "ΑΣ. ΣΑΣ", "<|endoftext|>x", "日本 语，。", "½²٣", "ﬁ Å K", "don't WE'LL 'D"]
    texts += ["".join(rng.choices("aİ.,'sé\u0301ΣtLl1٣ \u2009\u200bßẞ🙂\x1c\x85<|>", k=12)) for _ in range(2000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_remembered_values_start_afresh():
    seen = []
    squares = token_blocks.Remembered(lambda x: seen.append(x) or x * x, 2)
    assert [squares[x] for x in (1, 2, 1, 3, 1)] == [1, 4, 1, 9, 1] and seen == [1, 2, 3, 1]
