"""Whitened embeddings, fill-in-middle texts and syncmer fingerprints against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantpulse.llm import fill_in_middle, queries, syncmers, whitening
from plantpulse.llm.common import joined_to_groups

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a", "has <S> inside", "Ünï çödé, 日本語 x 🙂", "line one\nline two  \n\nend", "word " * 4000, "é" * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices("ab é日<\n PSM>", k=rng.randint(0, 60))) for _ in range(300)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(4, "a", "y", 2), (None, "no id", "z", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, fim int")


def cut_by_hand(doc_id, text):
    """The rearranged text, by plain string slices."""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", len(text), None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", len(text), a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(text), a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_moved_as_by_hand_and_back(docs):
    made = fill_in_middle.fill_in_middle(docs)
    assert made.columns == docs.columns
    rows = made.withColumn("back", fill_in_middle.restored(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        got = tuple(r["fim"][c] for c in ("form", "n", "prefix_chars", "middle_chars", "output"))
        assert got == cut_by_hand(r["doc_id"], r["text"] or "")
        assert r["back"] == (r["text"] or "")
    assert {r["fim"]["form"] for r in rows} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit, start", [("word", " \t\n"), ("line", "\n")])
def test_larger_units_are_cut_only_where_one_starts(docs, unit, start):
    rows = fill_in_middle.fill_in_middle(docs, unit=unit, share=100).where("fim.form != 'plain'").collect()
    assert len({r["fim"]["prefix_chars"] for r in rows}) > 3
    for r in rows:
        text, a = r["text"], r["fim"]["prefix_chars"]
        for cut in (a, a + r["fim"]["middle_chars"]):
            assert cut in (0, len(text)) or text[cut] in start


def test_ranks_count_symbols():
    symbols = np.random.default_rng(1).integers(0, 8, 500).astype(np.uint8)
    matrix, ends = fill_in_middle.WaveletMatrix(symbols, 3), np.arange(501)
    for s in range(8):
        assert (matrix.rank(s, ends) == np.concatenate([[0], np.cumsum(symbols == s)])).all()


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate((rng.normal(size=(400, 5)) * [3, 1, 0.5, 0.2, 0.1]).astype(np.float32))]
    rows += [(1000 + i, rows[7][1], "copy") for i in range(150)] + [rows[3], rows[3]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0], [0.5] * 6]
    rows += [(2000 + i, v, "odd") for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")


def test_components_are_white_and_deviations_exact(vectors):
    rows = whitening.whiten(vectors, components=4).collect()
    kept = [(r["vec_id"], r["embedding"]) for r in vectors.where("vec_id < 2000").collect()]
    x = np.array([[int(np.floor(1024 * c)) + 100_000 for c in v] for _, v in kept])
    n, sums = len(x), x.sum(0)
    assert sorted(r["vec_id"] for r in rows) == sorted(i for i, _ in kept) and {r["n"] for r in rows} == {n}
    assert sorted((r["vec_id"], r["deviation"]) for r in rows) == sorted((i, int(((n * v - sums) ** 2).sum())) for (i, _), v in zip(kept, x))
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - x.mean(0)) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    by_id = {r["vec_id"]: r["whitened"] for r in rows}
    got = np.array([by_id[i] for i, _ in kept])
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-9
    assert np.allclose(rows[0]["explained"], values[::-1][:4] / values.sum()) and rows[0]["identity_error"] < 1e-9


def test_vectors_without_variance_or_rows(spark, vectors):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r["whitened"] for r in whitening.whiten(same).collect()] == [[None, None]] * 2
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1e30]) for i in range(9)], "vec_id long, embedding array<double>")
    rows = whitening.whiten(line).collect()
    assert len(rows) == 9 and all(r["whitened"][0] is not None and r["whitened"][1:] == [None, None] for r in rows)
    assert whitening.whiten(vectors.limit(0)).count() == 0
    assert whitening.whiten(vectors.where("embedding is null")).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    groups = spark.createDataFrame([(b"a", 10**9, [0]), (b"b", 10**9, [4])], "key binary, n long, x array<int>")
    far = whitening.whitened_groups(groups, [4 * 10**9], 2 * 10**9, np.ones((1, 1))).collect()
    assert [r["deviation"] for r in far] == [None, None]
    near = whitening.whitened_groups(groups, [2 * 10**9], 10**9, np.ones((1, 1))).collect()
    assert [r["deviation"] for r in near] == [4 * 10**18] * 2


def test_rows_find_large_and_small_groups(spark):
    rows = spark.createDataFrame([(i, 0 if i < 1500 else i) for i in range(3000)], "id long, key long")
    groups = rows.groupBy("key").agg(F.count("*").alias("size"))
    got = joined_to_groups(rows, groups, "key", "size", 3000)
    assert sorted(map(tuple, got.select("id", "key", "size").collect())) == [(i, 0 if i < 1500 else i, 1500 if i < 1500 else 1) for i in range(3000)]


def test_anchors_depend_on_their_own_words_only(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    passage, before = " ".join(words[:100]), " ".join(words[200:237])
    df = spark.createDataFrame([(passage,), (f"{before} {passage} tail of it",)], "text string")
    alone, inside = ({a["hash"]: a["at"] for a in r[0]} for r in df.select(syncmers.anchors(F.col("text"))).collect())
    assert 30 < len(alone) < 70
    assert all(inside.get(h) == at + 37 for h, at in alone.items())


def test_fingerprints_follow_the_text(spark, docs):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    base, other = words[:1500], words[1500:]
    pairs = [(base, base[:1000] + other[:500], 0.5), (base, other, 0.0), (base, base, 1.0), (base, base[:1490], 0.99), ([], [], 1.0), (base, [], 0.0)]
    df = spark.createDataFrame([(" ".join(a), " ".join(b), w) for a, b, w in pairs], "a string, b string, want double")
    like = syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b")))
    for r in df.select("want", like.alias("got")).collect():
        assert abs(r["got"] - r["want"]) < 0.2
    odd = syncmers.with_fingerprint(docs.withColumn("anchors", F.lit("replaced"))).collect()
    prints = {}
    for r in odd:
        assert len(r["anchors"]) <= syncmers.ANCHORS
        assert prints.setdefault(r["text"] or "", r["anchors"]) == r["anchors"]
    assert prints[""] == [] and len(prints["word " * 4000]) == 1
    assert syncmers.with_fingerprint(docs.limit(0)).count() == 0


def test_queries_return_a_row_for_each_component_and_document(spark, tiny):
    parts = queries.whitened_embeddings(spark, tiny)
    n = spark.read.parquet(f"{tiny}/embeddings.parquet").count()
    assert parts.groupBy("vec_id").agg(F.collect_set("component").alias("c")).where(F.size("c") == 8).count() == n
    moved = queries.middles_moved(spark, tiny).collect()
    texts = dict(spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect())
    assert {r["doc_id"]: r["restored_sha256"] for r in moved} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
