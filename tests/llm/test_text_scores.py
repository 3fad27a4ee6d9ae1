"""Text scores: contexts tell single words apart, on invented words."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from plantpulse.llm import maxent_lm


def test_contexts_predict_words_of_one_class(spark):
    # All invented words end in the same two letters; one number follows another in order.
    words = [f"w{i}xy" for i in range(40)]
    rng = random.Random(1)
    run = lambda at: " ".join(words[(at + k) % 40] for k in range(30))
    rows = [(i, run(rng.randrange(40))) for i in range(3000)]
    rows += [(5000 + i, " ".join(rng.sample(run(i).split(), 30))) for i in range(40)]  # the same words in disorder
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = maxent_lm.score_texts(docs, F.col("doc_id") >= 2960).where("held_out").groupBy(F.col("doc_id") < 5000).agg(F.avg("score"), F.avg("base_score")).collect()
    scores = {r[0]: r[1:] for r in got}
    assert scores[True][0] > scores[True][1] / 2 and scores[True][0] > scores[False][0] + 20


def test_leaves_of_a_class_sum_to_one():
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 50, maxent_lm.CLASSES * 32).astype(float)
    base, trees = maxent_lm.node_odds(sizes), rng.normal(size=(4, 1 << 12)).astype(np.float32)
    codes = np.arange(32) * maxent_lm.CLASSES + 3
    before = np.repeat(np.array([[5], [6], [7], [8]], np.uint32), 32, axis=1)
    assert np.isclose(np.exp(maxent_lm.tree_logs(codes, before, base, trees)).sum(), 1, atol=1e-4)
    plain = np.exp(maxent_lm.tree_logs(codes, before, base, np.zeros_like(trees)))
    assert np.allclose(plain, sizes[codes] / sizes[codes].sum(), rtol=1e-4)


def test_codes_are_the_same_in_columns(spark):
    words = [b"", b"a", b"ab", b"abc", "été".encode(), b"word"]
    got = spark.createDataFrame([(bytearray(w),) for w in words], "word binary").select("word", maxent_lm.code_column("word").alias("code")).collect()
    assert {bytes(r["word"]): r["code"] for r in got} == {w: maxent_lm.token_code(w) for w in words}
