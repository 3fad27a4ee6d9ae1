"""Language identification and toxicity on invented texts, judged by rows held out of the fit."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from plantpulse.llm import language_id, toxicity

#: Made-up stand-ins for two languages.
SOUNDS = {"aa": ["kalo", "miru", "tasa", "neko", "ruma"], "bb": ["schtra", "brend", "zwock", "pfitz", "grunk"]}


def test_languages(spark):
    rng = random.Random(2)
    rows = []
    for i in range(200):
        true = "aa" if i % 3 else "bb"
        declared = None if i % 10 == 0 else "bb" if i % 17 == 0 else true
        rows.append((i, " ".join(rng.choices(SOUNDS[true], k=30)), declared, f"h{i % 5}", true))
    rows += [(900, None, "aa", "h1", "und"), (901, "", None, None, "und"), (902, "12 !! 7", "aa", "h1", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, host string, true string")
    got = language_id.identify_language(docs, declared=F.col("declared"), host=F.col("host")).collect()
    assert len(got) == len(rows)
    assert all(r["language_id"]["language"] == r["true"] and r["language_id"]["accepted"] == (r["true"] != "und") for r in got)
    assert language_id.identify_language(docs.limit(0), declared=F.col("declared")).count() == 0


def test_rare_languages(spark):
    rng = random.Random(3)
    say = lambda sounds, k: " ".join(rng.choices(sounds, k=k))
    # Invented words again; "cc" has a script of its own and "dd" too little text for a model.
    cc, dd = ["λομι", "ρευκα", "θασω", "νιδο"], ["жуки", "шоры"]
    rows = [(i, say(SOUNDS["aa"], 8), "aa", "aa") for i in range(2500)]
    rows += [(3000 + i, say(cc, 500), "cc", "cc") for i in range(3)] + [(3100, say(cc, 40), None, "cc"), (3200, say(dd, 20), "dd", "dd"), (3201, "", "dd", "und")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, declared string, true string")
    got = language_id.identify_language(docs, declared=F.col("declared")).collect()
    assert len(got) == len(rows) and all(r["language_id"]["language"] == r["true"] for r in got)
    assert all(r["language_id"]["accepted"] == (r["true"] != "und") for r in got)


def test_declared_languages_and_hosts(spark):
    page = spark.createDataFrame([("<!doctype html><HTML class=x lang='de-AT'>", "https://Blog.example.ORG:80/x")], "html string, url string")
    host = language_id.address_host(F.col("url"))
    assert tuple(page.select(language_id.markup_language(F.col("html")), host, language_id.address_suffix(host)).first()) == ("de", "blog.example.org", "org")


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    plain = ["stone", "river", "cloud", "field", "house", "green", "paper", "seven"]
    # "vermal..." is an invented insult that no lexicon has.
    rows = [(i, " ".join(rng.choices(plain, k=20) + ([rng.choice(["idiot", "vermalik", "vermalos"])] * 2 if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id % 3 != 1"))
    got = docs.withColumn("score", toxicity.toxicity(model)("text")).where("doc_id % 3 = 1 or doc_id >= 900").collect()
    assert all((r["score"] >= 0.7) == (r["toxic"] == 1) for r in got)
    assert toxicity.fit_toxicity(docs.limit(0)).score("any") == 0.5


def test_votes_alone_tell_toxic_rows_from_clean_ones():
    rng = np.random.default_rng(5)
    truth = rng.random(4000) < 0.2
    fires = lambda toxic, clean: rng.random(4000) < np.where(truth, toxic, clean)
    votes = [fires(0.5, 0.01) for _ in range(6)] + [fires(0.1, 0.1)]
    votes += [votes[0]] * 5  # the same evidence five times more
    given = np.where(rng.random(4000) < 0.1, ~truth, truth)  # one label in ten is wrong
    found = toxicity.posterior_labels(np.array(votes, np.float32).T, given.astype(float))
    assert ((found > 0.5) == truth).mean() > 0.96 > 0.92 > (given == truth).mean()
