"""Toxicity by weak supervision.

Many weak voters look at each text: every insult of a lexicon, spelling patterns,
and words and word beginnings that stand out among labelled texts.  A
generative label model estimates how accurate the voters are and which of them
repeat each other, and turns their votes into posterior labels.  A sparse linear
classifier learned on those labels then scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.common import short_batches, stored, words

#: Insults and slurs against a person, by language.
LEXICON = {
    "en": "asshole bastard bitch clown cretin disgusting dumb filth freak garbage idiot imbecile jerk loser moron pathetic "
    "pig scum stupid trash ugly vermin worthless",
    "de": "abschaum arschloch bastard dreck dummkopf idiot missgeburt nichtsnutz schwachkopf trottel versager wertlos",
    "fr": "abruti bâtard connard crétin débile idiot imbécile minable ordure pourriture raclure salaud",
    "es": "asqueroso basura bastardo cabrón cerdo escoria estúpido idiota imbécil inútil patético",
}
#: Spellings that often carry abuse: censored words, commands to go away or die, a long row of exclamation marks.
PATTERNS = (r"\b\w[*#@$]{2,}\w*", r"\b(?:shut up|go die|get lost|kill yourself|halt die klappe|ta gueule|cállate)\b", r"!{3,}")
#: Labelled rows that the model is fitted on, about, taken by a hash of their ids.
FIT_ROWS = 20_000
#: Features that the classifier weighs at most: those whose share of toxic texts is least likely to be chance.
FEATURES = 10_000
#: Features that stand out among labelled texts and become voters beside the lexicon.
VOTERS = 100


def features(text: str | None) -> np.ndarray:
    """Hashes of the different words of ``text`` and of their first four and five bytes, sorted."""
    found = set(words(text))
    starts = {w[:n] + b"~" for n in (4, 5) for w in found if len(w) > n}
    return np.unique(np.fromiter(map(crc32, found | starts), np.uint32))


LEXICON_HASHES = np.unique(np.fromiter((crc32(w) for x in LEXICON.values() for w in words(x)), np.uint32))
PATTERN_RES = [re.compile(p) for p in PATTERNS]


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Probability that each row is toxic, by its votes alone.

    The given labels, which may be wrong, help to measure the voters but aren't
    votes.  Each round measures how often a voter fires among toxic and clean rows
    by the mean of given and last posterior labels.  Voters that fire together
    more often than these explain repeat each other, so each counts less in a row where the
    others fire too.  A voter that doesn't fire abstains.  On average, rows with
    votes are as toxic as by their given labels, and so are rows without.
    """
    found, voted = labels.astype(float), votes.any(1)
    if not voted.all():
        found[~voted] = labels[~voted].mean()
    if not voted.any():
        return found
    quiet, votes, labels = found[~voted], votes[voted], found[voted]
    truth = labels
    for _ in range(rounds):
        seen = (truth + labels) / 2
        toxic, clean = seen.sum() + quiet.sum() + 2, (1 - seen).sum() + (1 - quiet).sum() + 2
        fires = (votes.T @ seen + 0.5) / toxic, (votes.T @ (1 - seen) + 0.5) / clean
        rest = votes - np.outer(seen, fires[0]) - np.outer(1 - seen, fires[1])
        spread = np.sqrt((rest * rest).sum(0)) + 1e-9
        alike = np.maximum(rest.T @ rest / np.outer(spread, spread), 0)
        np.fill_diagonal(alike, 0)
        evidence = (votes * np.log(fires[0] / fires[1]) / (1 + votes @ alike)).sum(1)
        low, high = -40.0, 40.0
        for _ in range(40):
            start = (low + high) / 2
            truth = 1 / (1 + np.exp(-np.clip(start + evidence, -30, 30)))
            low, high = (start, high) if truth.mean() < labels.mean() else (low, start)
    found[voted] = truth
    return found


def sparse_logistic(rows: np.ndarray, columns: np.ndarray, n: tuple[int, int], truth: np.ndarray, penalty: float = 1e-4, steps: int = 300):
    """Weights and bias of a logistic regression with an L1 penalty, by accelerated proximal gradient steps.

    ``rows`` and ``columns`` place the ones of the 0/1 matrix of shape ``n``.
    """
    weights, bias = np.zeros(n[1]), 0.0
    ahead, ahead_bias, t = weights, bias, 1.0
    common = np.bincount(columns, minlength=n[1])
    # Rare features take longer steps: each column is scaled by its frequency.
    rate = 4 * n[0] / (np.sqrt(np.maximum(common, 1) * n[0]) * np.sqrt(max(1.0, len(rows) / n[0])) * 4)
    for _ in range(steps):
        score = np.bincount(rows, ahead[columns], n[0]) + ahead_bias
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth
        slope = np.bincount(columns, error[rows], n[1]) / n[0]
        moved = ahead - rate * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - rate * penalty, 0)
        new_bias = ahead_bias - 0.5 * error.mean()
        faster = (1 + np.sqrt(1 + 4 * t * t)) / 2
        if (new - weights) @ (ahead - new) > 0:
            faster = t = 1.0
        ahead = new + (t - 1) / faster * (new - weights)
        ahead_bias = new_bias + (t - 1) / faster * (new_bias - bias)
        weights, bias, t = new, new_bias, faster
    return weights, bias


@dataclass
class ToxicityModel:
    """A sparse linear classifier: weights by feature hash, and a bias."""

    weights: dict[int, float]
    bias: float

    def score(self, text: str | None) -> float:
        odds = self.bias + sum(map(self.weights.get, self.weights.keys() & features(text).tolist()))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def feature_counts(rows: DataFrame) -> DataFrame:
    """``feature``, ``common`` and ``toxic``: how many rows have it, and how many toxic ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t) for t in batch["text"].to_pylist()]
            labels = np.repeat(batch["label"].to_numpy(), list(map(len, found)))
            names, places = np.unique(np.concatenate(found), return_inverse=True)
            counts = [np.bincount(places, w, len(names)) for w in (None, labels)]
            yield pa.RecordBatch.from_arrays([names.astype(np.int64), counts[0].astype(np.int64), counts[1]], ["feature", "common", "toxic"])

    parts = rows.mapInArrow(count, "feature long, common long, toxic double")
    return parts.groupBy("feature").agg(F.sum("common").alias("common"), F.sum("toxic").alias("toxic"))


def observed(rows: DataFrame, names: np.ndarray) -> DataFrame:
    """Label, places of its features in the sorted ``names`` and votes of the patterns, for every row."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            places = [np.flatnonzero(np.isin(names, features(t), assume_unique=True)).astype(np.int32).tobytes() for t in texts]
            votes = [bytes(bool(p.search((t or "").lower())) for p in PATTERN_RES) for t in texts]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(places, pa.binary()), pa.array(votes, pa.binary())], ["label", "places", "votes"])

    return rows.mapInArrow(look, "label double, places binary, votes binary")


@dataclass
class Fit:
    """What the voters and the classifier see of the labelled rows; one entry of ``rows`` and ``columns`` for each feature of a row."""

    names: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    votes: np.ndarray


def fit_table(labelled: DataFrame, doc_id: str, text: str, label: str, rows: int) -> Fit | None:
    """The part of at most about ``rows`` labelled rows that the model is fitted on; None without rows."""
    known = labelled.where(F.col(label).isNotNull()).select(
        F.xxhash64(doc_id).alias("h"), F.col(text).alias("text"), F.col(label).cast("double").alias("label")
    )
    share = rows / max(rows, known.count())
    chosen = stored(known.where((F.shiftrightunsigned("h", 32) / 2**32) < share).select("text", "label"), "labelled")
    n, toxic = chosen.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n:
        return None
    expected = F.col("common") * (toxic / n)
    chance = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1e-9)
    kept = feature_counts(chosen).where((F.col("common") >= 5) & (chance > 2)).orderBy(F.desc(chance), "feature").limit(FEATURES)
    counts = kept.toPandas().sort_values("feature")
    # Lower estimate of how much oftener a feature stands in toxic texts than elsewhere.
    lift = np.log((counts.toxic + 0.5) / (counts.common - counts.toxic + 2.5)) - np.log((toxic + 1) / (n - toxic + 1))
    found = counts.feature[lift > 1].iloc[np.argsort(-(lift * np.sqrt(counts.toxic))[lift > 1], kind="stable")[:VOTERS]]
    voters = np.union1d(found, LEXICON_HASHES).astype(np.uint32)
    names = np.union1d(counts.feature, voters).astype(np.uint32)
    table = observed(chosen, names).toArrow()
    places = [np.frombuffer(x.as_py(), np.int32) for x in table["places"]]
    owner, columns = np.repeat(np.arange(n), list(map(len, places))), np.concatenate(places)
    votes = np.zeros((n, len(voters)), np.float32)
    voter = np.full(len(names), -1)
    voter[np.searchsorted(names, voters)] = np.arange(len(voters))
    here = voter[columns] >= 0
    votes[owner[here], voter[columns[here]]] = 1
    fixed = np.array([list(x.as_py()) for x in table["votes"]], np.float32)
    votes = np.hstack([votes, fixed])
    return Fit(names, table["label"].to_numpy(), owner, columns, votes[:, votes.any(0)])


def fit_toxicity(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = FIT_ROWS) -> ToxicityModel:
    """Fits the voters, the label model and the classifier on about ``rows`` rows of ``labelled`` at most.

    Rows without a label are left out; repeated rows all count.  Features are counted in Spark and the driver
    gets at most ``FEATURES`` of them, so that long texts don't fill its memory.
    With no rows the model scores every text 0.5.
    """
    short_batches(labelled.sparkSession)
    fit = fit_table(labelled, doc_id, text, label, rows)
    if fit is None:
        return ToxicityModel({}, 0.0)
    truth = posterior_labels(fit.votes, fit.labels)
    weights, bias = sparse_logistic(fit.rows, fit.columns, (len(fit.labels), len(fit.names)), truth)
    kept = np.flatnonzero(weights)
    return ToxicityModel(dict(zip(fit.names[kept].tolist(), weights[kept].tolist())), float(bias))


def toxicity(model: ToxicityModel):
    """A column function that scores each text from 0 to 1; null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(t.as_py()) for t in batch], pa.float64())

    return score
