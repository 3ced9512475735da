"""Document quality learned from preferences between pairs of documents.

A Bradley-Terry model: every document has a score, and a labelled good document is
preferred to a labelled bad one with the logistic of their difference. The score is
linear in a few properties of the text, so learning is logistic regression on
differences of features, over every pair of a good and a bad labelled document. Pairs are
never listed: documents of about the same score are added up, and the sums are paired.
The cut between good and bad is a quantile of the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hashing import WHITESPACE_WORDS, word_hashes

FEATURES = 12
#: Scores are added up in steps of this width, up to this many steps from their mean.
STEP = 0.125
STEPS = 160

_KINDS = np.zeros(256, dtype=np.int64)
_KINDS[[*range(97, 123)]] = 1
_KINDS[[*range(65, 91)]] = 2
_KINDS[[*range(48, 58)]] = 3
_KINDS[[9, 10, 11, 12, 13, 32]] = 4
_KINDS[128:] = 5
_KINDS[[*b".,;:'\"()-?"]] = 6


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of numbers per text; a null or empty text gives zeros."""
    rows = np.zeros((len(texts), FEATURES))
    for row, (text, words) in enumerate(zip(texts, word_hashes(texts, WHITESPACE_WORDS))):
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        if not len(data):
            continue
        symbols, lower, upper, digits, space, other, marks = (
            np.bincount(_KINDS[data], minlength=7) / len(data))
        n = max(1, len(words))
        repeats = np.count_nonzero(words[1:] == words[:-1]) / n
        distinct = len(np.unique(words)) / n
        doubled = np.count_nonzero((data[1:] == data[:-1]) & (data[1:] < 65) & (data[1:] > 32)) / n
        rows[row] = (
            1, symbols**0.5, (upper / (upper + lower + 1e-9)) ** 0.5, digits**0.5, space, other,
            marks**0.5, repeats**0.5, distinct * np.log1p(n), np.log1p(n), doubled**0.5,
            min(len(data) / n, 50) / 10)
    return rows


@dataclass(frozen=True)
class QualityRanker:
    """Scores are the logistic of ``features . weights - cut``."""

    weights: np.ndarray
    cut: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        ranks = np.clip(text_features(texts) @ self.weights - self.cut, -30, 30)
        return 1 / (1 + np.exp(-ranks))


def _sums(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> dict[bool, np.ndarray]:
    """For good and bad rows: count, sum and sum of products of the scaled features by step of their score."""

    def add_up(batches):
        sums = np.zeros((2, 2 * STEPS + 1, 1 + FEATURES + FEATURES**2))
        for batch in batches:
            x = (np.stack(batch.column("features").to_numpy(zero_copy_only=False)) - mean) / scale
            good = batch.column("good").to_numpy(zero_copy_only=False).astype(int)
            step = np.clip(np.rint(x @ weights / STEP), -STEPS, STEPS).astype(int) + STEPS
            for kind, at in set(zip(good.tolist(), step.tolist())):
                own = x[(good == kind) & (step == at)]
                sums[kind, at] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "part"])

    found = rows.mapInArrow(add_up, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toPandas()
    sums = np.zeros(2 * (2 * STEPS + 1) * (1 + FEATURES + FEATURES**2))
    sums[found["place"].to_numpy(int)] = found["part"]
    bad, good = sums.reshape(2, 2 * STEPS + 1, -1)
    return {True: good[good[:, 0] > 0], False: bad[bad[:, 0] > 0]}


def learn_from_pairs(rows: DataFrame, penalty: float = 1e-3) -> QualityRanker:
    """Fit the scores to all pairs of one good and one bad row of ``rows`` (features, good).

    Without both kinds there is nothing to prefer: every text then scores 0.5 or more,
    or less if all rows are bad.
    """
    weights, mean, scale = np.zeros(FEATURES), np.zeros(FEATURES), np.ones(FEATURES)
    sums = _sums(rows, mean, scale, weights)
    if not len(sums[True]) or not len(sums[False]):
        return QualityRanker(weights, 1.0 if len(sums[False]) else -1.0)
    total = sums[True].sum(axis=0) + sums[False].sum(axis=0)
    n, n_bad = total[0], sums[False][:, 0].sum()
    mean = total[1 : 1 + FEATURES] / n
    spread = np.sqrt(np.maximum(total[1 + FEATURES :: FEATURES + 1] / n - mean**2, 0))
    scale = np.where(spread > 1e-6, spread, 1.0)
    pairs = n_bad * (n - n_bad)
    for _ in range(25):
        sums = _sums(rows, mean, scale, weights)
        (n_a, x_a, xx_a), (n_b, x_b, xx_b) = (
            (s[:, 0], s[:, 1 : 1 + FEATURES], s[:, 1 + FEATURES :]) for s in (sums[True], sums[False]))
        lead = (x_a @ weights / n_a)[:, None] - x_b @ weights / n_b
        chance = 1 / (1 + np.exp(-np.clip(lead, -30, 30)))
        slope = ((1 - chance) @ n_b) @ x_a - (n_a @ (1 - chance)) @ x_b
        curved = chance * (1 - chance)
        cross = x_a.T @ curved @ x_b
        curve = ((curved @ n_b) @ xx_a + (n_a @ curved) @ xx_b).reshape(FEATURES, FEATURES) - cross - cross.T
        step = np.linalg.solve(curve / pairs + penalty * np.eye(FEATURES), slope / pairs - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    # Rounded, so that the order in which tasks are added up does not show.
    weights = np.round(weights / scale, 6)

    def rank(batches):
        for batch in batches:
            scores = np.stack(batch.column("features").to_numpy(zero_copy_only=False)) @ weights
            yield pa.RecordBatch.from_arrays([pa.array(scores)], ["score"])

    around = [float((n_bad - 0.5) / n), float((n_bad + 0.5) / n)]
    low, high = rows.mapInArrow(rank, "score double").agg(F.percentile_approx("score", around, 100_000)).first()[0]
    return QualityRanker(weights, (low + high) / 2)


def fit_quality_ranker(docs: DataFrame, labels: DataFrame) -> QualityRanker:
    """Learn from all rows of ``labels`` (doc_id, quality 0 or 1).

    Rows with a null id or label, or without a document, are not used. The cut is the quantile
    of the scores that leaves as many labelled documents below it as there are bad ones.
    """
    known = labels.where("doc_id is not null and quality is not null").select(
        "doc_id", (F.col("quality") > 0).alias("good"))

    def measure(batches):
        for batch in batches:
            features = text_features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(features), type=pa.list_(pa.float64()))],
                ["doc_id", "features"])

    # Texts are measured where they are stored: only the few numbers meet the labels.
    measured = docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, features array<double>")
    rows = measured.join(known, "doc_id").select("features", "good").persist()
    ranker = learn_from_pairs(rows)
    rows.unpersist()
    return ranker


def quality_score(text: Column, ranker: QualityRanker) -> Column:
    """Score of a text between 0 and 1; 0.5 or more counts as good. Never null."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        step = 256
        parts = [ranker.score(texts[i : i + step].to_pylist()) for i in range(0, len(texts), step)]
        return pa.array(np.concatenate(parts) if parts else [], type=pa.float64())

    return score(text)


def keep_good_documents(docs: DataFrame, ranker: QualityRanker) -> DataFrame:
    """The rows whose text scores 0.5 or more, unchanged."""
    return docs.where(quality_score(docs["text"], ranker) >= 0.5)
