"""Mix a corpus to target domain weights when a document may belong to several domains.

A classifier learned from labelled rows gives every document a soft membership in each
domain. Least squares then finds a rate per document, how often it is read in training,
so that the expected tokens of every domain meet their targets. Spark expressions and
aggregates do all the work; the driver holds one number per domain.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import Workspace

#: Most labelled rows that the classifier learns from, and the words that it knows.
LABELLED_ROWS = 2_000
WORDS = 1_000
ITERATIONS = 40
TOLERANCE = 1e-4


def _words(text: str = "text") -> Column:
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+")


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over frequent words.

    ``words`` has a row per known word with its log weight in each domain, ``w0``, ``w1``
    and so on; it never has more than ``WORDS`` rows.
    """

    domains: list[str]
    bias: list[float]
    words: DataFrame

    def memberships(self, docs: DataFrame) -> DataFrame:
        """(doc_id, tokens, membership): the probability of each domain, in their order.

        One row per distinct ``doc_id``. A text without known words, also an empty or null
        one, gets the shares of the domains among the labelled rows.
        """
        found = docs.select("doc_id", F.explode(_words()).alias("word")).join(
            F.broadcast(self.words), "word", "left")
        size = len(self.domains)
        sums = found.groupBy("doc_id").agg(
            F.count_if(F.col("word") != "").alias("tokens"),
            *(F.coalesce(F.sum(f"w{d}"), F.lit(0.0)).alias(f"w{d}") for d in range(size)))
        scores = [F.col(f"w{d}") + b for d, b in enumerate(self.bias)]
        top = F.greatest(*scores) if size > 1 else scores[0]
        odds = sums.withColumn("_top", top).withColumns(
            {f"w{d}": F.exp(s - F.col("_top")) for d, s in enumerate(scores)})
        total = reduce(add, (F.col(f"w{d}") for d in range(size)))
        return odds.select(
            "doc_id", "tokens", F.array(*(F.col(f"w{d}") / total for d in range(size))).alias("membership"))


def fit_domain_classifier(
    labelled: DataFrame, workspace: Workspace, labelled_rows: int = LABELLED_ROWS
) -> DomainClassifier | None:
    """Learn from at most ``labelled_rows`` documents of (doc_id, text, domain).

    They are a repeatable random sample of those with an id and a domain. The known words
    are the most frequent ones of the sample. None without labelled rows.
    """
    known = labelled.where("doc_id is not null and domain is not null")
    ids = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    sample = workspace.save(known.join(F.broadcast(ids), "doc_id", "left_semi"), "labelled")
    priors = {r["domain"]: r["n"] for r in sample.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    if not priors:
        return None
    domains = sorted(priors)
    counts = (
        sample.select("domain", F.explode(_words()).alias("word")).where("word <> ''")
        .groupBy("word")
        .agg(F.count("*").alias("n"),
             *(F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
        .orderBy(F.desc("n"), "word").limit(WORDS)
    )
    counts = workspace.save(counts, "words")
    totals = counts.agg(*(F.sum(f"n{i}") for i in range(len(domains)))).first()
    logs = [F.log((F.col(f"n{i}") + 0.5) / ((t or 0) + 0.5 * WORDS)) for i, t in enumerate(totals)]
    mean = reduce(add, logs) / len(domains)
    words = workspace.save(
        counts.select("word", *((x - mean).alias(f"w{i}") for i, x in enumerate(logs))), "weights")
    rows = sum(priors.values())
    return DomainClassifier(domains, [log(priors[d] / rows) for d in domains], words)


@dataclass(frozen=True)
class Mixture:
    """Rates of documents as a function of their memberships, and the fit they reach."""

    domains: list[str]
    steps: list[float]
    lowest: float
    highest: float
    targets: list[float]
    reached: list[float]

    def rate(self, membership: Column) -> Column:
        moved = reduce(add, (membership[d] * s for d, s in enumerate(self.steps)), F.lit(1.0))
        return F.greatest(F.lit(self.lowest), F.least(F.lit(self.highest), moved))


def fit_rates(
    members: DataFrame,
    domains: list[str],
    weights: dict[str, float] | None = None,
    lowest: float = 1.0,
    highest: float = 8.0,
    power: float = 0.7,
) -> Mixture:
    """Fit the rates of documents to target weights by projected gradient descent.

    ``members`` has ``tokens`` and ``membership``. ``weights`` are the wanted shares of
    the domains; without them each gets its present share to the ``power``, which lifts
    small domains. The total is the smallest at which no domain must shrink, so at the
    default ``lowest`` of 1 no document is lost and small domains are repeated.

    The squared gap between the expected tokens and the targets has the same gradient for
    documents of equal membership, so a rate is 1 plus the memberships times the steps taken
    so far, held between ``lowest`` and ``highest``. Each step is one aggregate over all rows;
    the steps end when the expected tokens no longer change.
    """
    shares = [F.col("membership")[d] for d in range(len(domains))]
    tokens = F.col("tokens").cast("double")
    first = members.agg(*(F.sum(tokens * s) for s in shares)).first()
    present = [float(x or 0.0) for x in first]
    total = sum(present) or 1.0
    wanted = [
        weights.get(d, 0.0) if weights is not None else (x / total) ** power if x else 0.0
        for d, x in zip(domains, present)]
    scale = max((x / w for x, w in zip(present, wanted) if w > 0), default=0.0)
    targets = [w * scale for w in wanted]
    steps, reached = [0.0] * len(domains), [0.0] * len(domains)
    for _ in range(ITERATIONS):
        mixture = Mixture(domains, steps, lowest, highest, targets, reached)
        rate = mixture.rate(F.col("membership"))
        row = members.agg(*(F.sum(tokens * rate * s) for s in shares)).first()
        before, reached = reached, [float(x or 0.0) for x in row]
        if all(abs(b - r) <= TOLERANCE * total for b, r in zip(before, reached)):
            break
        steps = [
            s + (t - r) / x if x else s for s, t, r, x in zip(steps, targets, reached, present)]
    return Mixture(domains, steps, lowest, highest, targets, reached)


def document_rates(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, **limits: float
) -> DataFrame:
    """(doc_id, tokens, domains, membership, rate, copies) of every document.

    ``docs`` needs ``doc_id`` and ``text``; ``labelled`` has ``domain`` too. ``copies`` is the
    rate rounded down or up, up with the chance of the remainder, fixed by the id. Rows that
    repeat an id count as one longer document, so do rows without one. A null text has no
    tokens. Without labelled rows there are no domains and all rates are 1.
    """
    workspace = Workspace(docs.sparkSession, "mixing")
    classifier = fit_domain_classifier(labelled, workspace)
    if classifier is None:
        tokens = F.sum(F.size(F.array_remove(_words(), ""))).alias("tokens")
        return docs.groupBy("doc_id").agg(tokens).withColumns({
            "domains": F.array().cast("array<string>"), "membership": F.array().cast("array<double>"),
            "rate": F.lit(1.0), "copies": F.lit(1)})
    members = workspace.save(classifier.memberships(docs), "memberships")
    mixture = fit_rates(members, classifier.domains, weights, **limits)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return members.select(
        "doc_id", "tokens", F.array(*map(F.lit, classifier.domains)).alias("domains"), "membership",
        mixture.rate(F.col("membership")).alias("rate"),
    ).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix_documents(
    docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, **limits: float
) -> DataFrame:
    """The rows of ``docs``, each repeated as often as its rate says; cases as above."""
    rates = document_rates(docs, labelled, weights, **limits).select(F.col("doc_id").alias("id"), "copies")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    repeated = F.explode(F.array_repeat("row", F.col("copies"))).alias("row")
    return rows.join(rates, F.col("doc_id").eqNullSafe(F.col("id"))).select(repeated).select("row.*")
