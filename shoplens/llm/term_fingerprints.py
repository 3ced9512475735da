"""I-Match fingerprints from the terms of medium document frequency.

Very frequent terms say nothing about a text and very rare ones change with every edit, so
only terms within a band of inverse document frequency count. The distinct ones are hashed
once for each of several random parts of the lexicon; texts that agree on more parts are
more alike. Small parts tell long texts apart, large parts short ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hashing import PLAIN_WORDS, mix, text_slices, word_hashes

#: Shares of documents that a term of the lexicon may occur in. The lower one bounds the
#: size of the lexicon: the distinct terms of a mean text divided by it.
BAND = (0.0003, 0.1)
PARTS, PARTS_PER_SIZE, DIGITS = 96, 8, 4

_seeds = np.random.Generator(np.random.PCG64(23)).integers(0, 1 << 64, size=PARTS, dtype=np.uint64)
#: A part holds a term when its hash is below this: all terms, a half, a quarter and so on.
_limits = np.array([(1 << (64 - k // PARTS_PER_SIZE)) - 1 for k in range(PARTS)], dtype=np.uint64)


def fit_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """The sorted hashes of the terms within the band, each counted over all texts of ``docs``."""

    def count(batches):
        for batch in batches:
            for part in text_slices(batch):
                texts = word_hashes(part.column("text").to_pylist(), PLAIN_WORDS)
                terms, counts = np.unique(np.concatenate([np.unique(x) for x in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms.view(np.int64)), pa.array(counts.astype(np.int64))], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    rows = docs.count()
    inside = counts.where(F.col("n").between(band[0] * rows, band[1] * rows)).select("term").toPandas()
    return np.sort(inside["term"].to_numpy(dtype=np.int64).view(np.uint64))


def _within(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    at = np.searchsorted(lexicon, terms)
    at[at == len(lexicon)] = 0
    return terms[lexicon[at] == terms] if len(lexicon) else terms[:0]


def fingerprint_of(words: np.ndarray, lexicon: np.ndarray) -> str:
    """Four hexadecimal digits per part, all zero where the text has no term of the part.

    A text without any term of the lexicon is hashed by all its terms.
    """
    terms = np.unique(words)
    kept = _within(terms, lexicon)
    terms = kept if len(kept) else terms
    total = np.zeros(PARTS, dtype=np.uint64)
    for start in range(0, len(terms), 4096):
        drawn = mix(terms[start : start + 4096, None] ^ _seeds)
        total += np.where(drawn <= _limits, drawn * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1), np.uint64(0)).sum(
            axis=0, dtype=np.uint64)
    short = (mix(total) >> np.uint64(48)) % np.uint64(65535) + np.uint64(1)
    return np.where(total == 0, np.uint64(0), short).astype(">u2").tobytes().hex()


def fingerprint(text: Column, lexicon: np.ndarray) -> Column:
    """Fingerprint of a text. Equal texts have equal ones; null counts as empty."""

    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(texts), 256):
            part = word_hashes(texts[start : start + 256].to_pylist(), PLAIN_WORDS)
            found += [fingerprint_of(words, lexicon) for words in part]
        return pa.array(found, type=pa.string())

    return compute(text)


def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    empty, kind = b"0" * DIGITS, f"S{DIGITS}"
    a, b = (
        np.frombuffer("".join(x.to_pylist()).encode(), dtype=kind).reshape(len(x), -1, PARTS_PER_SIZE)
        for x in (left, right))
    used = (a != empty) | (b != empty)
    same = ((a == b) & used).sum(axis=2)
    count = used.sum(axis=2)
    share = np.where(2 * count >= PARTS_PER_SIZE, same / np.maximum(count, 1), 0.0).max(axis=1)
    return pa.array(np.where(used.any(axis=(1, 2)), share, 1.0))


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: 1 for equal ones, also if neither has a term.

    For parts of each size it takes the share of those with terms on which both agree, and
    returns the highest share: long texts can only agree on small parts. A size counts when
    at least half of its parts have terms.
    """
    return F.arrow_udf(_likeness, "double")(left, right)
