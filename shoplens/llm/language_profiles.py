"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones. A run of three letters is the
product of their vectors, each shifted by its place; a text is the sum over its runs. Texts
of one language point the same way, so a text gets the language whose prototype has the
highest cosine with it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 512
#: Most labelled documents that the prototypes are learned from.
LABELLED_ROWS = 5_000
UNKNOWN = "und"
_CODES = 64
_PIECE = 1 << 16

_letters = np.random.Generator(np.random.PCG64(17)).integers(
    0, 2, size=(_CODES, DIMENSIONS), dtype=np.int8) * 2 - 1
_letters[0] = 1
_PLACES = [np.roll(_letters, place, axis=1) for place in range(3)]
_code_table: np.ndarray | None = None


def _codes() -> np.ndarray:
    """For every code point 0 if it is no letter, else one of 63 codes; a to z have their own."""
    global _code_table
    if _code_table is None:
        table = np.zeros(0x110000, dtype=np.int32)
        for code in range(0x110000):
            if chr(code).isalpha():
                lower = ord(chr(code).lower()[0])
                table[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower % 37
        _code_table = table
    return _code_table


def profile(text: str | None) -> np.ndarray | None:
    """Unit vector of a text, None when it has no letter."""
    if not text:
        return None
    total, last = np.zeros(DIMENSIONS, dtype=np.float64), np.zeros(1, dtype=np.int32)
    seen = False
    for start in range(0, len(text), _PIECE):
        data = text[start : start + _PIECE].encode("utf-32-le", "surrogatepass")
        codes = np.concatenate([last, _codes()[np.frombuffer(data, dtype=np.uint32)]])
        if start + _PIECE >= len(text):
            codes = np.append(codes, 0).astype(np.int32)
        codes = codes[(codes != 0) | np.append(True, codes[:-1] != 0)]
        seen = seen or bool(codes.any())
        last = codes[-2:]
        if len(codes) < 3:
            continue
        runs, counts = np.unique((codes[:-2] * _CODES + codes[1:-1]) * _CODES + codes[2:], return_counts=True)
        bound = _PLACES[0][runs // _CODES**2] * _PLACES[1][runs // _CODES % _CODES] * _PLACES[2][runs % _CODES]
        total += counts.astype(np.float32) @ bound.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if seen and length else None


@dataclass(frozen=True)
class LanguageProfiles:
    """The prototypes, one row per language, around their common middle."""

    languages: list[str]
    middle: np.ndarray
    prototypes: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        own = profile(text)
        if own is None or not self.languages:
            return UNKNOWN, 0.0
        own = own - self.middle
        cosines = self.prototypes @ own / max(np.linalg.norm(own), 1e-12)
        best = int(np.argmax(cosines))
        return self.languages[best], float(np.clip((1 + cosines[best]) / 2, 0, 1))


def fit_language_profiles(docs: DataFrame, labelled_rows: int = LABELLED_ROWS) -> LanguageProfiles:
    """Learn from at most ``labelled_rows`` rows of (doc_id, text, lang), a repeatable random sample.

    Rows without an id or language are not used. Each task sends one sum per language.
    """
    known = docs.where("doc_id is not null and lang is not null")
    ids = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)

    def add_up(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                own = profile(text.as_py())
                if own is not None:
                    sums[lang] = sums.get(lang, 0) + own
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), type=pa.string()), pa.array(list(sums.values()), type=pa.list_(pa.float64()))],
            ["lang", "total"])

    sums: dict[str, np.ndarray] = {}
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(ids), "doc_id", "left_semi")
    for row in sorted(sample.select("text", "lang").mapInArrow(
            add_up, "lang string, total array<double>").collect()):
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["total"])
    if not sums:
        return LanguageProfiles([], np.zeros(DIMENSIONS), np.zeros((0, DIMENSIONS)))
    languages = sorted(sums)
    units = np.stack([sums[x] / np.linalg.norm(sums[x]) for x in languages])
    middle = units.mean(axis=0) if len(languages) > 1 else np.zeros(DIMENSIONS)
    around = units - middle
    return LanguageProfiles(languages, middle, around / np.linalg.norm(around, axis=1, keepdims=True))


def language_of(text: Column, profiles: LanguageProfiles) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for texts without a letter."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [profiles.identify(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], type=pa.string()),
             pa.array([x for _, x in found], type=pa.float64())], ["lang", "score"])

    return identify(text)
