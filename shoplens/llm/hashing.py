"""Vectorised word hashing shared by the operators that compare texts by their words.

Everything here works on one Arrow batch inside a task. Texts are cut into pieces
of about a megabyte at word boundaries, so memory does not follow the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

PIECE_BYTES = 1 << 20
_WRAP = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1


def _random_words(seed: int, n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(
        0, 1 << 64, size=n, dtype=np.uint64)


class Alphabet:
    """Which bytes make up words, and the value of each; A-Z count as a-z.

    ``whitespace`` words are the runs between ASCII white space. The other kind
    are the runs of ASCII letters, digits and non-ASCII bytes, so punctuation
    never tells two texts apart.
    """

    def __init__(self, punctuation: bool):
        values = _random_words(7, 256)
        values[65:91] = values[97:123]
        inside = np.ones(256, dtype=bool)
        inside[[9, 10, 11, 12, 13, 32]] = False
        if not punctuation:
            ascii_word = [*range(48, 58), *range(65, 91), *range(97, 123)]
            inside[:128] = False
            inside[ascii_word] = True
        self.inside = inside
        self.values = np.where(inside, values, np.uint64(0))


WHITESPACE_WORDS = Alphabet(punctuation=True)
PLAIN_WORDS = Alphabet(punctuation=False)

_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, for ``n`` positions."""
    global _powers, _inverse
    if len(_powers) < n:
        steps = np.full(n, _BASE, dtype=np.uint64)
        steps[0] = 1
        powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        inverse = np.cumprod(steps, dtype=np.uint64)
        if n > 4 * PIECE_BYTES:
            return powers, inverse
        _powers, _inverse = powers, inverse
    return _powers, _inverse


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def _pieces(texts: Sequence[str | None]) -> Iterator[list[tuple[int, bytes]]]:
    """Groups of (text number, bytes) of about PIECE_BYTES, never cutting a word."""
    group, held = [], 0
    for number, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        while data:
            end = len(data)
            if end > 2 * PIECE_BYTES:
                cuts = [p for p in (data.find(s, PIECE_BYTES) for s in (b" ", b"\n")) if p >= 0]
                end = min(cuts, default=end)
            group.append((number, data[:end] if end < len(data) else data))
            held += end
            data = data[end:] if end < len(data) else b""
            if held >= PIECE_BYTES:
                yield group
                group, held = [], 0
    if group:
        yield group


def word_hashes(texts: Sequence[str | None], alphabet: Alphabet) -> list[np.ndarray]:
    """For every text, the 64-bit hashes of its words in order (null: no words)."""
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for group in _pieces(texts):
        data = np.frombuffer(b"\n".join(x for _, x in group) + b"\n", dtype=np.uint8)
        inside = np.empty(len(data) + 1, dtype=bool)
        inside[0] = False
        np.take(alphabet.inside, data, out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[0::2], edges[1::2]
        powers, inverse = _power_tables(len(data))
        sums = np.empty(len(data) + 1, dtype=np.uint64)
        sums[0] = 0
        weighted = alphabet.values[data]
        weighted *= powers[: len(data)]
        np.cumsum(weighted, out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
        bounds = np.cumsum([0] + [len(x) + 1 for _, x in group])
        cuts = np.searchsorted(starts, bounds)
        for (number, _), low, high in zip(group, cuts[:-1], cuts[1:]):
            if high > low:
                found[number].append(hashes[low:high])
    empty = np.empty(0, dtype=np.uint64)
    return [x[0] if len(x) == 1 else np.concatenate(x) if x else empty for x in found]


_STEPS = _random_words(11, 64) | np.uint64(1)


def shingle_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` words; fewer words make one run, none make none."""
    length = min(length, len(words))
    if not length:
        return words
    n = len(words) - length + 1
    total = words[:n] * _STEPS[0]
    for k in range(1, length):
        total += words[k : k + n] * _STEPS[k]
    return mix(total + np.uint64(length))


def shingle_sets(texts: Sequence[str | None], length: int, alphabet: Alphabet) -> list[np.ndarray]:
    """For every text, the sorted distinct hashes of its runs of ``length`` words."""
    return [np.unique(shingle_hashes(w, length)) for w in word_hashes(texts, alphabet)]


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """Number of values that two sorted arrays without repeats have in common."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))


def text_slices(batch, column: str = "text", limit: int = 4 * PIECE_BYTES):
    """The batch's rows in order, in slices that hold about ``limit`` bytes of text each."""
    sizes = np.asarray(batch.column(column).fill_null("").cast("large_binary").nbytes)
    if batch.num_rows and sizes <= limit:
        yield batch
        return
    start, held = 0, 0
    for row, value in enumerate(batch.column(column)):
        held += value.as_buffer().size if value.is_valid else 0
        if held >= limit:
            yield batch.slice(start, row + 1 - start)
            start, held = row + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)
