"""Find passwords, access keys and other secrets in texts with Spark expressions only.

Three plain patterns find assignments such as ``token = ...``, cloud access keys and long hex
strings. What they miss is found by how random it looks: a window slides over every long string
of key characters, and the Shannon entropy inside it is kept up to date from the counts of the
character that enters and the one that leaves. Strings on the allow list are left alone.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The plain kinds; of one start, an earlier kind comes first.
KINDS = ("assign", "access", "hex")
RANDOM = "random"

_ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: A whole run of hex digits; looking back keeps a search from starting anew inside one.
_HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_SHORTEST_VALUE = 6

#: Characters whose entropy in a window is measured, and the window's length.
KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_=-"
WINDOW = 20
_CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
#: Least entropy, in bits a character, of the most varied window: strings of hex digits, others.
LEAST_HEX_ENTROPY, LEAST_ENTROPY = 2.9, 3.6

#: Random-looking strings that are no secrets: UUIDs, names made of words and short numbers,
#: alphabets and placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^([A-Z][a-z]{2,}+|[a-z]{3,}+|[A-Z]{3,}+|By|Id|To|Of|In|On|Is|At|As|Or|[0-9]{1,4}(?![0-9])|[+/_=-])++$",
    r"(?i)abcdefgh|12345678|example|xxxx",
)

SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _span(kind: str, start: Column, end: Column) -> Column:
    rank = (*KINDS, RANDOM).index(kind)
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))


def _placed(text: Column, pattern: str, found: Column, kind: str) -> Column:
    """The spans of ``found``, all matches of ``pattern``: lengths of matches and of the texts between add up."""
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    lengths = F.zip_with(between, found, lambda gap, match: F.struct(
        F.char_length(gap).alias("gap"), F.char_length(match).alias("match")))
    none = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))
    placed = F.aggregate(lengths, none, lambda done, x: F.struct(
        (done["end"] + x["gap"] + x["match"]).alias("end"),
        F.concat(done["spans"], F.array(_span(
            kind, done["end"] + x["gap"], done["end"] + x["gap"] + x["match"]))).alias("spans")))
    return F.when(F.size(found) > 0, placed["spans"]).otherwise(F.array().cast(SPANS))


def _weight(count: Column) -> Column:
    """``count * log2(count)``: a window's entropy is log2(WINDOW) less their sum over WINDOW."""
    return F.get(F.lit([0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]), count)


def window_entropy(text: Column) -> Column:
    """The highest entropy, in bits a character, of ``WINDOW`` key characters in a row.

    ``text`` holds key characters only; shorter texts give 0.
    """
    slots = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(KEY_CHARACTERS), c) - 1)
    # Pairs of the character that enters the window and the one that leaves it; -1 for none.
    steps = F.zip_with(slots, F.concat(F.array_repeat(F.lit(-1), WINDOW), slots), lambda enters, leaves: F.struct(
        F.coalesce(enters, F.lit(-1)).alias("enters"), leaves.alias("leaves")))
    start = F.struct(
        F.array_repeat(F.lit(0), len(KEY_CHARACTERS)).alias("counts"), F.lit(0).alias("seen"),
        F.lit(0.0).alias("total"), F.lit(WINDOW * math.log2(WINDOW)).alias("least"))

    def slide(window: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        more = F.get(window["counts"], enters)
        less = F.get(window["counts"], leaves)
        change = F.when(enters == leaves, 0.0).otherwise(
            _weight(more + 1) - _weight(more)
            + F.when(leaves < 0, 0.0).otherwise(_weight(less - 1) - _weight(less)))
        total = window["total"] + change
        return F.struct(
            F.transform(window["counts"], lambda count, slot: count + (slot == enters).cast("int")
                        - (slot == leaves).cast("int")).alias("counts"),
            (window["seen"] + 1).alias("seen"), total.alias("total"),
            F.when(window["seen"] + 1 >= WINDOW, F.least(window["least"], total)).otherwise(window["least"])
            .alias("least"))

    inside = F.slice(steps, F.lit(1), F.char_length(text))
    return F.aggregate(inside, start, slide, lambda window: math.log2(WINDOW) - window["least"] / WINDOW)


def looks_random(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a string of key characters is as varied as a generated key and not on the allow list."""
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]")
    for pattern in allowed:
        mixed = mixed & ~text.rlike(pattern)
    least = F.when(text.rlike("^([0-9a-f]+|[0-9A-F]+)$"), LEAST_HEX_ENTROPY).otherwise(LEAST_ENTROPY)
    return F.when(mixed, window_entropy(text) >= least).otherwise(False)


def find_secrets(docs: DataFrame, allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secrets``: where ``text`` holds them, as an array of start, rank, kind and end.

    Places count characters from 0, ``end`` exclusive, in order of ``start``. The kinds are

    - ``assign``: a word such as password or token, a colon or equals sign and a value of six or
      more characters;
    - ``access``: ``AKIA`` and 16 or more capitals and digits;
    - ``hex``: 24 or more lower-case hex digits;
    - ``random``: a string of 20 or more key characters that none of these touches, with letters
      and digits, one window of high entropy, and no match with the patterns ``allowed``.

    Null and empty texts have none. A column ``secrets`` of ``docs`` is replaced; all others and
    repeated rows stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    patterns = {"assign": _ASSIGN, "access": _ACCESS, "hex": _HEX, RANDOM: _CANDIDATE}
    matches = docs.withColumn("secrets", F.struct(*[
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern in patterns.items()]))
    placed = {kind: _placed(text, pattern, F.col(f"secrets.{kind}"), kind) for kind, pattern in patterns.items()}
    value = F.transform("secrets.assign", lambda match: F.char_length(F.regexp_extract(match, _ASSIGN, 2)))
    assigned = F.filter(placed["assign"], lambda _, i: F.get(value, i) >= _SHORTEST_VALUE)
    random = F.filter(placed[RANDOM], lambda _, i: looks_random(F.get("secrets.random", i), allowed))
    both = matches.withColumn("secrets", F.struct(
        F.concat(assigned, placed["access"], placed["hex"]).alias("plain"), random.alias("random")))
    apart = F.filter("secrets.random", lambda x: ~F.exists(
        "secrets.plain", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return both.withColumn("secrets", F.array_sort(F.concat("secrets.plain", apart)))
