"""Find e-mail addresses, IP addresses, card and phone numbers, disguised ones included.

A text is searched as it stands. Then small transducers rewrite look-alike letters, spelled
digits and "at"/"dot" disguises to plain characters while they keep the place of every
character in the source, the same search runs again, and its finds are mapped back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic, Greek and other letters that look like Latin ones, and what they stand for.
LOOK_ALIKES = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧαορν。․＠",
    "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXaopv..@")) | {
    chr(0xFEE0 + code): chr(code) for code in range(33, 127)}
INVISIBLE = "\u200b\u200c\u200d\u2060\ufeff\u00ad"
#: English digit names.
DIGITS = {name: str(n) for n, name in enumerate(
    "zero one two three four five six seven eight nine".split())} | {"oh": "0"}

_ONE_DIGIT = "(?:" + "|".join(DIGITS) + ")"
_SPELLED = re.compile(rf"\b(?:plus[ ,-]+)?{_ONE_DIGIT}(?:[ ,-]+{_ONE_DIGIT}){{3,}}\b", re.I)
_DIGIT_NAME = re.compile(f"plus|{_ONE_DIGIT}", re.I)
_AT = r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
_ADDRESS = re.compile(
    rf"(?P<name>[\w.%+-]{{1,64}})(?:@|{_AT}|(?P<plain>\s+at\s+))"
    rf"(?P<domain>[\w-]{{1,63}}(?:(?:\.|{_DOT})[\w-]{{1,63}}){{1,8}})", re.I)
_QUAD = re.compile(rf"(?<![\w.])[0-9]{{1,3}}(?:(?:\.|{_DOT})[0-9]{{1,3}}){{3}}(?!\w)", re.I)
_AT_OR_DOT = re.compile(rf"(?P<at>{_AT}|\s+at\s+)|(?P<dot>{_DOT})", re.I)
_ODD = re.compile("[" + re.escape("".join(LOOK_ALIKES) + INVISIBLE) + "]")
#: Passes every text that ``_SPELLED`` or a disguised ``_ADDRESS`` or ``_QUAD`` can match.
_WORDY = re.compile(
    rf"{_ONE_DIGIT}[ ,-]+{_ONE_DIGIT}|[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]|\sdot\s|\sat\s+[\w-]+\.[\w-]",
    re.I)

#: Words before a plain "at" that are people or things spoken of, not the name of a mailbox.
_NO_NAME = re.compile("us|me|him|her|them|you|it|this|that|one|someone|everyone", re.I)
_NO_DOMAIN = re.compile(r"(?:the|an?|this|that|each|every)\b", re.I)
_ASKS_TO_WRITE = re.compile(r"\b(?:to|e-?mail|mail|contact|reach|address)\s*:?\s+$", re.I)
_LAST_LABEL = re.compile(r"\.(?:[a-z]{2,}|[A-Z]{2,})$")


def _is_address(found: re.Match) -> bool:
    """Is this an address, or prose with an "at" in it?

    A bracketed "at" always makes one, a plain "at" only with more to go by: a spelled "dot", a
    name with a digit or a sign in it, or a word before it that asks to write to somebody.
    """
    if not found["plain"]:
        return True
    name, domain = found["name"], found["domain"]
    if _NO_NAME.fullmatch(name) or _NO_DOMAIN.match(domain):
        return False
    if re.search(_DOT, domain, re.I):
        return True
    signs = re.search(r"\w[._%+-]\w|[a-z][0-9]", name, re.I)
    before = found.string[max(0, found.start() - 16):found.start()]
    return bool(_LAST_LABEL.search(domain) and (signs or _ASKS_TO_WRITE.search(before)))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        head = text[end:at]
        start = at - (len(head) - len(head.rstrip(_LOCAL)))
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        end = found.end() if found else at + 1
        at = text.find("@", end)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of everything that is written plainly; ends are exclusive.

    Finds of a kind are the leftmost ones that do not overlap. One that fails its check (an
    IP part over 255, 12 to 19 card digits with a right check digit, 9 to 15 phone digits)
    is dropped, and the search goes on after it.
    """
    found = [(start, "email", end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in match[0].split(".")):
            found.append((match.start(), "ip", match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((match.start(), "card", match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                found.append((match.start(), "phone", match.end()))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


class Traced:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace spans, given in order; each new character covers all of its old span."""
        if not edits:
            return
        parts, starts, ends, at = [], [], [], 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            parts += (self.text[at:start], new)
            starts += self.starts[at:start]
            ends += self.ends[at:start]
            if new:
                starts += [self.starts[start]] * len(new)
                ends += [self.ends[end - 1]] * len(new)
            at = end
        self.text, self.starts, self.ends = "".join(parts), starts, ends


def _undisguised(text: str) -> Traced:
    traced = Traced(text)
    traced.rewrite([(m.start(), m.end(), LOOK_ALIKES.get(m[0], "")) for m in _ODD.finditer(text)])
    edits = []
    for run in _SPELLED.finditer(traced.text):
        names = list(_DIGIT_NAME.finditer(traced.text, run.start(), run.end()))
        for name, following in zip(names, [*names[1:], None]):
            edits.append((name.start(), name.end(), DIGITS.get(name[0].lower(), "+")))
            if following:
                edits.append((name.end(), following.start(), ""))
    traced.rewrite(edits)
    for pattern, meant in ((_ADDRESS, _is_address), (_QUAD, bool)):
        traced.rewrite([
            (m.start(), m.end(), "@" if m["at"] else ".")
            for found in pattern.finditer(traced.text) if meant(found)
            for m in _AT_OR_DOT.finditer(traced.text, found.start(), found.end())])
    return traced


def all_spans(text: str | None) -> list[dict]:
    """Plain and disguised finds by start, then kind. Null and empty texts have none.

    A disguised find that lies within a plain one of its kind is left out.
    """
    text = text or ""
    plain = plain_spans(text)
    found = [(*span, False) for span in plain]
    if (not text.isascii() and _ODD.search(text)) or _WORDY.search(text):
        traced = _undisguised(text)
        for start, kind, end in plain_spans(traced.text) if traced.text != text else ():
            start, end = traced.starts[start], traced.ends[end - 1]
            if not any(k == kind and s <= start and end <= e for s, k, e in plain):
                found.append((start, kind, end, True))
    found.sort(key=lambda x: (x[0], KINDS.index(x[1])))
    return [{"kind": k, "start": s, "end": e, "disguised": d} for s, k, e, d in found]


def _find_spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([
        ("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
    return pa.array([all_spans(text.as_py()) for text in texts], type=kind)


def personal_data(text: Column) -> Column:
    """An array of kind, start, end (code points, exclusive) and whether it was disguised."""
    return F.arrow_udf(_find_spans, SPANS)(text)
