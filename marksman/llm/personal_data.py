"""Find personal data by anchor expansion.

One Aho-Corasick pass over a text finds the anchors: at-signs, plus signs,
digits, URL schemes and words that announce an identifier.  A small local parser
expands each anchor to the value's boundaries and checks it.  The parsers never
look back past what they have consumed, so the time is in proportion to the
text, whatever it holds.

* ``email``: local part, at-sign, a domain of two or more labels
* ``ip``: four dotted numbers up to 255
* ``card``: 12 to 19 digits, single spaces or hyphens between them, that pass the Luhn check
* ``phone``: plus sign and 9 to 15 digits with usual separators
* ``url``: http, https or ftp address
* ``account``: the value after a word such as "account", "IBAN" or "passport",
  with five digits or more; an IBAN must pass its checksum
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa

from pyspark.sql import Column
from pyspark.sql import functions as F

from marksman.llm.text import in_slices

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^\s<>\"']*[^\s<>\"'.,;:!?)]")
_IDENTIFIER = re.compile(r"(?:[ \t]*+(?i:number\b|no\b\.?|nr\b\.?|[:#=]))*+[ \t]*+([A-Z0-9](?:[ -]?[A-Z0-9]){4,33})(?![A-Za-z0-9])")

_SCHEMES = ("http://", "https://", "ftp://")
_CUES = ("account", "acct", "iban", "passport", "ssn", "social security")


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    """Automaton over lower-cased text whose matches carry the anchor's kind and length."""
    found = ahocorasick.Automaton()
    kinds = {"@": "email", "+": "phone"} | dict.fromkeys("0123456789", "digit") | dict.fromkeys(_SCHEMES, "url")
    kinds |= dict.fromkeys(_CUES, "account")
    for anchor, kind in kinds.items():
        found.add_word(anchor, (kind, len(anchor)))
    found.make_automaton()
    return found


def lower_in_place(text: str) -> str:
    """``text`` in lower case with every character at its place; those that would become two stay as they are."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(x if len(x := c.lower()) == 1 else c for c in text)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def valid_iban(value: str) -> bool:
    compact = value.replace(" ", "").replace("-", "")
    return 15 <= len(compact) <= 34 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """Spans as (start, number in ``KINDS``, end), in order; code points, end exclusive.

    Spans of one kind do not overlap.  A value that fails its check is skipped
    whole.
    """
    spans: list[tuple[int, int, int]] = []
    passed = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        passed[kind] = end
        if valid:
            spans.append((start, KINDS.index(kind), end))

    for last, (kind, length) in _anchors().iter(lower_in_place(text)):
        at = last - length + 1
        if kind == "digit":
            if at >= passed["card"] and (m := _DIGIT_GROUPS.match(text, at)):
                digits = _digits(m[0]) if m.end() - at < 40 else ""
                take("card", at, m.end(), 12 <= len(digits) <= 19 and passes_luhn(digits))
            if at >= passed["ip"] and not (at and "0" <= text[at - 1] <= "9") and (m := _DOTTED.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.groups()))
        elif at < passed[kind]:
            continue
        elif kind == "email":
            start = at
            while start > passed["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif kind == "phone":
            if m := _PHONE.match(text, at):
                take("phone", at, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif kind == "url":
            if m := _ADDRESS.match(text, last + 1):
                take("url", at, m.end())
        elif m := _IDENTIFIER.match(text, last + 1):
            is_iban = text[at : last + 1].lower() == "iban"
            valid = valid_iban(m[1]) if is_iban else len(_digits(m[1])) >= 5
            if valid:
                take("account", m.start(1), m.end(1))
    return sorted(spans)


def personal_data(text: Column) -> Column:
    """``array<struct<kind, start, end>>`` of each text's spans by start, then kind
    in the order of ``KINDS``.  Null and empty texts have none."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def spans_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for texts in in_slices(batches):
            yield pa.array(
                [
                    [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_personal_data(t.as_py() or "")]
                    for t in texts
                ],
                pa.list_(span),
            )

    return spans_of(text)
