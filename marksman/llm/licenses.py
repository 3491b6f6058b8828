"""Scan texts for licence notices with ordered signature rules.

A rule is a regular expression over a text's words (A-Z lower-cased, one space
between them) whose first word is its *gate*.  Texts without any telling word are
passed over; in the others only the places of gate words are tried, each with its
own gate's rules.  Detections that overlap are resolved by priority and
containment: at one place the strongest priority wins, then the longest match,
and a detection inside another of the same or a stronger priority is dropped.

The scan is one expression per row, so nothing is shuffled and no Python runs in
the tasks.
"""

from __future__ import annotations

import functools
import itertools
import json
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from marksman.llm.text import GAP, lower_ascii, words


class Rule(NamedTuple):
    """``words`` is the expression; its first word, plain text, is the gate.
    A lower ``priority`` is stronger."""

    label: str
    words: str
    priority: int
    score: float


#: Phrases that always count, wherever they stand, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Words from a gate on that a rule may look at.
_REACH = 24

#: Licences with numbered versions: label, ways to write the name, versions.
_VERSIONED = [
    ("gpl", ["gnu general public license", "gnu gpl", "gpl"], ["1", "2", "3"]),
    ("lgpl", ["gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl"], ["2", "2.1", "3"]),
    ("agpl", ["gnu affero general public license", "affero general public license", "gnu agpl", "agpl"], ["1", "3"]),
    ("gfdl", ["gnu free documentation license", "gnu fdl", "gfdl"], ["1.1", "1.2", "1.3"]),
    ("apache", ["apache license", "apache software license"], ["1", "1.1", "2"]),
    ("mpl", ["mozilla public license"], ["1", "1.1", "2"]),
    ("epl", ["eclipse public license"], ["1", "2"]),
    ("eupl", ["european union public licence", "european union public license", "eupl"], ["1", "1.1", "1.2"]),
    ("cddl", ["common development and distribution license", "cddl"], ["1", "1.1"]),
    ("ofl", ["sil open font license", "open font license"], ["1", "1.1"]),
    ("artistic", ["artistic license", "perl artistic license"], ["1", "2"]),
    ("osl", ["open software license"], ["1", "2", "2.1", "3"]),
    ("afl", ["academic free license"], ["1.2", "2", "2.1", "3"]),
    ("bsl", ["boost software license"], ["1"]),
    ("busl", ["business source license"], ["1", "1.1"]),
    ("odbl", ["open database license", "odbl"], ["1"]),
]

#: What may follow a version: part of the label and its words.
_LATER = [("-or-later", " (?:or|and)(?: at your option)?(?: any)? later"), ("-only", " only"), ("", "")]

#: Creative Commons conditions: label, ways to write them.
_CONDITIONS = [
    ("by", ["by", "attribution"]),
    ("by-sa", ["by sa", "attribution share ?alike"]),
    ("by-nd", ["by nd", "attribution no ?deriv(?:ative)?s"]),
    ("by-nc", ["by nc", "attribution non ?commercial"]),
    ("by-nc-sa", ["by nc sa", "attribution non ?commercial share ?alike"]),
    ("by-nc-nd", ["by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"]),
]
_CONDITION_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]

#: Notices without a version.
_PLAIN = [
    Rule("mit", "mit licen[cs]e", 1, 0.95),
    Rule("mit", "permission is hereby granted free of charge to any person obtaining a copy", 1, 0.9),
    Rule("isc", "isc licen[cs]e", 1, 0.95),
    Rule("isc", "permission to use copy modify and or distribute this software for any purpose", 1, 0.9),
    Rule("bsd-0", "zero clause bsd licen[cs]e", 1, 0.95),
    Rule("bsd-2", "bsd 2 clause licen[cs]e", 1, 0.95),
    Rule("bsd-2", "simplified bsd licen[cs]e", 1, 0.95),
    Rule("bsd-3", "bsd 3 clause licen[cs]e", 1, 0.95),
    Rule("bsd-3", "new bsd licen[cs]e", 1, 0.95),
    Rule("bsd-4", "bsd 4 clause licen[cs]e", 1, 0.95),
    Rule("bsd", "bsd(?: style)? licen[cs]e", 2, 0.8),
    Rule("bsd", "redistribution and use in source and binary forms with or without modification", 2, 0.8),
    Rule("zlib", "zlib(?: libpng)? licen[cs]e", 1, 0.95),
    Rule("unlicense", "free and unencumbered software released into the public domain", 1, 0.95),
    Rule("cc0", "cc0", 1, 0.95),
    Rule("cc0", "creative commons zero", 1, 0.95),
    Rule("postgresql", "postgresql licen[cs]e", 1, 0.95),
    Rule("python", "python software foundation licen[cs]e", 1, 0.95),
    Rule("ncsa", "university of illinois ncsa open source licen[cs]e", 1, 0.95),
    Rule("public-domain", "released into the public domain", 2, 0.7),
    Rule("public-domain", "dedicated to the public domain", 2, 0.7),
    Rule("proprietary", "all rights reserved", 3, 0.5),
]

#: Every text that holds a rule's match or a phrase has one of these, or "cc" before a gap.
_TELLING = (
    "license", "licence", "gpl", "gnu", "cc0", "creative", "gfdl", "eupl", "cddl", "odbl", "permission", "redistribution",
    "public", "reserved",
)


def _versioned_rules() -> list[Rule]:
    rules = []
    for label, names, versions in _VERSIONED:
        rules += [Rule(label, name, 2, 0.7) for name in names]
        for name, version, (suffix, later) in itertools.product(names, versions, _LATER):
            # "version 2" may be written "v2" or "2.0"
            number = version.replace(".", " ") if "." in version else f"{version}(?: 0)?"
            rules.append(Rule(f"{label}-{version}{suffix}", f"{name}(?: either)?(?: version)? v?{number}{later}", 1, 0.95))
    return rules


def _commons_rules() -> list[Rule]:
    rules = []
    for start, (label, forms) in itertools.product(("cc", "creative commons"), _CONDITIONS):
        for form in forms:
            rules.append(Rule(f"cc-{label}", f"{start} {form}", 2, 0.9))
            rules += [
                Rule(f"cc-{label}-{version}", f"{start} {form} {version.replace('.', ' ')}", 1, 0.95)
                for version in _CONDITION_VERSIONS
            ]
    return rules


#: Identifiers of SPDX tags ("SPDX-License-Identifier: MIT"), as words, and their labels.
_SPDX = {
    "mit": "mit", "mit 0": "mit-0", "isc": "isc", "0bsd": "bsd-0", "bsd 2 clause": "bsd-2", "bsd 3 clause": "bsd-3", "bsd 4 clause": "bsd-4",
    "zlib": "zlib", "unlicense": "unlicense", "cc0 1 0": "cc0", "postgresql": "postgresql", "psf 2 0": "python", "ncsa": "ncsa", "bsl 1 0": "bsl-1",
}

#: Identifiers that SPDX tags build from a name and a version.
_SPDX_VERSIONED = ("gpl", "lgpl", "agpl", "gfdl", "apache", "mpl", "epl", "eupl", "cddl", "ofl", "artistic", "osl", "afl", "odbl")


def _spdx_rules() -> list[Rule]:
    """One rule per identifier, the gate being the tag's own first word."""
    tag = "spdx license identifier"
    rules = [Rule(label, f"{tag} {words}", 0, 1.0) for words, label in _SPDX.items()]
    for label, _, versions in _VERSIONED:
        if label in _SPDX_VERSIONED:
            for version, (suffix, ending) in itertools.product(versions, [("-or-later", " or later"), ("-only", " only"), ("", "")]):
                number = version.replace(".", " ") if "." in version else f"{version}(?: 0)?"
                rules.append(Rule(f"{label}-{version}{suffix}", f"{tag} {label} {number}{ending}", 0, 1.0))
    for label, forms in _CONDITIONS:
        rules += [Rule(f"cc-{label}-{v}", f"{tag} cc {forms[0]} {v.replace('.', ' ')}", 0, 1.0) for v in _CONDITION_VERSIONS]
    return rules


RULES = [*_spdx_rules(), *_versioned_rules(), *_commons_rules(), *_PLAIN]

_RULE_TYPE = "struct<label:string,words:string,priority:int,score:double>"


def _by_gate(rules: list[Rule]) -> Column:
    """The rules as a constant map from gate word to rules."""
    gates: dict[str, list[dict]] = {}
    for rule in rules:
        own = rule._asdict() | {"words": f"^{rule.words}(?= |$)"}
        gates.setdefault(rule.words.split(" ")[0].split("(")[0], []).append(own)
    return F.from_json(F.lit(json.dumps(gates)), f"map<string,array<{_RULE_TYPE}>>")


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _phrase_places(own: Column) -> Column:
    """``array<struct<start, label>>`` of every place where a phrase's words follow each other."""

    def places(phrase: str, label: str) -> Column:
        parts = phrase.split(" ")

        def stands(at: Column) -> Column:
            same = F.get(own, at) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same = same & (F.get(own, at + k) == part)
            return same

        found = F.filter(F.sequence(F.lit(0), F.size(own)), stands)
        return F.transform(found, lambda at: F.struct(at.alias("start"), F.lit(label).alias("label")))

    return F.concat(*[places(phrase, label) for phrase, label in PHRASES.items()])


def _detections(own: Column, gates: Column) -> Column:
    """The rules' matches that stand, by start."""

    def best_at(at: Column) -> Column:
        """Strongest match from one place on, null if none."""

        def tried(ahead: Column) -> Column:
            def match(rule: Column) -> Column:
                return F.struct(
                    (-rule["priority"]).alias("rank"),
                    F.size(F.split(F.regexp_substr(ahead, rule["words"]), " ")).alias("n_words"),
                    rule["label"].alias("label"), rule["score"].alias("score"), at.alias("start"),
                )

            return F.array_max(F.filter(F.transform(F.try_element_at(gates, F.get(own, at)), match), lambda m: m["n_words"] > 0))

        return _once(F.array_join(F.slice(own, at + 1, F.lit(_REACH)), " "), tried)

    def standing(found: Column) -> Column:
        def apart(match: Column, i: Column) -> Column:
            # a match that holds this one starts at most _REACH words, so places, before it
            before = F.slice(found, F.greatest(i - _REACH + 1, F.lit(1)), F.least(i, F.lit(_REACH)))
            end = match["start"] + match["n_words"]
            return ~F.exists(before, lambda m: (m["start"] + m["n_words"] >= end) & (m["rank"] >= match["rank"]))

        return F.filter(found, apart)

    gated = F.filter(F.sequence(F.lit(0), F.size(own)), lambda at: F.map_contains_key(gates, F.coalesce(F.get(own, at), F.lit(""))))
    return _once(F.filter(F.transform(gated, best_at), lambda m: m.isNotNull()), standing)


def _is_telling(text: Column) -> Column:
    lower = F.lower(text)
    return functools.reduce(Column.__or__, [lower.contains(x) for x in _TELLING], lower.rlike(f"cc{GAP}"))


def license_notices(text: Column, rules: list[Rule] = RULES) -> Column:
    """A struct of two arrays for each text, null if it has no telling word:

    * ``phrases``: every place of a phrase (``start``, ``label``),
    * ``detections``: the rules' matches that stand (``start``, ``n_words``,
      ``label``, ``score``).

    Places count words from 0.  A null text gives null.
    """

    def scan(own: Column) -> Column:
        return _once(_by_gate(rules), lambda gates: F.struct(
            _phrase_places(own).alias("phrases"), _detections(own, gates).alias("detections")
        ))

    return F.when(_is_telling(text), _once(words(lower_ascii(text)), scan))
