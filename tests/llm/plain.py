"""Plain Python statements of what the operators return, for texts small enough to search by force."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

_UPPER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_UPPER))


def phrase_places(text: str | None, phrases: dict[str, str]) -> list[tuple[int, str]]:
    own = words(text)
    return sorted(
        (i, label) for phrase, label in phrases.items() for i in range(len(own))
        if own[i : i + len(phrase.split())] == phrase.split()
    )


def contamination(text: str | None, items: list[tuple[int, str | None]], window: int = 10) -> tuple[int, int, list[int]]:
    """Words, words hit and items found."""
    own, hit, found = words(text), set(), set()
    places: dict[tuple[str, ...], list[int]] = {}
    for length in range(1, window + 1):
        for i in range(len(own) - length + 1):
            places.setdefault(tuple(own[i : i + length]), []).append(i)
    for item_id, item in items:
        item_words = words(item)
        length = min(window, len(item_words))
        for start in range(len(item_words) - length + 1 if item_words else 0):
            for i in places.get(tuple(item_words[start : start + length]), []):
                hit.update(range(i, i + length))
                found.add(item_id)
    return len(own), len(hit), sorted(found, key=str)


def kept_lines(docs: dict[int, str | None], min_chars: int = 20, min_docs: int = 3) -> dict[int, tuple[int, int, str]]:
    """Lines, dropped lines and remaining text per document."""
    lines = {d: (t or "").split("\n") for d, t in docs.items()}
    holders: dict[str, set[int]] = {}
    for d, own in lines.items():
        for line in own:
            holders.setdefault(line.strip(" \t\n\x0b\x0c\r").translate(_UPPER), set()).add(d)
    out = {}
    for d, own in lines.items():
        keys = [line.strip(" \t\n\x0b\x0c\r").translate(_UPPER) for line in own]
        kept = [x for x, k in zip(own, keys) if len(k) < min_chars or len(holders[k]) < min_docs or d == max(holders[k])]
        out[d] = (len(own), len(own) - len(kept), "\n".join(kept))
    return out


def fingerprint(text: str | None) -> int:
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_UPPER))
    shingles = [" ".join(own[i : i + 3]) for i in range(len(own) - 2)] or ([" ".join(own)] if own else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints: dict[int, int], max_bits: int = 2) -> dict[int, int]:
    """Smallest id reachable through fingerprints at most ``max_bits`` apart."""
    distinct = np.array(sorted(set(prints.values())), np.uint64)
    root = {int(p): int(p) for p in distinct}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for i, p in enumerate(distinct):
        for other in distinct[i + 1 :][np.bitwise_count(distinct[i + 1 :] ^ p) <= max_bits]:
            root[find(int(other))] = find(int(p))
    smallest: dict[int, int] = {}
    for d, p in prints.items():
        smallest[find(p)] = min(d, smallest.get(find(p), d))
    return {d: smallest[find(p)] for d, p in prints.items()}


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind, end) of emails, IPs, cards and phones by whole-text expressions."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [
        (m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        if all(int(p) <= 255 for p in m[0].split("."))
    ]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def collocations(rows: list[tuple[str | None, str | None]], min_count: int = 10, top: int = 2000) -> list[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) of the phrases of two and three words in (lang, text) rows."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_UPPER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(own)
            counts[lang].update(tuple(own[i : i + k]) for k in (1, 2, 3) for i in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        gone = {part for p, a in candidates.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        best = []
        for p in candidates.keys() - gone:
            a = f[p]
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def importance(docs: dict[int, str | None], target: list[str | None], max_words: int = 1, buckets: int = 10_000, percent: int = 10, min_words: int = 20) -> dict[int, tuple]:
    """(n_features, weight, score, rank) per document."""

    def features(text: str | None) -> list[int]:
        own = words(text)
        runs = (" ".join(own[i : i + k]) for k in range(1, max_words + 1) for i in range(len(own) - k + 1))
        return [zlib.crc32(run.encode()) % buckets for run in runs]

    own = {d: features(text) for d, text in docs.items()}
    corpus, wanted = Counter(b for f in own.values() for b in f), Counter(b for text in target for b in features(text))
    s, t = corpus.total() + buckets, wanted.total() + buckets
    out = {}
    for d, f in own.items():
        gain = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in f)
        weight = gain // len(f) if f else 0
        h = int(sha256(f"2024:{d}")[:8], 16)
        out[d] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    eligible = sorted((-out[d][2], d) for d, text in docs.items() if len(words(text)) >= min_words)
    ranks = {d: rank for rank, (_, d) in enumerate(eligible[: percent * len(eligible) // 100], 1)}
    return {d: (*found, ranks.get(d)) for d, found in out.items()}
