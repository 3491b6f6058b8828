"""Language identification by rank-order profiles.

A profile lists a text's most frequent letter n-grams by rank.  Each language's
profile comes from all its training documents; a document gets the language
from whose profile its own n-grams are least out of place: the sum, over the
document's n-grams, of the distance between their ranks, with a fixed distance
for those the language lacks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksman.llm.text import in_slices

#: N-grams in a profile, and their lengths.
PROFILE_NGRAMS = 400
NGRAM_LENGTHS = (1, 2, 3)

#: What separates words: everything but letters, number signs such as "½" and "²" included.
_GAPS = regex.compile(r"[^\p{L}]+")

#: Characters whose n-grams are counted at once.
_CHARS_AT_ONCE = 1 << 20

UNDETERMINED = "und"


def _ngrams(codes: np.ndarray) -> np.ndarray:
    """Every n-gram that starts at a code point but the last two, none across words.

    An n-gram is one integer, its first letter in the highest bits, so integers
    sort as the texts do.
    """
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    one = first << 42
    two = one | second << 21
    space = ord(" ")
    return np.concatenate([one[first != space], two[(first != space) | (second != space)], (two | third)[second != space]])


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter n-grams of a text's words, each set between spaces, in order, and how often each occurs."""
    spaced = f" {_GAPS.sub(' ', text.lower())}   "
    codes = np.frombuffer(spaced.encode("utf-32-le"), np.uint32).astype(np.int64)
    parts = [
        np.unique(_ngrams(codes[start : start + _CHARS_AT_ONCE + 2]), return_counts=True)
        for start in range(0, len(codes) - 2, _CHARS_AT_ONCE)
    ]
    if len(parts) == 1:
        return parts[0]
    ngrams, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
    return ngrams, np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)


def ranked(ngrams: np.ndarray, counts: np.ndarray, size: int) -> list[int]:
    """The ``size`` most frequent n-grams, ties in alphabetical order."""
    return ngrams[np.argsort(-counts, kind="stable")[:size]].tolist()


def language_profiles(docs: DataFrame, size: int = PROFILE_NGRAMS) -> dict[str, dict[int, int]]:
    """Rank of each of a language's ``size`` most frequent n-grams, over all
    ``docs`` (``text``, ``lang``) with a language.

    What reaches the driver is ``size`` n-grams per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, some in texts.items():
                ngrams, counts = count_ngrams(" ".join(some))
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(ngrams), pa.string()), "ngram": ngrams, "n": counts})

    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = labelled.mapInArrow(count, "lang string, ngram bigint, n bigint").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    top = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")))
    profiles: dict[str, dict[int, int]] = {}
    for row in top.where(F.col("rank") <= size).collect():
        profiles.setdefault(row["lang"], {})[row["ngram"]] = row["rank"] - 1
    return profiles


def nearest(own: list[int], profiles: dict[str, dict[int, int]], size: int) -> tuple[str, float]:
    """The language least out of place and a score from 0 to 1: how near its
    profile is to ``own``, as a share of all languages' nearness."""
    most = len(own) * size
    near = {
        lang: 1 - sum(abs(profile.get(x, rank + size) - rank) for rank, x in enumerate(own)) / most
        for lang, profile in profiles.items()
    }
    best = min(near, key=lambda lang: (-near[lang], lang))
    total = sum(near.values())
    return best, near[best] / total if total > 0 else 1 / len(near)


def language_of(text: Column, profiles: dict[str, dict[int, int]], size: int = PROFILE_NGRAMS) -> Column:
    """A struct of ``lang`` and ``score`` for each text.

    Texts that are null or have no letter, and all texts if there are no
    profiles, get ``und`` with score 0.  Equal distances go to the language
    whose name comes first.
    """

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            found = []
            for text in texts:
                own = ranked(*count_ngrams(text.as_py() or ""), size) if profiles else []
                found.append(nearest(own, profiles, size) if own else (UNDETERMINED, 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                ["lang", "score"],
            )

    return identify(text)
