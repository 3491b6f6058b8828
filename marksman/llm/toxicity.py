"""Toxicity of documents and sentences, learnt from document labels only.

Multiple-instance learning: a sentence has a toxic probability from its words, a
document is toxic if one of its ``STRONGEST`` most toxic sentences is (noisy-or), and the
sentence weights are fitted so that the documents' probabilities match their labels.  The
fitted weights then locate the offending sentences.

A sentence's evidence is the sum of the weights of its distinct words' features: the word
itself and its first four to seven characters, so inflected forms share what
was learnt.  A document has one small fixed probability; a sentence adds to it only what
its evidence raises above that.

The rule is the same for fitting and scoring and at every length: faint evidence does
not add up over a book, and sentences count alike wherever they stand.  The
classifier is fitted on a bounded sample of labelled documents (``Sample``); scores cover
every sentence of every text.
"""

from __future__ import annotations

import functools
import heapq
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksman.llm.text import in_slices
from marksman.operators.scale import materialize, new_run_dir

_SENTENCE = re.compile(r"[^.!?\n]*[^.!?\s][^.!?\n]*")
_WORD = re.compile(r"\w+")
_PREFIXES = (4, 5, 6, 7)

#: Log-odds that a text without evidence is toxic, and those that a sentence's evidence adds to.
BASE_LOG_ODDS = -6.0
_BASE = math.log1p(math.exp(BASE_LOG_ODDS))

#: Sentences of a document that decide whether it is toxic.
STRONGEST = 3

#: Words after which a sentence without an end is cut.
SENTENCE_WORDS = 40


class Sample(NamedTuple):
    """Bounds of the fitting sample: documents of each label, characters of a
    document, and features, the most telling first."""

    toxic_docs: int = 4_000
    clean_docs: int = 12_000
    max_chars: int = 20_000
    features: int = 2_000


def features_of(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in _PREFIXES if len(word) >= n)]


def sentence_words(text: str) -> Iterator[tuple[int, int, Iterable[str]]]:
    """Start, end and distinct lower-cased words of each sentence."""
    for found in _SENTENCE.finditer(text):
        words = _WORD.findall(found.group())
        if len(words) <= SENTENCE_WORDS:
            yield found.start(), found.end(), dict.fromkeys(w.lower() for w in words)
            continue
        places = list(_WORD.finditer(text, found.start(), found.end()))
        for first in range(0, len(places), SENTENCE_WORDS):
            part = places[first : first + SENTENCE_WORDS]
            yield part[0].start(), part[-1].end(), dict.fromkeys(w.group().lower() for w in part)


def _fitting_rows(docs: DataFrame, labels: DataFrame, sample: Sample) -> DataFrame:
    """``text`` and ``toxic`` of the sampled documents: those of each label with the smallest hash of their id."""
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(sample.toxic_docs).unionByName(
        known.where("toxic <> 1").orderBy(*order).limit(sample.clean_docs)
    )
    texts = docs.where(F.char_length("text") <= sample.max_chars).select("doc_id", "text")
    # the chosen ids are bounded by the sample's size
    rows = texts.join(F.broadcast(chosen), "doc_id").select("text", (F.col("toxic") == 1).cast("int").alias("toxic"))
    return materialize(rows, new_run_dir(docs.sparkSession, "toxicity"))


def _telling_features(rows: DataFrame, limit: int) -> list[str]:
    """Features that toxic documents have more often than chance, by likelihood ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 200):
            seen = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                seen[toxic].update({f for w in set(_WORD.findall(text.lower())) for f in features_of(w)})
            names = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_pydict(
                {"feature": names, "clean": [seen[0][f] for f in names], "toxic": [seen[1][f] for f in names]}
            )

    totals = rows.agg(F.avg("toxic")).first()[0]
    if not totals or totals == 1:
        return []
    counts = rows.mapInArrow(count, "feature string, clean bigint, toxic bigint").groupBy("feature").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    n = F.col("clean") + F.col("toxic")

    def term(count_: Column, share: float) -> Column:
        return F.when(count_ > 0, count_ * F.log(count_ / (n * share))).otherwise(0.0)

    ratio = 2 * (term(F.col("toxic"), totals) + term(F.col("clean"), 1 - totals))
    telling = counts.where((F.col("toxic") > n * totals) & (F.col("toxic") > 1)).withColumn("ratio", ratio)
    return [r["feature"] for r in telling.where("ratio > 7").orderBy(F.desc("ratio"), "feature").limit(limit).collect()]


def _bags(rows: DataFrame, features: list[str]) -> tuple[np.ndarray, ...]:
    """The sampled documents as arrays: label per document, document per sentence
    with evidence, sentence and feature per feature found."""
    place = {f: i for i, f in enumerate(features)}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = []
            for text in batch.column("text").to_pylist():
                own = ([place[f] for w in words for f in features_of(w) if f in place] for _, _, words in sentence_words(text))
                bags.append([x for x in own if x])
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(bags, pa.list_(pa.list_(pa.int32())))], ["toxic", "bags"]
            )

    found = rows.mapInArrow(reduce, "toxic int, bags array<array<int>>").collect()
    label = np.array([r["toxic"] for r in found], float)
    doc_of = np.array([d for d, r in enumerate(found) for _ in r["bags"]], np.int64)
    bags = [bag for r in found for bag in r["bags"]]
    sentence_of = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    return label, doc_of, sentence_of, np.array([f for b in bags for f in b], np.int64)


def _strongest(odds: np.ndarray, doc_of: np.ndarray) -> np.ndarray:
    """Which sentences are among the ``STRONGEST`` of their document; ``doc_of`` ascends."""
    order = np.lexsort((-odds, doc_of))
    place = np.arange(len(order)) - np.searchsorted(doc_of, doc_of)
    return order[place < STRONGEST]


def _fit(label, doc_of, sentence_of, feature, n_features: int, steps: int = 400, decay: float = 1e-4) -> np.ndarray:
    """Weights that maximise the likelihood of the labels under noisy-or (Adam)."""
    w, mean, square = np.zeros(n_features), np.zeros(n_features), np.zeros(n_features)
    for step in range(1, steps + 1):
        odds = BASE_LOG_ODDS + np.bincount(sentence_of, w[feature], minlength=len(doc_of))
        if step % 20 == 1:
            decisive = np.zeros(len(doc_of))
            decisive[_strongest(odds, doc_of)] = 1
        p = decisive / (1 + np.exp(-odds))
        none_toxic = _BASE + np.bincount(doc_of, decisive * np.maximum(np.logaddexp(0, odds) - _BASE, 0), minlength=len(label))
        pull = np.where(label == 1, -1 / np.maximum(np.expm1(none_toxic), 1e-12), 1.0)
        slope = np.bincount(feature, (pull[doc_of] * p)[sentence_of], minlength=n_features) / len(label) + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: Sample = Sample()) -> dict[str, float]:
    """Feature weights from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Null labels and texts are left out.  Without documents of both labels there
    is nothing to learn and every score stays near 0.
    """
    rows = _fitting_rows(docs, labels, sample)
    features = _telling_features(rows, sample.features)
    if not features:
        return {}
    return dict(zip(features, _fit(*_bags(rows, features), len(features)).tolist()))


def toxicity(text: Column, weights: dict[str, float], threshold: float = 0.5) -> Column:
    """A struct for each text: ``score`` (0 to 1) and ``sentences``, the start,
    end (code points, end exclusive) and score of those at ``threshold`` or above.

    Null and empty texts have no sentences and score 0.
    """

    @F.arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @functools.lru_cache(maxsize=20_000)
        def evidence(word: str) -> float:
            return sum(weights.get(f, 0.0) for f in features_of(word))

        sentence = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        for texts in in_slices(batches):
            found = []
            for text in texts:
                sentences, raised, offending = 0, [], []
                for start, end, words in sentence_words(text.as_py() or ""):
                    sentences += 1
                    odds = BASE_LOG_ODDS + sum(map(evidence, words))
                    if odds > BASE_LOG_ODDS:
                        raised.append((math.log1p(math.exp(odds)) if odds < 30 else odds) - _BASE)
                    if (score := 1 / (1 + math.exp(-max(odds, -700)))) >= threshold:
                        offending.append({"start": start, "end": end, "score": score})
                none_toxic = (_BASE if sentences else 0.0) + sum(heapq.nlargest(STRONGEST, raised))
                found.append({"score": -math.expm1(-none_toxic), "sentences": offending})
            yield pa.array(found, pa.struct([("score", pa.float64()), ("sentences", pa.list_(sentence))]))

    return judge(text)
