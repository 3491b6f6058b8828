"""Draw the documents that look most like a target collection.

Every run of up to ``max_words`` words is a feature, hashed to one of ``buckets``
buckets by its CRC-32.  How much more frequent a bucket is in the target than in the
corpus gives its gain; a document's weight is the mean gain of its features.  Weights
with Gumbel noise, the highest first, draw documents without replacement with odds
that grow with their weight.

**Hashing with a dictionary.**  The distinct words of a slice of texts, each between
delimiters, form an Aho-Corasick automaton; a word's payload is its CRC and length.
One scan of a text emits the payloads in order.  The CRC of a longer run follows from
those of its words, so no text is cut or hashed again.  A slice's dictionary is never
larger than the slice.

Texts are scanned once; counting and scoring read the buckets, which are kept as
a small table.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksman.llm.text import WORD_BYTES, in_slices
from marksman.operators.scale import materialize, new_run_dir, with_positions

#: The reversed polynomial of CRC-32.
_POLYNOMIAL = 0xEDB88320

_SPACE_CRC = np.uint32(zlib.crc32(b" "))


def _times(columns: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Each CRC multiplied by a 32 x 32 bit matrix."""
    out = np.zeros_like(crcs)
    for bit, column in enumerate(columns):
        out ^= np.where(crcs >> np.uint32(bit) & np.uint32(1), column, np.uint32(0))
    return out


@functools.cache
def _zeros_appended(power: int) -> np.ndarray:
    """The matrix that carries a CRC over ``2 ** power`` zero bytes."""
    if power:
        half = _zeros_appended(power - 1)
        return _times(half, half)
    columns = np.uint32(1) << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        columns = columns >> np.uint32(1) ^ np.where(columns & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    return columns


def joined_crcs(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of texts put together from two parts, from the parts' CRCs and the second's length."""
    for power in range(int(right_bytes.max(initial=0)).bit_length()):
        left = np.where(right_bytes >> power & 1, _times(_zeros_appended(power), left), left)
    return left ^ right


class Dictionary:
    """The distinct words of some texts, found by one automaton with CRC and length as payload."""

    def __init__(self, texts: list[bytes]):
        words = list(set().union(*map(WORD_BYTES.findall, texts)))
        self._crcs = np.array([zlib.crc32(word) for word in words], np.uint32)
        self._lengths = np.array([len(word) for word in words], np.int64)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for place, word in enumerate(words):
            self._automaton.add_word(f" {word.decode('latin-1')} ", place)
        self._automaton.make_automaton()

    def payloads(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """CRC and length in bytes of every word in ``text``, in order."""
        if not len(self._crcs):
            return self._crcs, self._lengths
        # bytes pass as Latin-1 characters
        spaced = f" {text.translate(_DELIMITERS).decode('latin-1')} "
        found = np.fromiter((place for _, place in self._automaton.iter(spaced)), np.int64)
        return self._crcs[found], self._lengths[found]


#: Every byte that is in no word becomes a space.
_DELIMITERS = bytes(b if WORD_BYTES.fullmatch(bytes([b])) else 32 for b in range(256))


def run_buckets(crcs: np.ndarray, lengths: np.ndarray, max_words: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of 1 to ``max_words`` words joined by one space."""
    found, runs = [crcs % np.uint32(buckets)], crcs
    for words in range(2, min(max_words, len(crcs)) + 1):
        after = slice(words - 1, None)
        opened = joined_crcs(runs[:-1], _SPACE_CRC, np.ones(len(runs) - 1, np.int64))
        runs = joined_crcs(opened, crcs[after], lengths[after])
        found.append(runs % np.uint32(buckets))
    return np.concatenate(found).astype(np.int32)


def text_features(text: Column, max_words: int = 1, buckets: int = 10_000) -> Column:
    """A struct for each text: ``n_words`` and ``buckets``, one bucket per feature.

    A-Z are lower-cased; words are what stands between ASCII characters other than
    letters and digits.  Null and empty texts have no words.
    """

    @F.arrow_udf("struct<n_words:bigint,buckets:array<int>>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches, 2_000):
            lower = [t.as_py().lower() for t in texts]
            dictionary = Dictionary(lower)
            payloads = [dictionary.payloads(t) for t in lower]
            found = [run_buckets(*p, max_words, buckets) for p in payloads]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.StructArray.from_arrays(
                [pa.array([len(c) for c, _ in payloads], pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))],
                ["n_words", "buckets"],
            )

    return features(F.coalesce(text, F.lit("")).cast("binary"))


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features all rows have in each bucket (``buckets`` numbers reach the driver)."""
    counts = np.zeros(buckets)
    for bucket, n in features.select(F.explode("buckets").alias("b")).groupBy("b").count().collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of each bucket's smoothed share is higher in the target."""
    n = len(corpus)
    ratio = (target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _total_gain(buckets: Column, gain: np.ndarray) -> Column:
    @F.arrow_udf("bigint")
    def total(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            ends = lists.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(gain[lists.values.to_numpy()[: ends[-1]]])])
            yield pa.array(sums[ends[1:]] - sums[ends[:-1]])

    return total(buckets)


def gumbel_noise(seed: int) -> Column:
    """Thousandths of Gumbel noise, fixed by ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.col("doc_id")).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with ``min_words`` words or more, ``percent`` in a hundred are
    drawn: those with the highest scores, ties to the smaller ``doc_id``.  ``rank``
    counts them from 1 and is null for the others.  Null and empty texts have no
    features and weight 0.  Rows that repeat a ``doc_id`` count and are drawn one by one.  Only ``text`` of
    ``target`` is read; without any, all gains follow from the corpus alone.
    """
    run_dir = new_run_dir(docs.sparkSession, "importance")
    features = text_features(F.col("text"), max_words, buckets)
    scanned = materialize(docs.select("doc_id", features.alias("found")).select("doc_id", "found.*"), f"{run_dir}/features")
    wanted = bucket_counts(target.select(features.alias("found")).select("found.*"), buckets)
    gain = gains(bucket_counts(scanned, buckets), wanted)

    n, total = F.col("n_features"), F.col("total")
    # exact division that rounds down
    mean = F.when(n > 0, F.expr("(total - pmod(total, n_features)) div n_features")).otherwise(F.lit(0))
    scored = (
        scanned.select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"), _total_gain(F.col("buckets"), gain).alias("total"))
        .withColumn("weight", mean)
        .select("doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise(seed)).alias("score"), (F.col("n_words") >= min_words).alias("eligible"))
    )
    placed = with_positions(scored, [F.desc("eligible"), F.desc("score"), F.col("doc_id")], "place", f"{run_dir}/placed")
    drawn = percent * scanned.where(F.col("n_words") >= min_words).count() // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
