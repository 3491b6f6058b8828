"""Near-duplicates by SimHash fingerprints, found with anchor points.

A fingerprint has 64 bits; bit i is set if it is set in over half the hashes of
the text's shingles.  Two fingerprints link if they differ in at most
``max_bits`` bits.

**Anchors.**  The words of the perfect (63, 57) Hamming code, with either value
of the 64th bit, cover all fingerprints with radius 1.  Two fingerprints within
``max_bits`` have a midpoint at most ``reach = ceil(max_bits / 2)`` from both,
and the midpoint has an anchor within 1; so both lie within ``reach + 1`` of that
anchor.  Each fingerprint is copied to every anchor that near (33 for 2 bits)
and compared only with those it meets there.

**Bounded groups.**  Texts with equal fingerprints are one point.  A ball of
radius 2 holds at most 2,081 points, so that is the largest group an anchor can
have at any corpus size.  A group passes on the links of a spanning forest, not
all its pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksman.llm.components import components
from marksman.operators.scale import materialize, new_run_dir

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 65_536


def fingerprint_of(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, words between ASCII white space.

    A text with fewer words than a shingle is one shingle, one without words is 0.
    """
    words = text.lower().split()
    runs = zip(*(itertools.islice(words, k, None) for k in range(max(1, min(shingle_words, len(words))))))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, runs), itertools.repeat(_HASH_SEED))
    set_bits, total = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(itertools.islice(hashes, _SHINGLES_AT_ONCE), np.uint64)):
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
        total += len(some)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view(np.uint64)[0]) if total else 0


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a ``bigint`` with the same bits; null counts as empty."""

    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return of(F.coalesce(text, F.lit("")).cast("binary"))


def _syndrome(bits: tuple[int, ...]) -> int:
    """Parity checks of a word with these bits set: bit i counts as i + 1, the 64th as nothing."""
    out = 0
    for bit in bits:
        out ^= (bit + 1) % 64
    return out


def _signed(bits: tuple[int, ...]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << 64) if value >> 63 else value


def anchor_offsets(distance: int) -> list[tuple[int, int]]:
    """For each syndrome the flips of up to ``distance`` bits that lead to an anchor."""
    flips = itertools.chain.from_iterable(itertools.combinations(range(64), n) for n in range(distance + 1))
    return [(_syndrome(bits), _signed(bits)) for bits in flips]


def at_anchors(points: DataFrame, max_bits: int) -> DataFrame:
    """A row (``anchor``, ``point``) for every anchor near enough to each point."""
    checks = [_signed(tuple(b for b in range(63) if (b + 1) >> k & 1)) for k in range(6)]
    syndrome = sum(
        (F.bit_count(F.col("point").bitwiseAND(F.lit(check))).bitwiseAND(1) * (1 << k) for k, check in enumerate(checks)),
        F.lit(0),
    )
    # its size depends on max_bits alone: 2,081 rows for 2 bits
    offsets = points.sparkSession.createDataFrame(anchor_offsets(-(-max_bits // 2) + 1), "syndrome int, flips bigint")
    return (
        points.withColumn("syndrome", syndrome)
        .join(F.broadcast(offsets), "syndrome")
        .select(F.col("point").bitwiseXOR(F.col("flips")).alias("anchor"), "point")
    )


def spanning_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect all of ``points`` which such links can connect."""
    links, rest = [], points
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            here = queue.pop()
            near = np.bitwise_count(rest ^ here) <= max_bits
            links += [(int(here), int(x)) for x in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def close_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``point`` values that connect exactly
    those which steps of at most ``max_bits`` bits connect."""

    @F.arrow_udf("array<struct<a bigint, b bigint>>")
    def links_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for groups in batches:
            yield pa.array(
                [[{"a": a, "b": b} for a, b in spanning_links(g.values.to_numpy(), max_bits)] for g in groups], kind
            )

    met = (
        at_anchors(points, max_bits)
        .repartition("anchor")
        .groupBy("anchor").agg(F.collect_list("point").alias("points"))
        .where(F.size("points") > 1)
    )
    return met.select(F.inline(links_of("points")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest
    ``doc_id`` reachable by links, itself included.

    Null and empty texts have fingerprint 0 and link like any other.  Columns
    beside ``doc_id`` and ``text`` play no part; repeated rows stay repeated.
    """
    run_dir = new_run_dir(docs.sparkSession, "simhash")
    prints = materialize(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), f"{run_dir}/prints"
    )
    points = materialize(
        prints.groupBy(F.col("fingerprint").alias("point")).agg(F.min("doc_id").alias("first_doc")), f"{run_dir}/points"
    )
    roots = components(close_links(points.select("point"), max_bits)).withColumnRenamed("node", "point")
    rooted = points.join(roots, "point", "left").withColumn("root", F.coalesce("root", "point"))
    firsts = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(firsts, "root").select(F.col("point").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
