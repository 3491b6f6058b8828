"""Phrase mining, sharding and importance resampling against plain statements of their results.

All texts are made up for the test; some tables have nulls, repeated rows, clashing columns or no rows.
"""

from __future__ import annotations

import os
import random
import sys
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

import plain

from marksman.llm import importance, queries
from marksman.llm.collocations import collocations
from marksman.llm.importance import importance_resample
from marksman.llm.sharding import interleaved_shards, write_shards

COLUMNS = "doc_id bigint, text string, lang string, source string, n bigint, rank bigint, score string, salt int, shard string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts over few words, so that phrases repeat; one source and one language hold most of them."""
    chance, out = random.Random(5), []
    names = [*"abcdefgh", "É", "é", "New", "york", "don't", "x\x01y", "e-mail"]
    for i in range(400):
        some = chance.choices(names, k=chance.choice([0, 1, 2, 30, 60]))
        text = "".join(w + chance.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for w in some)
        if i % 3 == 0:
            text += " state of the art"
        out.append((i, text, chance.choice(["en", "en", "de", None]), "big" if i % 3 else f"s{i % 7}"))
    out += [(1000, None, "en", None), (1001, "", None, None), (1002, " . ", "xx", "s1"), (1003, "the same words " * 20_000, "en", "s1")]
    out += [(2000 + i, "a copied text of more than twenty words " * 4, "de", "copies") for i in range(150)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x", 3, "y") for r in rows], COLUMNS).repartition(7)


@pytest.mark.parametrize("top", [2000, 5])
def test_collocations(docs, rows, top):
    found = [tuple(r) for r in collocations(docs, top=top).collect()]
    assert sorted(found) == plain.collocations([(lang, text) for _, text, lang, _ in rows], top=top)


def test_phrases_cross_batches(spark, docs, rows):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        found = [tuple(r) for r in collocations(docs).collect()]
    finally:
        spark.conf.set(size, before)
    assert sorted(found) == plain.collocations([(lang, text) for _, text, lang, _ in rows])


def test_longer_phrases_absorb_shorter_ones(spark):
    text = "one two three four. " * 12 + "two three. " * 20
    rows = spark.createDataFrame([("en", text)], "lang string, text string")
    found = {r["phrase"]: r["score"] for r in collocations(rows, max_words=4).collect()}
    assert found == {"one two three four": 10**6, "two three": 10**6}


def test_shards_hold_the_mixture(docs, rows):
    dealt = interleaved_shards(docs, 8, seed=1)
    assert dealt.columns == [*[c for c in docs.columns if c != "shard"], "shard", "slot"]
    found = dealt.collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    sizes = Counter(r["shard"] for r in found)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    sources, held = Counter(r["source"] for r in found), Counter((r["source"], r["shard"]) for r in found)
    assert all(abs(held[source, s] - n / 8) < 3 for source, n in sources.items() for s in range(8))


def test_shards_of_repeated_rows_and_few_rows(docs):
    twice = interleaved_shards(docs.unionAll(docs).select("doc_id", "source"), 3)
    assert sorted(r["count"] for r in twice.groupBy("shard").count().collect()) == [369, 369, 370]
    assert [(r["shard"], r["slot"]) for r in interleaved_shards(docs.where("doc_id = 1"), 8).collect()] == [(0, 0)]


def test_written_shards_keep_their_order(spark, docs, rows, tmp_path):
    dealt = interleaved_shards(docs.select("doc_id", "source", "text"), 4)
    write_shards(dealt, f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert {r["doc_id"]: r["text"] for r in back.collect()} == {i: text for i, text, *_ in rows}
    own = spark.read.parquet(f"{tmp_path}/shards/shard=2").select("slot", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at")).collect()
    assert [r["slot"] for r in sorted(own, key=lambda r: (r["file"], r["at"]))] == list(range(len(own)))


@pytest.mark.parametrize("max_words", [1, 3])
def test_importance(spark, docs, rows, max_words):
    target = ["a B c d e-mail", None, "", "state of the art", "never seen elsewhere"]
    table = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    found = {r["doc_id"]: tuple(r)[1:] for r in importance_resample(docs, table, max_words=max_words).collect()}
    assert found == plain.importance({i: text for i, text, *_ in rows}, target, max_words)
    assert any(rank for *_, rank in found.values())


def test_payloads_compose():
    words = [b"a", b"", "éß".encode(), b"x" * 5000]
    for left in words:
        for right in words:
            crcs = [np.array([importance.zlib.crc32(w)], np.uint32) for w in (left, right, left + right)]
            assert importance.joined_crcs(crcs[0], crcs[1], np.array([len(right)])) == crcs[2]


def test_empty_tables(docs):
    none = docs.limit(0)
    assert collocations(none).isEmpty()
    assert interleaved_shards(none, 8).isEmpty()
    assert importance_resample(none, none).isEmpty()
    assert importance_resample(docs, none).count() == docs.count()


def test_queries(spark, docs, rows, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "state of the art")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    phrases = queries.corpus_phrases(spark, str(tmp_path))
    assert phrases.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, phrases.collect())) == plain.collocations([(lang, text) for _, text, lang, _ in rows])
    texts = {i: (text or "").encode() for i, text, *_ in rows}
    for r in queries.document_shards(spark, str(tmp_path)).collect():
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, importance.zlib.crc32(texts[r["doc_id"]]))
        assert (r["law"], r["grown_shard"]) == ("rows", None)
    drawn = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_like_documents(spark, str(tmp_path)).collect()}
    assert drawn == plain.importance({i: text for i, text, *_ in rows}, ["state of the art"])
