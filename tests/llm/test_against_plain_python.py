"""Every operator against a plain statement of its result, over texts made up here,
odd ones included: null, empty, blank, repeated, hot and very long."""

from __future__ import annotations

import os
import random
import sys

import pytest

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

import plain

from marksman.llm import byte_bpe, exact_dedup, licenses, personal_data, queries
from marksman.llm.decontamination import benchmark_passages
from marksman.llm.exact_dedup import exact_duplicates
from marksman.llm.line_dedup import drop_repeated_lines
from marksman.llm.simhash import near_duplicates
from marksman.llm.text import whole_text, words

PASSAGE = "one Two three four five six seven eight nine ten eleven twelve"
SHARED = "A line that many documents share, word for word."

#: Made up for the tests, personal data and licence lines included.
TEXTS = [
    None, "", " \n ", "É", "x", PASSAGE, f"before {PASSAGE.upper()} after", f"{PASSAGE} {PASSAGE}",
    "one two three four five six seven eight nine", "short item", "a short-item, twice: SHORT ITEM!",
    f"{SHARED}\nown line\n  {SHARED.upper()} \t\nshort", f"{SHARED}\r\nother\n\n", f"\n{SHARED}", f"{SHARED}\n{SHARED}",
    "Released under the MIT License. CC BY-NC 4.0; cc_by_nc! Apache License, Version 2.0. GNU GPL v3 or later",
    "mail a.b+c@d-e.example.org@x.org, @none, a@b, 10.0.0.255 1.2.3.256 1.2.3.4.5 0001.2.3.4",
    "4111 1111-1111 1111 and 4111 1111 1111 1112, +49 (30) 123-45678- +1+22 333 4444 55 +12 3",
    "https://user.example.com/a?b=c. Account no: 123456789, IBAN DE89 3704 0044 0532 0130 00",
    "tab\tand\x1fodd\x85 white   space 　 don't we'll", "日本語のテキスト。空白なし" * 50,
    "word " * 60_000, "9" * 50_000 + " " + "a" * 50_000 + "@", *[f"near copy of one text, number {n % 3}" + " same words follow here" * 40 for n in range(9)],
    *["a hot copy"] * 40,
]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(TEXTS, 100))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with more columns, some named like the operators' own."""
    rows = [(i, t, "extra", i, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, hash bigint, found string").repartition(5)


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_license_phrases_and_rules(docs, texts):
    found = by_id(docs.select("doc_id", F.size(words(whole_text())).alias("n"), licenses.license_notices(F.col("text")).alias("f")))
    for i, text in texts.items():
        places = plain.phrase_places(text, licenses.PHRASES)
        assert found[i]["n"] == len(plain.words(text))
        assert sorted((p["start"], p["label"]) for p in (found[i]["f"] or {"phrases": []})["phrases"]) == places
    notice = next(i for i, t in texts.items() if t and "GPL" in t)
    assert [d["label"] for d in found[notice]["f"]["detections"]] == ["mit", "cc-by-nc-4.0", "cc-by-nc", "apache-2", "gpl-3-or-later"]


@pytest.mark.parametrize("tag, label", [
    ("MIT", "mit"), ("Apache-2.0", "apache-2"), ("BSD-3-Clause", "bsd-3"), ("MPL-2.0", "mpl-2"), ("GPL-2.0-only", "gpl-2-only"),
    ("LGPL-2.1-or-later", "lgpl-2.1-or-later"), ("CC-BY-SA-4.0", "cc-by-sa-4.0"), ("0BSD", "bsd-0"),
])
def test_spdx_tags(spark, tag, label):
    df = spark.createDataFrame([(f"# SPDX-License-Identifier: {tag}\nimport os",)], "text string")
    found = df.select(licenses.license_notices(F.col("text")).alias("f")).first()["f"]
    assert [d["label"] for d in found["detections"]] == [label]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    items = [(1, PASSAGE), (2, "Short item"), (3, None), (4, ""), (5, PASSAGE), (None, "hot copy"), (6, "never there at all"), (1, "near copy of one text")]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = by_id(benchmark_passages(docs, table, 10, block_bytes))
    for i, text in texts.items():
        n_words, n_hit, item_ids = plain.contamination(text, items)
        passages = found[i]["passages"]
        assert (found[i]["n_words"], found[i]["n_hit"]) == (n_words, n_hit)
        assert {p["item_id"] for p in passages} == {None if x is None else str(x) for x in item_ids}
    whole = next(i for i, t in texts.items() if t and t.startswith("before"))
    assert {(p["item_id"], p["start"], p["n_words"]) for p in found[whole]["passages"]} == {("1", 1, 12), ("5", 1, 12)}


def test_passages_stand_in_their_item_word_for_word(spark):
    pick = random.Random(11)
    items = {str(i): [pick.choice("abc") for _ in range(pick.randrange(1, 25))] for i in range(12)}
    own = [[pick.choice("abcd") if pick.random() < 0.1 else pick.choice("abc") for _ in range(200)] for _ in range(6)]
    own += [items["3"] * 3, items["4"][::-1] + items["4"]]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(own)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id string, text string")
    found = by_id(benchmark_passages(docs, table, 4))

    def holds(item: list[str], part: list[str]) -> bool:
        return any(item[i : i + len(part)] == part for i in range(len(item) - len(part) + 1))

    for i, text in enumerate(own):
        assert found[i]["n_hit"] == plain.contamination(" ".join(text), [(k, " ".join(w)) for k, w in items.items()], 4)[1]
        assert found[i]["passages"]
        for p in found[i]["passages"]:
            end = p["start"] + p["n_words"]
            assert holds(items[p["item_id"]], text[p["start"] : end])
            assert end == len(text) or not holds(items[p["item_id"]], text[p["start"] : end + 1])


def test_no_benchmark_items(spark, docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert {r["n_hit"] for r in benchmark_passages(docs, none).collect()} == {0}


@pytest.mark.parametrize("table_bytes", [1 << 27, 200])
def test_exact_duplicates(docs, texts, table_bytes):
    found = by_id(exact_duplicates(docs, table_bytes))
    for i, text in texts.items():
        same = [j for j, t in texts.items() if (t or "") == (text or "")]
        assert tuple(found[i])[1:] == (max(same), len(same), i == max(same), plain.sha256(text or ""))


def test_buckets_split_until_they_fit(spark):
    sizes = spark.createDataFrame([(h, 10) for h in range(64)], "hash bigint, bytes int")
    assert exact_dedup.bucket_count(sizes, 40, least=3) == 16
    assert exact_dedup.bucket_count(sizes, 1, least=1) == 64


def test_repeated_lines(docs, texts):
    found, expected = by_id(drop_repeated_lines(docs)), plain.kept_lines(texts)
    assert {i: (r["n_lines"], r["n_dropped"], r["text"]) for i, r in found.items()} == expected


def test_near_duplicates(docs, texts):
    found = by_id(near_duplicates(docs))
    prints = {i: plain.fingerprint(t) for i, t in texts.items()}
    groups = plain.components(prints)
    for i in texts:
        assert (found[i]["fingerprint"] % (1 << 64), found[i]["component_id"]) == (prints[i], groups[i])


def test_tokens_round_trip(docs, texts):
    ranks = byte_bpe.read_rank_file(queries.rank_file_path())
    ids = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    found = by_id(ids.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("bytes")))
    encode = byte_bpe._encoding(ranks).encode_ordinary
    for i, text in texts.items():
        assert found[i]["ids"] == encode(text or "")
        assert bytes(found[i]["bytes"]) == (text or "").encode()


def test_pieces_encode_like_the_whole_text():
    encode = byte_bpe._encoding(byte_bpe.read_rank_file(queries.rank_file_path())).encode_ordinary
    for text in TEXTS[:20]:
        for size in (1, 3, 7):
            pieces = list(byte_bpe.safe_pieces(text or "", size))
            assert "".join(pieces) == (text or "")
            assert [i for p in pieces for i in encode(p)] == encode(text or "")


def test_personal_data(docs, texts):
    found = by_id(docs.select("doc_id", personal_data.personal_data(F.col("text")).alias("spans")))
    base = personal_data.KINDS[:4]
    for i, text in texts.items():
        if text and text.startswith("999"):
            assert found[i]["spans"] == []  # a search by force takes too long here
            continue
        own = [(s["start"], base.index(s["kind"]), s["end"]) for s in found[i]["spans"] if s["kind"] in base]
        assert own == plain.base_spans(text)
    more = next(i for i, t in texts.items() if t and "IBAN" in t)
    assert [texts[more][s["start"]:s["end"]] for s in found[more]["spans"] if s["kind"] not in base] == [
        "https://user.example.com/a?b=c", "123456789", "DE89 3704 0044 0532 0130 00",
    ]


@pytest.mark.parametrize("text, value", [  # all made up for the test
    ("Account Number: 123456789", "123456789"), ("ACCOUNT NO 123456789", "123456789"), ("Passport No. X1234567", "X1234567"),
    ("Social Security Number: 123-45-6789", "123-45-6789"), ("İİ Social security Nr. 123-45-6789", "123-45-6789"),
    ("İ aCCount number 123456789", "123456789"), ("Iban: DE89 3704 0044 0532 0130 00", "DE89 3704 0044 0532 0130 00"),
])
def test_cues_in_any_case(text, value):
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.find_personal_data(text) if k == 5] == [("account", value)]


def test_empty_tables(docs):
    none = docs.limit(0)
    for df in (exact_duplicates(none), drop_repeated_lines(none), near_duplicates(none)):
        assert df.isEmpty()
