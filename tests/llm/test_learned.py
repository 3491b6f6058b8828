"""The learnt operators: accuracy on documents they were not fitted on, and odd rows.

All sentences, insults included, are made up from syllables for the test.
"""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from marksman.llm.language_id import language_of, language_profiles
from marksman.llm.toxicity import toxicity, train_toxicity

SYLLABLES = {"aa": "ka lo mi tu re na so".split(), "bb": "schu ber tz ung pfe ich dor".split(), "cc": "eau oi que ment ille ou dre".split()}


def sentence(chance: random.Random, lang: str) -> str:
    return " ".join("".join(chance.choices(SYLLABLES[lang], k=chance.randint(1, 3))) for _ in range(12)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    chance, rows = random.Random(3), []
    for i in range(600):
        lang, toxic = chance.choice(sorted(SYLLABLES)), int(chance.random() < 0.3)
        lines = [sentence(chance, lang) for _ in range(chance.randint(1, 9))]
        if toxic:
            lines.insert(chance.randrange(len(lines) + 1), f"You grobniks{chance.choice('abcdefgh')} there.")
        rows.append((i, " ".join(lines), lang, toxic))
    rows += [(1000, None, "aa", 0), (1001, "", None, None), (1002, "123 !?", "bb", None), (1003, "...", None, 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int").repartition(4)


def test_toxicity_is_learnt_and_located(docs):
    weights = train_toxicity(docs.drop("toxic"), docs.where("doc_id % 3 <> 0"))
    found = docs.select("*", toxicity(F.col("text"), weights).alias("f")).collect()
    for r in found:
        assert 0 <= r["f"]["score"] <= 1
        if r["doc_id"] >= 1000:
            assert r["f"]["score"] < 0.5
            continue
        assert (r["f"]["score"] >= 0.5) == bool(r["toxic"])
        assert ["grobniks" in r["text"][s["start"]:s["end"]] for s in r["f"]["sentences"]] == [True] * r["toxic"]


def test_length_alone_is_not_toxic(spark, docs):
    weights = train_toxicity(docs.drop("toxic"), docs) | {"mi": 0.5}
    lines = "ka lo mi\n" * 100_000  # with a word that tells very little
    texts = spark.createDataFrame([(0, lines), (1, f"{lines}You grobniksa there.")], "toxic int, text string")
    for r in texts.select("toxic", toxicity(F.col("text"), weights).alias("f")).collect():
        assert (r["f"]["score"] >= 0.5) == bool(r["toxic"])
        assert len(r["f"]["sentences"]) == r["toxic"]


def test_distance_between_sentences_does_not_count(spark, docs):
    weights = {"bad": 5.0, "worse": 5.5, "mi": 0.5}
    clean = "ka lo tu. " * 10_000
    near, far = f"{clean}So bad. Even worse.{clean}", f"So bad. {clean}{clean}Even worse."
    endless = "mi " * 100_000  # no sentence ends
    texts = spark.createDataFrame([(0, near), (1, far), (2, endless)], "i int, text string")
    found = {r["i"]: r["s"] for r in texts.select("i", toxicity(F.col("text"), weights)["score"].alias("s")).collect()}
    assert found[0] == pytest.approx(found[1]) and found[0] > 0.4
    assert found[2] < 0.05


def test_toxicity_without_examples(docs):
    assert train_toxicity(docs, docs.where("toxic = 0")) == {}
    assert train_toxicity(docs.limit(0), docs) == {}
    assert docs.where(toxicity(F.col("text"), {})["score"] >= 0.5).isEmpty()


def test_language_of_unseen_documents(docs):
    profiles = language_profiles(docs.where("doc_id % 3 <> 0"))
    for r in docs.select("*", language_of(F.col("text"), profiles).alias("f")).collect():
        assert r["f"]["lang"] == (r["lang"] if r["doc_id"] < 1000 else "und")
        assert 0 <= r["f"]["score"] <= 1


@pytest.mark.parametrize("text", ["½", "² ①", "Ⅷ 12 _", "\u0301"])
def test_number_signs_are_no_letters(spark, docs, text):
    profiles = language_profiles(docs)
    found = spark.createDataFrame([(text,)], "text string").select(language_of(F.col("text"), profiles)["lang"].alias("lang")).first()
    assert found["lang"] == "und"


def test_no_profiles(docs):
    profiles = language_profiles(docs.limit(0))
    assert [r["lang"] for r in docs.select(language_of(F.col("text"), profiles)["lang"].alias("lang")).distinct().collect()] == ["und"]
