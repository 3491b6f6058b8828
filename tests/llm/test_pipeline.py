"""The whole pipeline over a small folder of made-up tables."""

from __future__ import annotations

import os
import sys

from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

import plain

import corpus_pipeline
from marksman.llm import byte_bpe, queries


def test_each_stage_drops_its_own(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    clean = [f"clean text number {n} about topic {n * 7} with some words {' '.join(f'own{n}x{k}' for k in range(30))}" for n in range(20)]
    near = " ".join(f"word{k}" for k in range(400))
    texts = [*clean, clean[3], clean[3], f"taken from a test: {passage}", None, "", near, f"{near} end"]
    toxic = [f"{clean[n % 20]} said the foulword{n % 4} again" for n in range(20)]  # an invented insult
    rows = list(enumerate([*texts, *toxic]))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'en' AS lang", "'s' AS source", "length(text) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= len(texts))) for i, _ in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, left = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        left.append({r["doc_id"] for r in kept.select("doc_id").collect()})
    n = len(texts)
    assert left[0] == set(range(n))
    # of equal texts the largest id stays, null being equal to empty
    assert left[1] == left[0] - {3, 20, 23}
    prints = {i: plain.fingerprint(texts[i]) for i in left[1]}
    groups = plain.components(prints)
    assert left[2] == {i for i in left[1] if groups[i] == i}
    assert {*range(20)} - {3} <= left[2] and groups[26] == 25
    assert left[3] == left[2] - {22}
    ranks = byte_bpe.read_rank_file(queries.rank_file_path())
    tokens = corpus_pipeline.run(spark, str(tmp_path)).select("*", byte_bpe.decode(F.col("ids"), ranks).alias("bytes")).collect()
    assert {r["doc_id"] for r in tokens} == left[3]
    for r in tokens:
        assert len(r["ids"]) == r["n_tokens"]
        assert bytes(r["bytes"]).decode() == (dict(rows)[r["doc_id"]] or "")
