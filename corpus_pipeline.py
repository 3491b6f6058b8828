"""Clean a corpus and turn it into tokens, stage by stage.

Each stage takes what its predecessor kept and returns the same columns; the last
returns tokens.  ``run`` writes every stage's result to the shared folder before
the next starts, so a stopped run loses one stage's work at most.

Null and empty texts are harmless and equal: one of them passes all filters and ends
without tokens.  Repeated rows go as exact copies only if their ids differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.llm.decontamination import benchmark_passages
from marksman.llm.exact_dedup import exact_duplicates
from marksman.llm.queries import id_bucket, tokens
from marksman.llm.simhash import near_duplicates
from marksman.llm.toxicity import toxicity, train_toxicity
from marksman.operators.scale import broadcast_if_small, materialize, new_run_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``.  Few enough ids go to every task, so the texts stay where they are."""
    ids = materialize(dropped.select("doc_id"), new_run_dir(docs.sparkSession, "dropped"))
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity stays below one half."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(id_bucket(5) != 0)
    return docs.where(toxicity(F.col("text"), train_toxicity(docs, labels))["score"] < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return _without(docs, exact_duplicates(docs).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    found = near_duplicates(docs, shingle_words=3, max_bits=2)
    return _without(docs, found.where(F.col("doc_id") != F.col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, benchmark_passages(docs, items).where(F.col("n_hit") > 0))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents that are left, with their count and digests."""
    return tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, run_dir = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"{run_dir}/{name}")
    return docs
