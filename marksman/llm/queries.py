"""The operators applied to the tables of a folder, one result row per document or page.

``tables_dir`` holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.llm import byte_bpe, personal_data as pii
from marksman.llm.collocations import collocations
from marksman.llm.decontamination import benchmark_passages
from marksman.llm.exact_dedup import exact_duplicates
from marksman.llm.importance import importance_resample
from marksman.llm.language_id import language_of, language_profiles
from marksman.llm.licenses import license_notices
from marksman.llm.line_dedup import drop_repeated_lines
from marksman.llm.main_text import main_text
from marksman.llm.sharding import interleaved_shards
from marksman.llm.simhash import hex_digits, near_duplicates
from marksman.llm.text import whole_text, words
from marksman.llm.toxicity import toxicity, train_toxicity


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def id_bucket(buckets: int) -> Column:
    """Which of ``buckets`` parts of the documents a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % buckets


def rank_file_path(tokenizer_dir: str | None = None) -> str:
    """The byte-level BPE rank file in ``tokenizer_dir``, by default that of TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    scanned = _table(spark, tables_dir, "documents").select(
        "doc_id", F.size(words(whole_text())).cast("long").alias("n_words"), license_notices(F.col("text")).alias("found")
    )
    starts, base = F.col("found.phrases.start"), F.col("found.phrases.label")
    every = F.concat(base, F.col("found.detections.label"))

    def listed(labels: Column) -> Column:
        return F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))

    sure = F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce(F.array_max("found.detections.score"), F.lit(0.0)))
    return scanned.select(
        "doc_id", "n_words",
        F.coalesce(F.size(F.coalesce(starts, F.array().cast("array<int>"))), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        listed(base).alias("base_labels"), listed(every).alias("labels"), sure.alias("score"),
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    text = _table(spark, tables_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    item_ids = F.array_sort(F.array_compact(F.array_distinct(F.col("passages.item_id"))))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(item_ids).cast("long").alias("n_items"),
        _sha256(F.array_join(item_ids, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document and the one that stays."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that others repeat, as a digest."""
    cleaned = drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", F.col("n_dropped").cast("long").alias("n_dropped"), _sha256(F.col("text")).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    weights = train_toxicity(docs, labels.where(id_bucket(5) != 0))
    scored = docs.select("doc_id", (id_bucket(5) == 0).alias("held_out"), toxicity(F.col("text"), weights).alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.size("found.sentences").alias("n_toxic_sentences"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    return tokens(_table(spark, tables_dir, "documents")).drop("ids")


def tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, number and digest of the token ids, digest of the decoded bytes, and the ``ids`` themselves."""
    ranks = byte_bpe.read_rank_file(rank_file_path(tokenizer_dir))
    return docs.select("doc_id", byte_bpe.round_trip(F.col("text"), ranks).alias("found")).select("doc_id", "found.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "ids",
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    found = _table(spark, tables_dir, "documents").select("doc_id", pii.personal_data(F.col("text")).alias("spans"))
    base = pii.KINDS[:4]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select(
        "doc_id", *counts, _sha256(listed(of(*base))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them."""
    docs = _table(spark, tables_dir, "documents")
    profiles = language_profiles(docs.where(id_bucket(3) != 1))
    found = docs.select("doc_id", (id_bucket(3) == 1).alias("held_out"), language_of(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two and three words that stand together most in each language."""
    return collocations(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, eight in all, each with the corpus's mixture of sources."""
    content = whole_text().cast("binary")
    sized = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    return interleaved_shards(sized, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document is like the benchmark, and the tenth drawn by that."""
    return importance_resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
