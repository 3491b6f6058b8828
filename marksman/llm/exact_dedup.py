"""Exact deduplication of texts by Grace hashing.

Records are partitioned by a hash of their text into buckets small enough for
one in-memory table, and each bucket's table (a Python ``dict``: open
addressing, full comparison of keys) decides which texts are equal.  No result
rests on a hash alone.

* **Recursion on sizes.**  Whether a bucket fits is known from the hashes and
  lengths alone, so buckets are split in halves, again and again, before any
  text moves.  The texts are then written once, into the final buckets (the
  files of one shuffle, which Spark rebuilds if an executor is lost).
* **Copies meet early.**  Every ``REDUCED_ROWS`` input rows are reduced in place:
  their equal texts travel as one text with the list of its documents.  A text that
  fills a third of the table reaches its bucket once for each of these.
* **Groups are never gathered.**  A bucket's table names each group and passes
  the lists on; sizes and largest ids come from an ordinary aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksman.llm.text import in_slices, whole_text
from marksman.operators.scale import materialize, new_run_dir

#: Distinct text that one bucket's table may hold.
TABLE_BYTES = 128 << 20

#: Input rows whose equal texts are merged before they travel.
REDUCED_ROWS = 2_000

#: What one SQL statement says the result is.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

_BATCH_GROUPS = "bucket int, content binary, sha256 string, doc_ids array<bigint>"
_GROUP_PARTS = "group_id bigint, sha256 string, doc_ids array<bigint>"


def bucket_count(sizes: DataFrame, table_bytes: int, least: int) -> int:
    """Smallest power of two, ``least`` or more, at which every bucket fits.

    ``sizes`` has a ``hash`` and ``bytes`` row per distinct text.  A bucket that
    holds a single text cannot be split and counts as fitting.
    """
    buckets = 1 << max(0, least - 1).bit_length()
    while True:
        full = sizes.groupBy(F.col("hash").bitwiseAND(buckets - 1)).agg(F.sum("bytes").alias("b"), F.count("*").alias("n"))
        if full.where((F.col("b") > table_bytes) & (F.col("n") > 1)).isEmpty():
            return buckets
        buckets *= 2


def _batch_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, REDUCED_ROWS):
        table: dict[bytes, tuple[int, list[int]]] = {}
        for doc_id, content, bucket in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "content", "bucket"))):
            table.setdefault(content, (bucket, []))[1].append(doc_id)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([bucket for bucket, _ in table.values()], pa.int32()),
                pa.array(list(table), pa.binary()),
                pa.array([hashlib.sha256(content).hexdigest() for content in table], pa.string()),
                pa.array([doc_ids for _, doc_ids in table.values()], pa.list_(pa.int64())),
            ],
            ["bucket", "content", "sha256", "doc_ids"],
        )


def _name_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table: dict[bytes, int] = {}
    for batch in in_slices(batches):
        named = [
            (bucket << 32) | table.setdefault(content, len(table))
            for bucket, content in zip(batch.column("bucket").to_pylist(), batch.column("content").to_pylist())
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(named, pa.int64()), batch.column("sha256"), batch.column("doc_ids")],
            ["group_id", "sha256", "doc_ids"],
        )


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (largest id among equal
    texts), ``group_size``, ``kept`` and ``text_sha256``.

    Null counts as empty.  ``doc_id`` names a document: rows that repeat both
    id and text count towards the size, and all of them stay or all go.
    Columns beside ``doc_id`` and ``text`` play no part.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "exact_dedup")
    rows = docs.select("doc_id", whole_text().cast("binary").alias("content")).withColumn("hash", F.xxhash64("content"))
    sizes = materialize(rows.groupBy("hash").agg(F.max(F.octet_length("content")).alias("bytes")), f"{run_dir}/sizes")
    buckets = bucket_count(sizes, table_bytes, int(spark.conf.get("spark.sql.shuffle.partitions")))

    bucket = F.col("hash").bitwiseAND(buckets - 1).cast("int")
    reduced = rows.select("doc_id", "content", bucket.alias("bucket")).mapInArrow(_batch_groups, _BATCH_GROUPS)
    parts = reduced.repartitionById(buckets, F.col("bucket")).mapInArrow(_name_groups, _GROUP_PARTS)
    parts = materialize(parts, f"{run_dir}/groups")

    groups = parts.groupBy("group_id").agg(
        F.max(F.array_max("doc_ids")).alias("keep_id"), F.sum(F.size("doc_ids")).cast("long").alias("group_size")
    )
    return (
        parts.join(groups, "group_id")
        .select(F.explode("doc_ids").alias("doc_id"), "keep_id", "group_size", F.col("sha256").alias("text_sha256"))
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )
