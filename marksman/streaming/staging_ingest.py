"""Streaming load of the staging table.

Records arrive in any batching, with repeats in the same or later batches and
rows arriving long after their exam.  The stream keeps one row per accepted
``record_id``:

* ``dropDuplicates`` on the record id keeps every seen id in the state store
  (checkpointed with the query), so a repeat is dropped however late it
  comes; no watermark is used because a repeat may arrive at any time.
* The Parquet file sink commits each micro-batch through its metadata log,
  so a restart from the checkpoint neither loses nor re-writes a batch.

The quarantine stream does the same for rejected records, once per
``(record_id, column_name)``.  After the stream has drained, the staging
table equals the batch staging load of the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marksman.sources import records as rec


def conform(stream: DataFrame) -> DataFrame:
    """Cast an arriving records stream to the staging types."""
    return stream.select(
        F.col("record_id").cast("bigint").alias("record_id"),
        *[F.col(name).cast(kind).alias(name) for name, kind in rec.STAGING_COLUMNS],
        *rec.RECORD_METADATA,
    )


def start_staging_ingest(
    stream: DataFrame,
    staging_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the staging and quarantine streams; returns both queries."""
    typed = conform(stream)
    staged = rec.stage_records(typed, by_id=True).select("student_id", *rec.STAGING_NAMES)
    rejected = rec.quarantine(typed)
    queries = []
    for name, df, path in [("staging", staged, staging_path), ("quarantine", rejected, quarantine_path)]:
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
            .queryName(f"{name}_ingest")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start(path))
    return queries
