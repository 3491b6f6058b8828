"""Streaming monthly exam trend: record counts and mean delivered exam score
per exam month, kept current as records arrive.

Each record is counted once (stateful ``dropDuplicates`` on ``record_id``) in
the month of its exam, however late it arrives; there is no watermark, so no
row is dropped for lateness.  The aggregation runs in update mode and each
micro-batch writes the months it changed into its own ``batch_id=<id>``
folder with overwrite, so replaying a batch after a restart rewrites the same
folder.  ``read_trend`` returns the latest row per month.  State is one entry
per seen record id plus one per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def monthly_counts(stream: DataFrame) -> DataFrame:
    deduped = stream.select(
        F.col("record_id").cast("bigint").alias("record_id"),
        F.col("exam_date").cast("date").alias("exam_date"),
        F.col("exam_score").cast("double").alias("exam_score"),
    ).dropDuplicates(["record_id"])
    return deduped.groupBy(F.trunc("exam_date", "month").alias("exam_month")).agg(
        F.count(F.lit(1)).alias("records"), F.avg("exam_score").alias("mean_exam_score")
    )


def start_monthly_trend(stream: DataFrame, output_path: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the trend stream writing changed months per micro-batch."""
    base = output_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    writer = (
        monthly_counts(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("monthly_exam_trend")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_trend(spark: SparkSession, output_path: str) -> DataFrame:
    """The current trend: for each month, its row from the latest batch."""
    rows = spark.read.parquet(output_path)
    latest = Window.partitionBy("exam_month").orderBy(F.desc("batch_id"))
    return (
        rows.withColumn("_r", F.row_number().over(latest))
        .where(F.col("_r") == 1)
        .select("exam_month", F.col("records").cast("bigint").alias("records"), "mean_exam_score")
    )
