"""Compare each month's deliveries with everything delivered before.

A source that changes its coding or shifts its values shows here before its records
reach the warehouse.  Records are reduced to one count per attribute, value and month
before they travel, and a value's earlier deliveries are a running sum of its counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksman.functions.dates import utc_date
from marksman.operators.scale import materialize, new_run_dir
from marksman.plans.warehouse import records_path
from marksman.sources import records as rec


def delivery_drift(records: DataFrame, attributes: list[str]) -> DataFrame:
    """Per attribute and UTC month of arrival but the first: ``records``, ``drift`` (half the
    summed differences between a value's share of the month and of all earlier months),
    ``new_values`` and ``new_value_records``.

    Repeated deliveries count once, null is a value, and text compares exactly.
    """
    once = records.select("record_id", F.trunc(utc_date("loaded_at"), "month").alias("delivery_month"), *attributes).distinct()
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in attributes])
    counts = (
        once.select("delivery_month", F.explode(values).alias("v"))
        .groupBy("delivery_month", "v.column_name", "v.value")
        .agg(F.count("*").alias("n"))
    )

    def earlier(*by: str) -> Window:
        return Window.partitionBy(*by).orderBy("delivery_month").rowsBetween(Window.unboundedPreceding, -1)

    known = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier("column_name", "value")), F.lit(0)))
    # every record has one value per attribute; one row per attribute and month
    months = counts.groupBy("column_name", "delivery_month").agg(F.sum("n").alias("records"))
    months = months.withColumn("earlier_records", F.sum("records").over(earlier("column_name")))
    # shares add up to one on both sides, so what they do not have in common is half their differences
    common = F.least(F.col("n") / F.col("records"), F.col("before") / F.col("earlier_records"))
    is_new = F.col("before") == 0
    return (
        known.join(F.broadcast(months.where("earlier_records IS NOT NULL")), ["column_name", "delivery_month"])
        .groupBy("delivery_month", "column_name", "records")
        .agg(
            F.greatest(1 - F.sum(common), F.lit(0.0)).alias("drift"),
            F.count_if(is_new).alias("new_values"),
            F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("new_value_records"),
        )
    )


def delivery_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of every staging attribute, month by month."""
    records = rec.read_records(spark, records_path(tables_dir))
    return materialize(delivery_drift(records, rec.STAGING_NAMES), new_run_dir(spark, "delivery_drift"))
