"""Keep the monthly sales summary current while staging rows stream in.

The summary is a streaming aggregation keyed by calendar month.  It sets no
watermark, so a row dated months before its neighbours still lands in its own
month; the state holds one small row per month, which the fixed calendar span
keeps bounded.  Spark checkpoints offsets and state, so a stopped query
restarts where it left off without losing or repeating rows.

Each micro-batch publishes the complete summary as a new version, one small
file in a folder named by the batch id.  A one-file write becomes visible in
a single rename, so a reader sees a version whole or not at all; a replayed
batch rewrites its own version with the same rows.  ``read_summary`` returns
the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.numeric import exact_avg
from starmart.schema import STAGING_SCHEMA
from starmart.streaming.staging_files import ANY_AGE


def monthly_sales_summary(rows: DataFrame) -> DataFrame:
    """Per (year_num, month_num) of sale_date: revenue, sales and average sale; batch or stream."""
    dated = rows.filter(F.col("sale_date").isNotNull()).select(
        F.year("sale_date").cast("int").alias("year_num"),
        F.month("sale_date").cast("int").alias("month_num"),
        "sale_total_price",
    )
    g = dated.groupBy("year_num", "month_num").agg(
        F.sum("sale_total_price").alias("_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count("sale_total_price").alias("_priced"),
    )
    return g.select(
        "year_num", "month_num",
        F.col("_revenue").cast("double").alias("total_revenue"),
        "total_orders",
        exact_avg("_revenue", "_priced", 2).alias("avg_order_value"),
    )


def staging_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staging rows appended as Parquet files under ``path``, read as a stream.

    Files of any age are read, also those older than what was read before.
    """
    reader = spark.readStream.schema(STAGING_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


VERSION_COLUMN = "batch_id"


def start_sales_time_stream(rows: DataFrame, output_path: str, checkpoint_path: str,
                            available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Maintain the summary under ``output_path``; returns the running query."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The summary holds one row per calendar month, so one file is enough.  Only its finished rows are
        # gathered for it: the partitions of the state stay tasks of their own.
        batch.repartition(1).write.mode("overwrite").parquet(f"{output_path}/{VERSION_COLUMN}={batch_id}")

    writer = (monthly_sales_summary(rows).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_summary(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest published version of the summary."""
    versions = spark.read.parquet(output_path)
    newest = versions.agg(F.max(VERSION_COLUMN)).scalar()
    return versions.filter(F.col(VERSION_COLUMN) == newest).drop(VERSION_COLUMN)


# Equivalent SQL for DuckDB (staging registered as ``mock_data``): the summary
# the stream must end with, computed over all rows at once.
MONTHLY_SALES_SUMMARY_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS year_num, CAST(month(sale_date) AS INTEGER) AS month_num,
       CAST(sum(sale_total_price) AS DOUBLE) AS total_revenue, count(*) AS total_orders,
       CASE WHEN count(sale_total_price) > 0 THEN CAST(
         (2 * abs(CAST(sum(sale_total_price) * 100 AS HUGEINT)) * 10000 + count(sale_total_price))
         // (2 * count(sale_total_price)) * sign(sum(sale_total_price)) AS DOUBLE) / 1000000.0 END AS avg_order_value
FROM mock_data WHERE sale_date IS NOT NULL
GROUP BY year(sale_date), month(sale_date)"""
