"""Ingest CSV drop files as a stream into the staging table.

Files are picked up in arrival (modification-time) order, a bounded number
per micro-batch.  Each batch is parsed and validated exactly like the batch
loader: accepted files become staging rows, rejected files are reported.
Every batch writes into folders named by its batch id, replacing whatever an
interrupted attempt of the same batch left there.  Spark logs a batch's files
before running it and reruns that same batch after a restart, so no file is
lost and none is loaded twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.csv_drops import file_report, parse_drop_files, rejection_report, staging_rows
from starmart.sources.tables import read_staging

BATCH_COLUMN = "batch_id"
#: By default a stream ignores files a week older than the newest it has read; a copied file may well be.
ANY_AGE = "36500d"


def drop_file_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int = 16,
                     glob: str = "*.csv") -> DataFrame:
    """Whole drop files under ``landing_path`` as a stream of (file_name, content) rows.

    Up to ``max_files_per_trigger`` files, oldest first, make one micro-batch.
    """
    files = (spark.readStream.format("text").option("wholetext", True)
             .option("maxFilesPerTrigger", max_files_per_trigger).option("maxFileAge", ANY_AGE)
             .option("pathGlobFilter", glob).load(landing_path))
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def start_staging_file_stream(files: DataFrame, staging_path: str, report_path: str, checkpoint_path: str,
                              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append accepted files' rows under ``staging_path``, every file's verdict under ``report_path``
    and the rejected files with their reasons under ``<report_path>_rejected``."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch holds a bounded number of files, so its parsed form is
        # kept between the three writes instead of being parsed three times.
        parsed = parse_drop_files(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            staging_rows(parsed).write.mode("overwrite").parquet(f"{staging_path}/{BATCH_COLUMN}={batch_id}")
            file_report(parsed).write.mode("overwrite").parquet(f"{report_path}/{BATCH_COLUMN}={batch_id}")
            rejection_report(parsed.filter(~F.col("accepted"))).write.mode("overwrite").parquet(
                f"{report_path}_rejected/{BATCH_COLUMN}={batch_id}")
        finally:
            parsed.unpersist()

    writer = files.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(load_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_streamed_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """The staging table the stream has written so far (all batches, typed)."""
    return read_staging(spark, staging_path)


def read_rejected_files(spark: SparkSession, report_path: str) -> DataFrame:
    """Rejected files with the reason, as written next to the report."""
    return spark.read.parquet(f"{report_path}_rejected").drop(BATCH_COLUMN)
