"""Intermediate tables that survive lost executors, and the key that ties results to their document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_folder


def stored(df: DataFrame, label: str, compression: str = "snappy", rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it from there.

    ``rows_per_file`` limits the rows of a file, for rows of several megabytes; 0 sets no limit.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """One number for a document's id and text.

    Repeated rows share it, which is harmless: all that is derived from a text is the same for each.
    """
    return F.xxhash64(F.col("doc_id"), F.col("text"))
