"""Key checks: the declared primary keys become data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Each key value that is NULL or held by more than one row, with its row count."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter(F.col(key).isNull() | (F.col("row_count") > 1))


def key_summary(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: rows, rows with a NULL key and non-NULL key values held more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.lit(1))).cast("long").alias("duplicate_keys"),
    )
