"""Empty a warehouse for a fresh load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.catalog import LAYERS, register_warehouse

LAYER_NAMES = {"staging": "staging", "dwh": "star", "reports": "mart"}


def _row_counts(spark: SparkSession, prefix: str) -> dict[tuple[str, str], int]:
    tables = [(namespace, table) for namespace, own in LAYERS.items() for table in own]
    for namespace, table in tables:
        spark.catalog.refreshTable(f"{prefix}{namespace}.{table}")
    counts = [
        spark.table(f"{prefix}{namespace}.{table}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(LAYER_NAMES[namespace]).alias("layer"), F.lit(table).alias("table_name"), "rows")
        for namespace, table in tables
    ]
    return {(row.layer, row.table_name): row.rows for row in reduce(DataFrame.union, counts).collect()}


def reset_warehouse(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Drop and recreate the staging and star tables under ``root`` empty, and create missing marts.

    Returns ``layer``, ``table_name``, ``rows_before`` and ``rows_after`` of every table.  Marts keep their rows.
    """
    register_warehouse(spark, root, prefix=prefix)
    before = _row_counts(spark, prefix)
    register_warehouse(spark, root, reset=True, prefix=prefix)
    after = _row_counts(spark, prefix)
    return spark.createDataFrame(
        [(*table, rows, after[table]) for table, rows in before.items()],
        "layer string, table_name string, rows_before bigint, rows_after bigint")
