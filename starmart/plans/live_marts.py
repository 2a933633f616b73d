"""The six marts kept current from sums that each load adds, without reading the whole fact again.

For every key by which a mart groups, a load stores the sums and counts of its own new sales, one row per
key and version.  Such rows can be added up, so a mart in any version is the sum of its versions' rows with
the dimension's attributes.  They are published together with the star's rows: all marts and the star
change in one step.
"""

from __future__ import annotations

from functools import reduce
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans import marts

if TYPE_CHECKING:
    from starmart.plans.incremental import History

#: Each mart's dimension, the key that joins it to the fact, the columns that identify a row, and its builder.
MARTS = {
    "sales_products": ("dim_products", "product_id", ["product_id"], marts.sales_products),
    "sales_customers": ("dim_customers", "customer_id", ["customer_id"], marts.sales_customers),
    "sales_time": ("dim_date", "date_id", ["year_num", "month_num"], marts.sales_time),
    "sales_stores": ("dim_stores", "store_id", ["store_id"], marts.sales_stores),
    "sales_suppliers": ("dim_suppliers", "supplier_id", ["supplier_id"], marts.sales_suppliers),
    "product_quality": ("dim_products", "product_id", ["product_id"], marts.product_quality),
}
KEYS = sorted({key for _, key, _, _ in MARTS.values()})


def totals_table(key: str) -> str:
    return f"totals_by_{key}"


def mart(history: History, name: str, version: int | None = None) -> DataFrame:
    """A mart as it was in a version, the current one by default."""
    dimension, key, _, build = MARTS[name]
    totals = history.table(totals_table(key), version)
    sums = [F.sum(c).alias(c) for c in totals.columns if c != key]
    return build(totals.groupBy(key).agg(*sums), history.table(dimension, version))


def changes(history: History) -> DataFrame:
    """What each file of the current version changed in each mart.

    ``new_rows`` counts the rows that first appear with the file, ``updated_rows`` those that it adds sales
    to, ``row_count`` all rows after it, and ``revenue_total`` is their revenue.
    """
    names = history.spark.createDataFrame([(name,) for name in MARTS], "mart_name string")
    grid = history.files().select("version", "file_name").join(F.broadcast(names))
    per_version = reduce(DataFrame.union, [_changes(history, name) for name in MARTS])
    until = Window.partitionBy("mart_name").orderBy("version")
    counted = grid.join(per_version, ["mart_name", "version"], "left")
    return counted.select(
        "file_name", "mart_name", F.coalesce("new", F.lit(0)).alias("new_rows"), F.coalesce("updated", F.lit(0)).alias("updated_rows"),
        F.coalesce(F.sum("new").over(until), F.lit(0)).alias("row_count"),
        F.sum("revenue").over(until).cast("decimal(20,2)").alias("revenue_total"),
    )


def _changes(history: History, name: str) -> DataFrame:
    dimension, key, identity, _ = MARTS[name]
    totals = history.table(totals_table(key), keep_version=True)
    if identity != [key]:
        totals = totals.join(history.table(dimension).select(key, *identity), key)
    rows = totals.groupBy(*identity, "version").agg(F.sum("_price_sum").alias("revenue"))
    first = F.col("version") == F.min("version").over(Window.partitionBy(*identity))
    return rows.withColumn("first", first).groupBy("version").agg(
        F.count(F.when(F.col("first"), 1)).alias("new"), F.count(F.when(~F.col("first"), 1)).alias("updated"), F.sum("revenue").alias("revenue"),
    ).select(F.lit(name).alias("mart_name"), "version", "new", "updated", "revenue")
