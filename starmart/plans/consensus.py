"""Settle each customer's, seller's and product's attributes by majority of their staging rows.

Every attribute is settled on its own, so one faulty row decides nothing.  Rows are first counted per id and
whole attribute tuple, which shrinks frequent ids on the map side; only those tuples are taken apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schema import CUSTOMER_ATTRS, PRODUCT_ATTRS, SELLER_ATTRS
from starmart.sources.sinks import write_overwrite
from starmart.sources.tables import table_path

#: Entity, its id in staging, its attributes, and its dimension with that table's key.
ENTITIES = (
    ("customer", "sale_customer_id", CUSTOMER_ATTRS, "dim_customers", "customer_id"),
    ("seller", "sale_seller_id", SELLER_ATTRS, "dim_sellers", "seller_id"),
    ("product", "sale_product_id", PRODUCT_ATTRS, "dim_products", "product_id"),
)


def _votes(staging: DataFrame, entity: str, key: str, attrs: list[str]) -> DataFrame:
    """Each attribute value of each id as text, with the rows that hold it."""
    tuples = staging.filter(F.col(key).isNotNull()).groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("rows"))
    texts = tuples.select(F.col(key).alias("entity_id"), "rows", *[F.col(a).cast("string").alias(a) for a in attrs])
    values = texts.unpivot(["entity_id", "rows"], attrs, "column_name", "value")
    return values.select(F.lit(entity).alias("entity"), "entity_id", "column_name", "value", "rows")


def settled_attributes(staging: DataFrame) -> DataFrame:
    """The most frequent non-NULL value of every attribute of every id; ties go to the smallest text.

    ``agreeing_rows`` hold that value and ``other_rows`` another one.  An attribute that is always NULL
    stays NULL with no rows; rows without an id are left out.
    """
    votes = reduce(DataFrame.union, [_votes(staging, *entity[:3]) for entity in ENTITIES])
    attribute = ["entity", "entity_id", "column_name"]
    totals = votes.groupBy(*attribute, "value").agg(F.sum("rows").alias("rows"))
    held = F.col("value").isNotNull()
    settled = totals.groupBy(*attribute).agg(
        F.min(F.when(held, F.struct((-F.col("rows")).alias("rank"), "value"))).alias("best"),
        F.coalesce(F.sum(F.when(held, F.col("rows"))), F.lit(0)).alias("held"),
    )
    agreeing = F.coalesce(-F.col("best.rank"), F.lit(0))
    return settled.select(
        *attribute, F.col("best.value").alias("value"), agreeing.alias("agreeing_rows"), (F.col("held") - agreeing).alias("other_rows"))


def settled_dimension(settled: DataFrame, staging: DataFrame, entity: str) -> DataFrame:
    """An entity's dimension from its settled attributes, typed as in staging."""
    _, source, attrs, _, key = next(e for e in ENTITIES if e[0] == entity)
    values = [F.max(F.when(F.col("column_name") == a, F.col("value"))).cast(staging.schema[a].dataType).alias(a) for a in attrs]
    ids = F.col("entity_id").cast(staging.schema[source].dataType).alias(key)
    return settled.filter(F.col("entity") == entity).groupBy(ids).agg(*values)


def write_consensus(staging: DataFrame, folder: str) -> DataFrame:
    """Write the settled attributes and the three dimensions made of them; returns the attributes."""
    spark = staging.sparkSession
    path = table_path(folder, "settled_attributes")
    write_overwrite(settled_attributes(staging), path)
    settled = spark.read.parquet(path)
    for entity, _, _, table, _ in ENTITIES:
        write_overwrite(settled_dimension(settled, staging, entity), table_path(folder, table))
    return settled
