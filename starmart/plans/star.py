"""Build the star schema from the staging table.

Customers, pets, sellers and products are keyed by their source ids; when rows
of one id disagree, the attributes of one whole row survive.  Stores and
suppliers have no source id: each distinct seven-attribute tuple becomes one
row, numbered densely in sort order.  The fact keeps every staging row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, date_parts
from starmart.functions.fingerprints import fingerprint
from starmart.operators.dedup import one_row_per_key
from starmart.operators.keys import dense_key, with_sale_ids
from starmart.schema import (
    CUSTOMER_ATTRS,
    PET_ATTRS,
    PRODUCT_ATTRS,
    SELLER_ATTRS,
    STORE_ATTRS,
    SUPPLIER_ATTRS,
)


def build_dim_date(staging: DataFrame) -> DataFrame:
    """One row per distinct sale date (NULL included), keyed by epoch seconds."""
    dates = staging.select("sale_date").distinct()
    return dates.select(
        date_key("sale_date").alias("date_id"),
        F.col("sale_date").alias("full_date"),
        *date_parts("sale_date"),
    )


def build_dim_customers(staging: DataFrame) -> DataFrame:
    return one_row_per_key(staging, "sale_customer_id", CUSTOMER_ATTRS, "customer_id")


def build_dim_pets(staging: DataFrame) -> DataFrame:
    """One pet per customer, as the source system keeps it; further pets are dropped."""
    return one_row_per_key(staging, "sale_customer_id", PET_ATTRS, "customer_id")


def build_dim_sellers(staging: DataFrame) -> DataFrame:
    return one_row_per_key(staging, "sale_seller_id", SELLER_ATTRS, "seller_id")


def build_dim_products(staging: DataFrame) -> DataFrame:
    return one_row_per_key(staging, "sale_product_id", PRODUCT_ATTRS, "product_id")


def build_dim_stores(staging: DataFrame) -> DataFrame:
    return dense_key(staging, STORE_ATTRS, "store_id")


def build_dim_suppliers(staging: DataFrame) -> DataFrame:
    return dense_key(staging, SUPPLIER_ATTRS, "supplier_id")


def _attach_key(rows: DataFrame, dim: DataFrame, key: str, attrs: list[str], known_by: str) -> DataFrame:
    """Give each row the key of its attribute tuple, whose fingerprint it has in ``known_by``.

    A left join keeps every row.  Spark broadcasts the dimension's keys when their
    measured size allows, otherwise it shuffles both sides and adaptive
    execution splits a hot tuple's partition.
    """
    tagged = dim.select(F.col(key), fingerprint(attrs).alias(known_by))
    return rows.join(tagged, known_by, "left").drop(known_by)


def build_fact_sales(
    staging: DataFrame,
    dim_stores: DataFrame | None = None,
    dim_suppliers: DataFrame | None = None,
    sale_id: Column | None = None,
) -> DataFrame:
    """One fact row per staging row, with a unique sale id and the six dimension keys.

    Pass the store and supplier dimensions built from the same staging
    snapshot to reuse them; otherwise they are built here.  ``sale_id`` gives
    the ids where the rows bring their own numbering.
    """
    stores = dim_stores if dim_stores is not None else build_dim_stores(staging)
    suppliers = dim_suppliers if dim_suppliers is not None else build_dim_suppliers(staging)
    used = ["sale_date", "sale_customer_id", "sale_seller_id", "sale_product_id",
            "sale_quantity", "sale_total_price",
            fingerprint(STORE_ATTRS).alias("_store"), fingerprint(SUPPLIER_ATTRS).alias("_supplier")]
    rows = (with_sale_ids(staging.select(*used)) if sale_id is None
            else staging.select(sale_id.alias("sale_id"), *used))
    rows = _attach_key(rows, stores, "store_id", STORE_ATTRS, "_store")
    rows = _attach_key(rows, suppliers, "supplier_id", SUPPLIER_ATTRS, "_supplier")
    return rows.select(
        "sale_id",
        date_key("sale_date").alias("date_id"),
        F.col("sale_customer_id").alias("customer_id"),
        F.col("sale_seller_id").alias("seller_id"),
        F.col("sale_product_id").alias("product_id"),
        "store_id",
        "supplier_id",
        "sale_quantity",
        "sale_total_price",
    )


# Equivalent SQL (DuckDB, staging registered as ``mock_data``) for the tables whose
# content is fully determined.  Dimensions keyed by a source id may take any one
# row of the id, so they are checked by property instead.
DIM_DATE_SQL = """
SELECT CAST(epoch(sale_date) AS BIGINT) AS date_id, sale_date AS full_date,
       CAST(day(sale_date) AS INTEGER) AS day_num, CAST(month(sale_date) AS INTEGER) AS month_num,
       CAST(year(sale_date) AS INTEGER) AS year_num
FROM (SELECT DISTINCT sale_date FROM mock_data)
"""


def _dense_sql(key: str, attrs: list[str]) -> str:
    cols = ", ".join(attrs)
    order = ", ".join(f"{a} ASC NULLS FIRST" for a in attrs)
    return (
        f"SELECT CAST(dense_rank() OVER (ORDER BY {order}) AS BIGINT) AS {key}, {cols} "
        f"FROM (SELECT DISTINCT {cols} FROM mock_data)"
    )


DIM_STORES_SQL = _dense_sql("store_id", STORE_ATTRS)
DIM_SUPPLIERS_SQL = _dense_sql("supplier_id", SUPPLIER_ATTRS)
