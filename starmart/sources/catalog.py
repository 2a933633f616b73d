"""Register the warehouse layers as typed tables in the session catalog.

Three namespaces hold the layers: staging (``mock_data``), the star (seven
dimensions and the fact) and the report marts.  Each table is a Parquet
dataset at ``<root>/<namespace>/<table>.parquet`` with its declared schema, so
``spark.sql("SELECT ... FROM marts.sales_products")`` works once registered.
Staging and star tables are dropped and created again without rows on a reset;
marts are only created when absent, because marts accumulate appended rows.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from starmart.schema import FACT_COLUMNS, MART_COLUMNS, STAGING_COLUMNS, struct
from starmart.sources.sinks import write_overwrite

_STRING = "string"

# Star tables as the star builders write them: (name, [(column, kind)]).
STAR_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "dim_date": [("date_id", "bigint"), ("full_date", "date"), ("day_num", "int"), ("month_num", "int"),
                 ("year_num", "int")],
    "dim_customers": [("customer_id", "bigint"), ("customer_first_name", _STRING), ("customer_last_name", _STRING),
                      ("customer_age", "int"), ("customer_email", _STRING), ("customer_country", _STRING),
                      ("customer_postal_code", _STRING)],
    "dim_pets": [("customer_id", "bigint"), ("customer_pet_type", _STRING), ("customer_pet_name", _STRING),
                 ("customer_pet_breed", _STRING), ("pet_category", _STRING)],
    "dim_sellers": [("seller_id", "bigint"), ("seller_first_name", _STRING), ("seller_last_name", _STRING),
                    ("seller_email", _STRING), ("seller_country", _STRING), ("seller_postal_code", _STRING)],
    "dim_stores": [("store_id", "bigint"), ("store_name", _STRING), ("store_location", _STRING),
                   ("store_city", _STRING), ("store_state", _STRING), ("store_country", _STRING),
                   ("store_phone", _STRING), ("store_email", _STRING)],
    "dim_products": [("product_id", "bigint"), ("product_name", _STRING), ("product_category", _STRING),
                     ("product_price", "money"), ("product_brand", _STRING), ("product_rating", "rating"),
                     ("product_reviews", "int")],
    "dim_suppliers": [("supplier_id", "bigint"), ("supplier_name", _STRING), ("supplier_contact", _STRING),
                      ("supplier_email", _STRING), ("supplier_phone", _STRING), ("supplier_address", _STRING),
                      ("supplier_city", _STRING), ("supplier_country", _STRING)],
    "fact_sales": FACT_COLUMNS,
}

LAYERS: dict[str, dict[str, list[tuple[str, str]]]] = {
    "staging": {"mock_data": STAGING_COLUMNS},
    "dwh": STAR_COLUMNS,
    "reports": MART_COLUMNS,
}
REPLACED_ON_RESET = {"staging", "dwh"}


def table_location(root: str, namespace: str, table: str) -> str:
    return f"{root.rstrip('/')}/{namespace}/{table}.parquet"


def register_warehouse(spark: SparkSession, root: str, reset: bool = False, prefix: str = "") -> list[str]:
    """Create the namespaces and typed tables under ``root``; returns the qualified names.

    With ``reset``, staging and star tables are dropped and created again empty, so that no earlier row
    reappears; marts keep their definitions and rows.  ``prefix`` goes before the namespaces' names, to
    register several warehouses in one catalog.
    """
    names = []
    for namespace, tables in LAYERS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{namespace}")
        for table, columns in tables.items():
            qualified, location = f"{prefix}{namespace}.{table}", table_location(root, namespace, table)
            if reset and namespace in REPLACED_ON_RESET:
                spark.sql(f"DROP TABLE IF EXISTS {qualified}")
                write_overwrite(spark.createDataFrame([], struct(columns)), location)
            if not spark.catalog.tableExists(qualified):
                spark.catalog.createTable(qualified, path=location, source="parquet", schema=struct(columns))
            names.append(qualified)
    return names
