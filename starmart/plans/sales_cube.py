"""Sales by year, product category and store country, with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = {"year_num": "all_years", "product_category": "all_categories", "store_country": "all_countries"}


def sales_cube(fact: DataFrame, dim_date: DataFrame, dim_products: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """One row per subset of the three columns and combination of values found among the sales.

    ``all_years``, ``all_categories`` and ``all_countries`` tell a subtotal from a NULL value.  Sales
    without a matching date, product or store stay in under NULL.  The fact is summed to the finest
    level first, so only those few rows are multiplied by the eight levels.
    """
    sales = fact.select("date_id", "product_id", "store_id", "sale_quantity", "sale_total_price")
    for dim, key, attr in [(dim_date, "date_id", "year_num"), (dim_products, "product_id", "product_category"),
                           (dim_stores, "store_id", "store_country")]:
        sales = sales.join(dim.filter(F.col(key).isNotNull()).select(key, attr), key, "left")
    finest = sales.groupBy(*LEVELS).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(F.col("sale_quantity").cast("long")).alias("_units"),
        F.sum("sale_total_price").alias("_revenue"))
    cube = finest.cube(*LEVELS).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in LEVELS.items()],
        F.sum("_orders").alias("total_orders"), F.sum("_units").alias("total_quantity"),
        F.sum("_revenue").cast("decimal(20,2)").alias("total_revenue"))
    return cube.select(*LEVELS, *LEVELS.values(), "total_orders", "total_quantity", "total_revenue")


# Equivalent SQL for DuckDB over the star tables.
SALES_CUBE_SQL = """
SELECT year_num, product_category, store_country, grouping(year_num) = 1 AS all_years,
       grouping(product_category) = 1 AS all_categories, grouping(store_country) = 1 AS all_countries,
       count(*) AS total_orders, CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM fact_sales f LEFT JOIN dim_date d ON f.date_id = d.date_id
     LEFT JOIN dim_products p ON f.product_id = p.product_id LEFT JOIN dim_stores s ON f.store_id = s.store_id
GROUP BY CUBE (year_num, product_category, store_country)"""
