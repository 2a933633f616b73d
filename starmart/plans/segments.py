"""Revenue by pet type, by seller and by month and category.

The pet and seller dimensions are built from staging but no mart reads them;
these reports do.  A customer's pet and a seller's name come from the same
one-row-per-id rule the dimensions use, computed in the same aggregation
pass as the sales totals, so staging is shuffled once, partially aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import exact_avg
from starmart.operators.dedup import one_row_per_key
from starmart.plans.reports import calendar_order
from starmart.schema import PET_ATTRS, SELLER_ATTRS


def _sale_totals() -> dict:
    return {
        "_rows": F.count(F.lit(1)),
        "_revenue": F.sum("sale_total_price"),
        "_priced": F.count("sale_total_price"),
        "_units": F.sum(F.col("sale_quantity").cast("long")),
    }


def revenue_by_pet_type(staging: DataFrame) -> DataFrame:
    """Revenue, sales, buyers and average sale per customer pet type (one pet per customer)."""
    known = staging.filter(F.col("sale_customer_id").isNotNull())
    customers = one_row_per_key(known, "sale_customer_id", PET_ATTRS, "customer_id", _sale_totals())
    g = customers.groupBy("customer_pet_type").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_priced").alias("_priced"),
        F.sum("_rows").alias("sales"), F.count(F.lit(1)).alias("customers"))
    return g.orderBy(F.col("_revenue").desc_nulls_last(), F.col("customer_pet_type").asc_nulls_last()).select(
        "customer_pet_type", F.col("_revenue").cast("double").alias("total_revenue"),
        F.col("sales").cast("long").alias("sales"), F.col("customers").cast("long").alias("customers"),
        exact_avg("_revenue", "_priced", 2).alias("avg_sale"))


def seller_revenue(staging: DataFrame) -> DataFrame:
    """Per seller id: name, country, revenue, units, sales and average sale, best first."""
    known = staging.filter(F.col("sale_seller_id").isNotNull())
    sellers = one_row_per_key(known, "sale_seller_id", SELLER_ATTRS, "seller_id", _sale_totals())
    return sellers.orderBy(F.col("_revenue").desc_nulls_last(), F.col("seller_id").asc()).select(
        "seller_id", "seller_first_name", "seller_last_name", "seller_country",
        F.col("_revenue").cast("double").alias("total_revenue"), F.col("_units").alias("total_quantity"),
        F.col("_rows").alias("sales"), exact_avg("_revenue", "_priced", 2).alias("avg_sale"))


def monthly_category_revenue(fact: DataFrame, dim_date: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, units and sales per calendar month and product category.

    The fact is first summed per (date, product), a set bounded by the two
    dimensions, and only those sums are joined to the calendar and the products.
    """
    per = (fact.filter(F.col("date_id").isNotNull() & F.col("product_id").isNotNull())
           .groupBy("date_id", "product_id").agg(*[agg.alias(name) for name, agg in _sale_totals().items()]))
    dates = dim_date.filter(F.col("date_id").isNotNull()).select("date_id", "year_num", "month_num")
    products = dim_products.filter(F.col("product_id").isNotNull()).select("product_id", "product_category")
    g = per.join(dates, "date_id").join(products, "product_id").groupBy(
        "year_num", "month_num", "product_category").agg(
        F.sum("_revenue").alias("_revenue"), F.sum("_units").alias("total_quantity"), F.sum("_rows").alias("sales"))
    order = [*calendar_order("year_num", "month_num"), F.col("_revenue").desc_nulls_last(),
             F.col("product_category").asc_nulls_last()]
    return g.orderBy(*order).select(
        "year_num", "month_num", "product_category", F.col("_revenue").cast("double").alias("total_revenue"),
        "total_quantity", F.col("sales").cast("long").alias("sales"))


def store_name_collisions(sales_stores: DataFrame) -> DataFrame:
    """Store names carried by more than one store, with their stores, cities and revenue.

    Store reports show names without ids; this lists the names a reader could
    mistake for one store.  Unnamed stores share no name.  It reads the store mart, one row per store.
    """
    g = sales_stores.filter(F.col("store_name").isNotNull()).groupBy("store_name").agg(
        F.count(F.lit(1)).alias("stores"), F.count_distinct("store_city").alias("cities"),
        F.sum("total_revenue").alias("_revenue"))
    return g.filter(F.col("stores") > 1).orderBy(F.col("stores").desc(), F.col("store_name").asc_nulls_last()).select(
        "store_name", F.col("stores").cast("long").alias("stores"), F.col("cities").cast("long").alias("cities"),
        F.col("_revenue").cast("double").alias("total_revenue"))


# Equivalent SQL for DuckDB over the star tables.
MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT d.year_num, d.month_num, p.product_category, CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity, count(*) AS sales
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_products p ON f.product_id = p.product_id
GROUP BY d.year_num, d.month_num, p.product_category
ORDER BY d.year_num NULLS LAST, d.month_num NULLS LAST, sum(f.sale_total_price) DESC NULLS LAST,
         p.product_category NULLS LAST"""

STORE_NAME_COLLISIONS_SQL = """
SELECT d.store_name, count(DISTINCT d.store_id) AS stores, count(DISTINCT d.store_city) AS cities,
       CAST(sum(f.sale_total_price) AS DOUBLE) AS total_revenue
FROM fact_sales f JOIN dim_stores d ON f.store_id = d.store_id
WHERE d.store_name IS NOT NULL
GROUP BY d.store_name HAVING count(DISTINCT d.store_id) > 1
ORDER BY stores DESC, d.store_name NULLS LAST"""
