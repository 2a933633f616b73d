"""The six report marts.

Each mart joins the fact to one dimension and groups by the dimension's key and
attributes.  The fact is first aggregated by the join key (partial aggregation
on the map side, so a hot product or store shrinks to one row per map task),
and only those per-key totals are joined to the dimension.  Attribute averages
are weighted by the number of fact rows per key, which is exactly the average
over the joined rows; a dimension key present twice doubles its sums, exactly
as the plain join would.

``*_exact`` functions keep money as ``decimal`` so that reports can regroup
totals to the cent; ``publish`` casts a mart to its published types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import exact_avg
from starmart.schema import MART_COLUMNS, spark_type


def fact_totals(fact: DataFrame, key: str, *also: str) -> DataFrame:
    """Per non-NULL ``key`` (and further columns): fact rows, exact price sum and count, quantity sum."""
    return (
        fact.filter(F.col(key).isNotNull())
        .groupBy(key, *also)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("sale_total_price").alias("_price_sum"),
            F.count("sale_total_price").alias("_price_n"),
            F.sum(F.col("sale_quantity").cast("long")).alias("_qty_sum"),
        )
    )


def _joined(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Totals per key with the key's attributes; ``fact`` may also be the stored result of ``fact_totals``."""
    totals = fact if "_price_sum" in fact.columns else fact_totals(fact, key)
    return totals.join(dim.filter(F.col(key).isNotNull()), key, "inner")


def _weighted(attr: str) -> list:
    """Sum of ``attr`` over the joined fact rows, and how many of them are non-NULL."""
    return [
        F.sum(F.col("_rows").cast("decimal(20,0)") * F.col(attr)).alias(f"_{attr}_sum"),
        F.sum(F.when(F.col(attr).isNotNull(), F.col("_rows"))).alias(f"_{attr}_n"),
    ]


def _price_measures() -> list:
    return [
        F.sum("_price_sum").alias("total_revenue"),
        F.sum("_price_n").alias("_price_n"),
    ]


def sales_products_exact(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    g = _joined(fact, dim_products, "product_id").groupBy("product_id", "product_name", "product_category").agg(
        *_price_measures(),
        F.sum("_qty_sum").alias("total_quantity"),
        *_weighted("product_rating"),
        *_weighted("product_reviews"),
    )
    return g.select(
        "product_id", "product_name", "product_category", "total_revenue", "total_quantity",
        exact_avg("_product_rating_sum", "_product_rating_n", 2).alias("avg_rating"),
        exact_avg("_product_reviews_sum", "_product_reviews_n", 0).alias("total_reviews"),
    )


def product_quality_exact(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    g = _joined(fact, dim_products, "product_id").groupBy("product_id", "product_name").agg(
        *_weighted("product_rating"),
        *_weighted("product_reviews"),
        F.sum("_qty_sum").alias("total_quantity_sold"),
        *_price_measures(),
    )
    return g.select(
        "product_id", "product_name",
        exact_avg("_product_rating_sum", "_product_rating_n", 2).alias("avg_rating"),
        exact_avg("_product_reviews_sum", "_product_reviews_n", 0).alias("total_reviews"),
        "total_quantity_sold", "total_revenue",
    )


def sales_customers_exact(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    keys = ["customer_id", "customer_first_name", "customer_last_name", "customer_country"]
    g = _joined(fact, dim_customers, "customer_id").groupBy(*keys).agg(*_price_measures())
    return g.select(
        *keys,
        F.col("total_revenue").alias("total_spent"),
        exact_avg("total_revenue", "_price_n", 2).alias("avg_check"),
    )


def sales_time_exact(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    g = _joined(fact, dim_date, "date_id").groupBy("year_num", "month_num").agg(
        *_price_measures(),
        F.sum("_rows").alias("total_orders"),
    )
    return g.select(
        "year_num", "month_num", "total_revenue", "total_orders",
        exact_avg("total_revenue", "_price_n", 2).alias("avg_order_value"),
    )


def sales_stores_exact(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    keys = ["store_id", "store_name", "store_city", "store_country"]
    g = _joined(fact, dim_stores, "store_id").groupBy(*keys).agg(*_price_measures())
    return g.select(*keys, "total_revenue", exact_avg("total_revenue", "_price_n", 2).alias("avg_check"))


def sales_suppliers_exact(fact: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    keys = ["supplier_id", "supplier_name", "supplier_country"]
    g = _joined(fact, dim_suppliers, "supplier_id").groupBy(*keys).agg(
        *_price_measures(),
        F.sum("_qty_sum").alias("total_quantity_sold"),
    )
    return g.select(*keys, "total_revenue", "total_quantity_sold")


def publish(mart_name: str, mart: DataFrame) -> DataFrame:
    """Cast an exact mart to the published column types (money becomes double)."""
    return mart.select(*[F.col(n).cast(spark_type(k)).alias(n) for n, k in MART_COLUMNS[mart_name]])


def sales_products(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    return publish("sales_products", sales_products_exact(fact, dim_products))


def product_quality(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    return publish("product_quality", product_quality_exact(fact, dim_products))


def sales_customers(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    return publish("sales_customers", sales_customers_exact(fact, dim_customers))


def sales_time(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    return publish("sales_time", sales_time_exact(fact, dim_date))


def sales_stores(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    return publish("sales_stores", sales_stores_exact(fact, dim_stores))


def sales_suppliers(fact: DataFrame, dim_suppliers: DataFrame) -> DataFrame:
    return publish("sales_suppliers", sales_suppliers_exact(fact, dim_suppliers))


# Equivalent SQL for DuckDB over the star tables registered under their names.
# It states each mart the plain way (join, then aggregate) as an independent
# check of the pre-aggregated plans above.  Averages use the same rounding:
# half away from zero at six decimals.


def sql_avg6(total: str, count: str, scale: int) -> str:
    units = f"CAST(({total}) * {10**scale} AS HUGEINT)"
    quotient = f"((2 * abs({units}) * {10 ** (6 - scale)} + ({count})) // (2 * ({count})))"
    return (
        f"CASE WHEN ({count}) > 0 THEN CAST(CASE WHEN {units} < 0 THEN -{quotient} ELSE {quotient} END"
        f" AS DOUBLE) / 1000000.0 END"
    )


SALES_PRODUCTS_EXACT_SQL = f"""
SELECT d.product_id, d.product_name, d.product_category,
       sum(f.sale_total_price) AS total_revenue,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity,
       {sql_avg6('sum(d.product_rating)', 'count(d.product_rating)', 2)} AS avg_rating,
       {sql_avg6('sum(d.product_reviews)', 'count(d.product_reviews)', 0)} AS total_reviews
FROM fact_sales f JOIN dim_products d ON f.product_id = d.product_id
GROUP BY d.product_id, d.product_name, d.product_category
"""

PRODUCT_QUALITY_EXACT_SQL = f"""
SELECT d.product_id, d.product_name,
       {sql_avg6('sum(d.product_rating)', 'count(d.product_rating)', 2)} AS avg_rating,
       {sql_avg6('sum(d.product_reviews)', 'count(d.product_reviews)', 0)} AS total_reviews,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity_sold,
       sum(f.sale_total_price) AS total_revenue
FROM fact_sales f JOIN dim_products d ON f.product_id = d.product_id
GROUP BY d.product_id, d.product_name
"""

SALES_CUSTOMERS_EXACT_SQL = f"""
SELECT d.customer_id, d.customer_first_name, d.customer_last_name, d.customer_country,
       sum(f.sale_total_price) AS total_spent,
       {sql_avg6('sum(f.sale_total_price)', 'count(f.sale_total_price)', 2)} AS avg_check
FROM fact_sales f JOIN dim_customers d ON f.customer_id = d.customer_id
GROUP BY d.customer_id, d.customer_first_name, d.customer_last_name, d.customer_country
"""

SALES_TIME_EXACT_SQL = f"""
SELECT d.year_num, d.month_num,
       sum(f.sale_total_price) AS total_revenue,
       count(*) AS total_orders,
       {sql_avg6('sum(f.sale_total_price)', 'count(f.sale_total_price)', 2)} AS avg_order_value
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year_num, d.month_num
"""

SALES_STORES_EXACT_SQL = f"""
SELECT d.store_id, d.store_name, d.store_city, d.store_country,
       sum(f.sale_total_price) AS total_revenue,
       {sql_avg6('sum(f.sale_total_price)', 'count(f.sale_total_price)', 2)} AS avg_check
FROM fact_sales f JOIN dim_stores d ON f.store_id = d.store_id
GROUP BY d.store_id, d.store_name, d.store_city, d.store_country
"""

SALES_SUPPLIERS_EXACT_SQL = """
SELECT d.supplier_id, d.supplier_name, d.supplier_country,
       sum(f.sale_total_price) AS total_revenue,
       CAST(sum(f.sale_quantity) AS BIGINT) AS total_quantity_sold
FROM fact_sales f JOIN dim_suppliers d ON f.supplier_id = d.supplier_id
GROUP BY d.supplier_id, d.supplier_name, d.supplier_country
"""

EXACT_MART_SQL = {
    "sales_products": SALES_PRODUCTS_EXACT_SQL,
    "product_quality": PRODUCT_QUALITY_EXACT_SQL,
    "sales_customers": SALES_CUSTOMERS_EXACT_SQL,
    "sales_time": SALES_TIME_EXACT_SQL,
    "sales_stores": SALES_STORES_EXACT_SQL,
    "sales_suppliers": SALES_SUPPLIERS_EXACT_SQL,
}


def published_mart_sql(mart_name: str) -> str:
    """The mart with money cast to double, as it is published."""
    duck = {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "double": "DOUBLE"}
    cols = ", ".join(f"CAST({n} AS {duck[k]}) AS {n}" for n, k in MART_COLUMNS[mart_name])
    return f"SELECT {cols} FROM ({EXACT_MART_SQL[mart_name]})"
