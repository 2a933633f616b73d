"""Ranking, trend and distribution reports over the marts.

Every report reads one exact mart (money still ``decimal``) and returns the
columns a reader sees.  Orderings put NULL last and break ties by the mart's
key, so a top-k always returns the same rows; regrouped money is summed as
``decimal`` and becomes ``double`` only at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import float_ratio
from starmart.operators.topk import desc_nulls_last_order, top_k
from starmart.plans.marts import EXACT_MART_SQL


def _dbl(c: str, alias: str | None = None):
    return F.col(c).cast("double").alias(alias or c)


def calendar_order(*cols: str) -> list:
    """Ascending calendar order; a NULL year or month sorts last."""
    return [F.col(c).asc_nulls_last() for c in cols]


# Products (sales_products mart)

def top_products_by_quantity(sales_products: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(sales_products, k, desc_nulls_last_order("total_quantity", "product_id"))
    return best.select("product_name", "product_category", "total_quantity")


def revenue_by_category(sales_products: DataFrame) -> DataFrame:
    g = sales_products.groupBy("product_category").agg(F.sum("total_revenue").alias("total_revenue"))
    return g.orderBy(*desc_nulls_last_order("total_revenue", "product_category")).select(
        "product_category", _dbl("total_revenue"))


def product_ratings_reviews(sales_products: DataFrame, k: int = 10) -> DataFrame:
    """A sample listing of ``k`` products: the first ``k`` by product id."""
    rows = top_k(sales_products, k, [F.col("product_id").asc_nulls_last()])
    return rows.select("product_name", "avg_rating", "total_reviews")


def product_revenue_listing(sales_products: DataFrame) -> DataFrame:
    rows = sales_products.orderBy(*desc_nulls_last_order("total_revenue", "product_id"))
    return rows.select("product_category", _dbl("total_revenue"))


# Customers (sales_customers mart)

def top_customers_by_spend(sales_customers: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(sales_customers, k, desc_nulls_last_order("total_spent", "customer_id"))
    return best.select("customer_first_name", "customer_last_name", _dbl("total_spent"))


def customers_by_country(sales_customers: DataFrame) -> DataFrame:
    g = sales_customers.groupBy("customer_country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_spent").alias("total_revenue"))
    return g.orderBy(*desc_nulls_last_order("total_revenue", "customer_country")).select(
        "customer_country", "customers", _dbl("total_revenue"))


def customer_avg_check(sales_customers: DataFrame, k: int = 10) -> DataFrame:
    """A sample listing of ``k`` customers: the first ``k`` by customer id."""
    rows = top_k(sales_customers, k, [F.col("customer_id").asc_nulls_last()])
    return rows.select("customer_first_name", "customer_last_name", "avg_check")


# Time (sales_time mart)

def monthly_sales_trend(sales_time: DataFrame) -> DataFrame:
    return sales_time.orderBy(*calendar_order("year_num", "month_num")).select(
        "year_num", "month_num", _dbl("total_revenue"), "total_orders")


def yearly_revenue(sales_time: DataFrame) -> DataFrame:
    g = sales_time.groupBy("year_num").agg(F.sum("total_revenue").alias("year_revenue"))
    return g.orderBy(*calendar_order("year_num")).select("year_num", _dbl("year_revenue"))


def monthly_avg_order_value(sales_time: DataFrame) -> DataFrame:
    return sales_time.orderBy(*calendar_order("year_num", "month_num")).select("year_num", "month_num", "avg_order_value")


# Stores (sales_stores mart)

def top_stores_by_revenue(sales_stores: DataFrame, k: int = 5) -> DataFrame:
    best = top_k(sales_stores, k, desc_nulls_last_order("total_revenue", "store_id"))
    return best.select("store_name", _dbl("total_revenue"))


def revenue_by_store_city(sales_stores: DataFrame, k: int = 20) -> DataFrame:
    g = sales_stores.groupBy("store_country", "store_city").agg(F.sum("total_revenue").alias("city_revenue"))
    best = top_k(g, k, desc_nulls_last_order("city_revenue", "store_country", "store_city"))
    return best.select("store_country", "store_city", _dbl("city_revenue"))


def top_stores_by_avg_check(sales_stores: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(sales_stores, k, desc_nulls_last_order("avg_check", "store_id"))
    return best.select("store_name", "avg_check")


# Suppliers (sales_suppliers mart)

def top_suppliers_by_revenue(sales_suppliers: DataFrame, k: int = 5) -> DataFrame:
    best = top_k(sales_suppliers, k, desc_nulls_last_order("total_revenue", "supplier_id"))
    return best.select("supplier_name", _dbl("total_revenue"))


def supplier_avg_price(sales_suppliers: DataFrame, k: int = 10) -> DataFrame:
    """Revenue per unit sold; a zero quantity gives +Infinity (or NaN for zero revenue).

    +Infinity ranks first; NaN and NULL rank after every number.
    """
    priced = sales_suppliers.withColumn("avg_price", float_ratio("total_revenue", "total_quantity_sold"))
    not_a_number = F.col("avg_price").isNull() | F.isnan("avg_price")
    order = [not_a_number.asc(), F.col("avg_price").desc(), F.col("supplier_id").asc_nulls_last()]
    return top_k(priced, k, order).select("supplier_name", "avg_price")


def suppliers_by_country(sales_suppliers: DataFrame) -> DataFrame:
    g = sales_suppliers.groupBy("supplier_country").agg(
        F.count(F.lit(1)).alias("suppliers"), F.sum("total_revenue").alias("total_revenue"))
    return g.orderBy(*desc_nulls_last_order("total_revenue", "supplier_country")).select(
        "supplier_country", "suppliers", _dbl("total_revenue"))


# Product quality (product_quality mart)

def highest_rated_products(product_quality: DataFrame, k: int = 5) -> DataFrame:
    best = top_k(product_quality, k, desc_nulls_last_order("avg_rating", "product_id"))
    return best.select("product_name", "avg_rating")


def lowest_rated_products(product_quality: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("avg_rating").asc_nulls_last(), F.col("product_id").asc_nulls_last()]
    return top_k(product_quality, k, order).select("product_name", "avg_rating")


def rating_vs_sales(product_quality: DataFrame) -> DataFrame:
    rows = product_quality.orderBy(*desc_nulls_last_order("avg_rating", "product_id"))
    return rows.select("product_name", "avg_rating", "total_quantity_sold", _dbl("total_revenue"))


def rating_vs_sales_points(product_quality: DataFrame) -> DataFrame:
    rows = product_quality.orderBy(*desc_nulls_last_order("avg_rating", "product_id"))
    return rows.select("avg_rating", "total_quantity_sold", _dbl("total_revenue"))


def most_reviewed_products(product_quality: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(product_quality, k, desc_nulls_last_order("total_reviews", "product_id"))
    return best.select("product_name", "total_reviews")


# Equivalent SQL for DuckDB over the star tables; each report reads its mart as a CTE.

def _over(mart: str, body: str) -> str:
    return f"WITH {mart} AS ({EXACT_MART_SQL[mart]})\n{body}"


REPORT_SQL = {
    "top_products_by_quantity": _over("sales_products", """
SELECT product_name, product_category, total_quantity FROM sales_products
ORDER BY total_quantity DESC NULLS LAST, product_id LIMIT 10"""),
    "revenue_by_category": _over("sales_products", """
SELECT product_category, CAST(sum(total_revenue) AS DOUBLE) AS total_revenue FROM sales_products
GROUP BY product_category ORDER BY sum(total_revenue) DESC NULLS LAST, product_category NULLS LAST"""),
    "product_ratings_reviews": _over("sales_products", """
SELECT product_name, avg_rating, total_reviews FROM sales_products ORDER BY product_id LIMIT 10"""),
    "top_customers_by_spend": _over("sales_customers", """
SELECT customer_first_name, customer_last_name, CAST(total_spent AS DOUBLE) AS total_spent
FROM sales_customers ORDER BY sales_customers.total_spent DESC NULLS LAST, customer_id LIMIT 10"""),
    "customers_by_country": _over("sales_customers", """
SELECT customer_country, count(*) AS customers, CAST(sum(total_spent) AS DOUBLE) AS total_revenue
FROM sales_customers GROUP BY customer_country
ORDER BY sum(total_spent) DESC NULLS LAST, customer_country NULLS LAST"""),
    "customer_avg_check": _over("sales_customers", """
SELECT customer_first_name, customer_last_name, avg_check FROM sales_customers ORDER BY customer_id LIMIT 10"""),
    "monthly_sales_trend": _over("sales_time", """
SELECT year_num, month_num, CAST(total_revenue AS DOUBLE) AS total_revenue, total_orders
FROM sales_time ORDER BY year_num, month_num"""),
    "yearly_revenue": _over("sales_time", """
SELECT year_num, CAST(sum(total_revenue) AS DOUBLE) AS year_revenue FROM sales_time
GROUP BY year_num ORDER BY year_num"""),
    "monthly_avg_order_value": _over("sales_time", """
SELECT year_num, month_num, avg_order_value FROM sales_time ORDER BY year_num, month_num"""),
    "top_stores_by_revenue": _over("sales_stores", """
SELECT store_name, CAST(total_revenue AS DOUBLE) AS total_revenue FROM sales_stores
ORDER BY sales_stores.total_revenue DESC NULLS LAST, store_id LIMIT 5"""),
    "revenue_by_store_city": _over("sales_stores", """
SELECT store_country, store_city, CAST(sum(total_revenue) AS DOUBLE) AS city_revenue FROM sales_stores
GROUP BY store_country, store_city
ORDER BY sum(total_revenue) DESC NULLS LAST, store_country NULLS LAST, store_city NULLS LAST LIMIT 20"""),
    "top_stores_by_avg_check": _over("sales_stores", """
SELECT store_name, avg_check FROM sales_stores ORDER BY avg_check DESC NULLS LAST, store_id LIMIT 10"""),
    "top_suppliers_by_revenue": _over("sales_suppliers", """
SELECT supplier_name, CAST(total_revenue AS DOUBLE) AS total_revenue FROM sales_suppliers
ORDER BY sales_suppliers.total_revenue DESC NULLS LAST, supplier_id LIMIT 5"""),
    "supplier_avg_price": _over("sales_suppliers", """
SELECT supplier_name, avg_price FROM (
  SELECT supplier_id, supplier_name,
         CASE WHEN total_revenue IS NULL OR total_quantity_sold IS NULL THEN NULL
              WHEN total_quantity_sold = 0 THEN
                   CASE WHEN total_revenue > 0 THEN 'inf'::DOUBLE
                        WHEN total_revenue < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END
              ELSE CAST(total_revenue AS DOUBLE) / CAST(total_quantity_sold AS DOUBLE) END AS avg_price
  FROM sales_suppliers)
ORDER BY (avg_price IS NULL OR isnan(avg_price)), avg_price DESC, supplier_id LIMIT 10"""),
    "suppliers_by_country": _over("sales_suppliers", """
SELECT supplier_country, count(*) AS suppliers, CAST(sum(total_revenue) AS DOUBLE) AS total_revenue
FROM sales_suppliers GROUP BY supplier_country
ORDER BY sum(total_revenue) DESC NULLS LAST, supplier_country NULLS LAST"""),
    "highest_rated_products": _over("product_quality", """
SELECT product_name, avg_rating FROM product_quality ORDER BY avg_rating DESC NULLS LAST, product_id LIMIT 5"""),
    "lowest_rated_products": _over("product_quality", """
SELECT product_name, avg_rating FROM product_quality ORDER BY avg_rating ASC NULLS LAST, product_id LIMIT 5"""),
    "rating_vs_sales": _over("product_quality", """
SELECT product_name, avg_rating, total_quantity_sold, CAST(total_revenue AS DOUBLE) AS total_revenue
FROM product_quality ORDER BY avg_rating DESC NULLS LAST, product_id"""),
    "most_reviewed_products": _over("product_quality", """
SELECT product_name, total_reviews FROM product_quality ORDER BY total_reviews DESC NULLS LAST, product_id LIMIT 10"""),
    "product_revenue_listing": _over("sales_products", """
SELECT product_category, CAST(total_revenue AS DOUBLE) AS total_revenue FROM sales_products
ORDER BY sales_products.total_revenue DESC NULLS LAST, product_id"""),
    "rating_vs_sales_points": _over("product_quality", """
SELECT avg_rating, total_quantity_sold, CAST(total_revenue AS DOUBLE) AS total_revenue
FROM product_quality ORDER BY avg_rating DESC NULLS LAST, product_id"""),
}
