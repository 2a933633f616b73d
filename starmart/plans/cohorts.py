"""How many customers come back, by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_cohort_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per cohort and month with a purchase: the cohort's size, its active customers and their share.

    Each customer becomes one row with the set of calendar months in which they bought, which tasks build
    from their own sales first: a frequent buyer sends a few months per task, never all their sales.
    """
    month = F.col("year_num") * 12 + F.col("month_num") - 1
    dates = dim_date.filter(F.col("date_id").isNotNull()).select("date_id", month.alias("_month")).filter("_month IS NOT NULL")
    bought = fact.filter(F.col("customer_id").isNotNull()).select("date_id", "customer_id").join(dates, "date_id")
    customers = bought.groupBy("customer_id").agg(F.collect_set("_month").alias("_months"))
    active = (customers.select(F.array_min("_months").alias("_first"), F.explode("_months").alias("_month"))
              .groupBy("_first", "_month").agg(F.count(F.lit(1)).alias("active_customers")))
    # All of a cohort buys in its first month.
    size = F.max(F.when(F.col("_month") == F.col("_first"), F.col("active_customers"))).over(Window.partitionBy("_first"))
    return active.withColumn("cohort_size", size).select(
        F.floor(F.col("_first") / 12).cast("int").alias("cohort_year"),
        (F.pmod("_first", F.lit(12)) + 1).cast("int").alias("cohort_month"),
        (F.col("_month") - F.col("_first")).cast("int").alias("months_since"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


# Equivalent SQL for DuckDB over the star tables.
CUSTOMER_COHORT_RETENTION_SQL = """
WITH bought AS (
  SELECT DISTINCT f.customer_id, d.year_num * 12 + d.month_num - 1 AS m
  FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
  WHERE f.customer_id IS NOT NULL AND d.year_num IS NOT NULL AND d.month_num IS NOT NULL),
firsts AS (SELECT customer_id, min(m) AS c FROM bought GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY c)
SELECT CAST(c // 12 AS INTEGER) AS cohort_year, CAST(c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(m - c AS INTEGER) AS months_since, any_value(n) AS cohort_size, count(*) AS active_customers,
       count(*) / any_value(n) AS retention
FROM bought JOIN firsts USING (customer_id) JOIN sizes USING (c) GROUP BY c, m"""
