"""Analyses the report queries only hint at: period changes, seasonality,
spend segments, per-category leaders, distinct buyers and correlation.

All of them read a mart or the fact with the date dimension, so their work
grows with the data only through Spark-partitioned aggregations; the few
global statistics (quantiles, correlation) are mergeable partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.topk import top_k_per_group
from starmart.plans.marts import EXACT_MART_SQL
from starmart.plans.reports import calendar_order

SPEND_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
QUANTILE_ACCURACY = 10000  # rank error at most n / 10000
# HyperLogLog sketch size: 2^14 buckets, relative standard error about 0.8%,
# so a 5% error bound is some six standard errors away.
DISTINCT_SKETCH_LG_K = 14


def revenue_period_change(sales_time: DataFrame) -> DataFrame:
    """Each month beside the calendar month before it (January follows December)."""
    months = sales_time.select(
        "year_num", "month_num", "total_revenue",
        (F.col("year_num") * 12 + F.col("month_num") - 1).alias("_month_index"),
    )
    previous = months.select(
        (F.col("_month_index") + 1).alias("_month_index"), F.col("total_revenue").alias("prev_revenue"))
    j = months.join(previous, "_month_index", "left")
    return j.orderBy(*calendar_order("year_num", "month_num")).select(
        "year_num", "month_num",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("prev_revenue").cast("double").alias("prev_revenue"),
        (F.col("total_revenue") - F.col("prev_revenue")).cast("double").alias("revenue_change"),
    )


def yearly_revenue_change(sales_time: DataFrame) -> DataFrame:
    """Each year's revenue beside the previous calendar year's, with the change in percent."""
    years = sales_time.groupBy("year_num").agg(F.sum("total_revenue").alias("year_revenue"))
    previous = years.select((F.col("year_num") + 1).alias("year_num"),
                            F.col("year_revenue").alias("prev_year_revenue"))
    j = years.join(previous, "year_num", "left")
    y, p = F.col("year_revenue"), F.col("prev_year_revenue")
    change = F.when(p != 0, (y - p).cast("double") * F.lit(100.0) / p.cast("double"))
    return j.orderBy(*calendar_order("year_num")).select(
        "year_num", y.cast("double").alias("year_revenue"),
        p.cast("double").alias("prev_year_revenue"), change.alias("change_pct"))


def monthly_seasonality_share(sales_time: DataFrame) -> DataFrame:
    """Each month's share of its year's revenue; a year holds at most twelve rows."""
    year_total = F.sum("total_revenue").over(Window.partitionBy("year_num"))
    t = sales_time.withColumn("_year_total", year_total)
    share = F.when(F.col("_year_total") != 0,
                   F.col("total_revenue").cast("double") / F.col("_year_total").cast("double"))
    return t.orderBy(*calendar_order("year_num", "month_num")).select(
        "year_num", "month_num", F.col("total_revenue").cast("double").alias("total_revenue"),
        share.alias("revenue_share"))


def customer_spend_quantiles(sales_customers: DataFrame, fractions: list[float] | None = None) -> DataFrame:
    """Approximate percentiles of customer spend; each is a real customer's total."""
    fractions = fractions or SPEND_QUANTILES
    spend = sales_customers.filter(F.col("total_spent").isNotNull()).select(
        F.col("total_spent").cast("double").alias("total_spent"))
    q = spend.agg(F.percentile_approx("total_spent", fractions, QUANTILE_ACCURACY).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(f)) for f in fractions]).alias("fraction"), F.col("_q").alias("v"))
    return q.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.fraction").alias("fraction"), F.col("_p.v").alias("total_spent"))


def customer_spend_segments(sales_customers: DataFrame) -> DataFrame:
    """Spend quartile 1-4 of each customer, from approximate quartile boundaries.

    The three boundaries are one scalar subquery, evaluated once and shipped to
    every task as a constant, so no join is needed to label the customers.
    """
    spend = sales_customers.filter(F.col("total_spent").isNotNull()).select(
        "customer_id", F.col("total_spent").cast("double").alias("total_spent"))
    bounds = spend.agg(
        F.percentile_approx("total_spent", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("b")).scalar()
    segment = F.lit(1)
    for i in (1, 2, 3):
        segment = segment + F.when(F.element_at(bounds, i) <= F.col("total_spent"), 1).otherwise(0)
    return spend.select("customer_id", "total_spent", segment.cast("int").alias("segment"))


def top_products_per_category(sales_products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each category (NULL is a category)."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    best = top_k_per_group(sales_products, ["product_category"], order, k, "revenue_rank")
    return best.select(
        "product_category", F.col("revenue_rank").cast("int").alias("revenue_rank"), "product_id",
        "product_name", F.col("total_revenue").cast("double").alias("total_revenue"))


def _fact_months(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with their calendar month; rows without a matching date drop out."""
    dates = dim_date.filter(F.col("date_id").isNotNull()).select("date_id", "year_num", "month_num")
    return fact.filter(F.col("date_id").isNotNull()).select("date_id", "customer_id").join(dates, "date_id")


def distinct_customers_per_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    g = _fact_months(fact, dim_date).groupBy("year_num", "month_num").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("sales"))
    return g.orderBy(*calendar_order("year_num", "month_num"))


def approx_distinct_customers_per_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct buyers per month from one HyperLogLog sketch per month.

    Each task builds a sketch per month (sparse while a month has few buyers,
    at most a few kilobytes), the sketches are merged after the shuffle and
    the estimate is read from the merged sketch.
    """
    sketch = F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_LG_K)
    g = _fact_months(fact, dim_date).groupBy("year_num", "month_num").agg(
        F.hll_sketch_estimate(sketch).cast("long").alias("customers"))
    return g.orderBy(*calendar_order("year_num", "month_num"))


def _correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows that have both values; NULL where either does not vary."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varies, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def rating_sales_correlation(product_quality: DataFrame) -> DataFrame:
    """Pearson correlation of product rating with units sold and with revenue."""
    rating = F.col("avg_rating").cast("double")
    units, revenue = F.col("total_quantity_sold").cast("double"), F.col("total_revenue").cast("double")
    return product_quality.agg(
        F.count(F.when(rating.isNotNull() & units.isNotNull(), F.lit(1))).alias("products"),
        _correlation(rating, units).alias("corr_quantity"),
        _correlation(rating, revenue).alias("corr_revenue"),
    )


# Equivalent SQL for DuckDB over the star tables, for the analyses with one exact answer.

def _with(mart: str, body: str) -> str:
    return f"WITH {mart} AS ({EXACT_MART_SQL[mart]})\n{body}"


REVENUE_PERIOD_CHANGE_SQL = _with("sales_time", """
SELECT m.year_num, m.month_num, CAST(m.total_revenue AS DOUBLE) AS total_revenue,
       CAST(p.total_revenue AS DOUBLE) AS prev_revenue,
       CAST(m.total_revenue - p.total_revenue AS DOUBLE) AS revenue_change
FROM sales_time m LEFT JOIN sales_time p
  ON p.year_num * 12 + p.month_num = m.year_num * 12 + m.month_num - 1
ORDER BY m.year_num NULLS LAST, m.month_num NULLS LAST""")

YEARLY_REVENUE_CHANGE_SQL = _with("sales_time", """
, years AS (SELECT year_num, sum(total_revenue) AS r FROM sales_time GROUP BY year_num)
SELECT y.year_num, CAST(y.r AS DOUBLE) AS year_revenue, CAST(p.r AS DOUBLE) AS prev_year_revenue,
       CASE WHEN p.r <> 0 THEN CAST(y.r - p.r AS DOUBLE) * 100.0 / CAST(p.r AS DOUBLE) END AS change_pct
FROM years y LEFT JOIN years p ON p.year_num = y.year_num - 1
ORDER BY y.year_num NULLS LAST""")

MONTHLY_SEASONALITY_SHARE_SQL = _with("sales_time", """
SELECT year_num, month_num, CAST(total_revenue AS DOUBLE) AS total_revenue,
       CASE WHEN sum(total_revenue) OVER (PARTITION BY year_num) <> 0
            THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER (PARTITION BY year_num) AS DOUBLE)
       END AS revenue_share
FROM sales_time ORDER BY year_num NULLS LAST, month_num NULLS LAST""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _with("sales_products", """
SELECT product_category, CAST(revenue_rank AS INTEGER) AS revenue_rank, product_id, product_name,
       CAST(total_revenue AS DOUBLE) AS total_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY product_category
                                   ORDER BY total_revenue DESC NULLS LAST, product_id) AS revenue_rank
      FROM sales_products)
WHERE revenue_rank <= 3""")

DISTINCT_CUSTOMERS_PER_MONTH_SQL = """
SELECT d.year_num, d.month_num, count(DISTINCT f.customer_id) AS customers, count(*) AS sales
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year_num, d.month_num ORDER BY d.year_num NULLS LAST, d.month_num NULLS LAST"""
