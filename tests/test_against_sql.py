"""Every query with one exact answer, compared with its equivalent SQL in DuckDB."""

import pytest

from starmart import queries as q
from starmart.plans import analytics, marts, quality, reports, star
from starmart.plans.cohorts import CUSTOMER_COHORT_RETENTION_SQL
from starmart.plans.sales_cube import SALES_CUBE_SQL
from starmart.streaming.sales_time import MONTHLY_SALES_SUMMARY_SQL, monthly_sales_summary
from tests.oracle import assert_same, duck

ORDERED = {
    "revenue_by_category", "customers_by_country", "monthly_sales_trend", "yearly_revenue",
    "monthly_avg_order_value", "suppliers_by_country", "top_products_by_quantity",
    "top_customers_by_spend", "top_stores_by_revenue", "revenue_by_store_city",
    "top_stores_by_avg_check", "top_suppliers_by_revenue", "supplier_avg_price",
    "highest_rated_products", "lowest_rated_products", "most_reviewed_products",
    "rating_vs_sales", "product_revenue_listing", "rating_vs_sales_points",
    "product_ratings_reviews", "customer_avg_check", "revenue_period_change",
    "yearly_revenue_change", "monthly_seasonality_share", "distinct_customers_per_month",
}

CASES = {
    **{name: sql for name, sql in reports.REPORT_SQL.items()},
    **{f"mart_{m}": marts.published_mart_sql(m) for m in marts.EXACT_MART_SQL},
    "build_dim_date": star.DIM_DATE_SQL,
    "build_dim_stores": star.DIM_STORES_SQL,
    "build_dim_suppliers": star.DIM_SUPPLIERS_SQL,
    "revenue_period_change": analytics.REVENUE_PERIOD_CHANGE_SQL,
    "yearly_revenue_change": analytics.YEARLY_REVENUE_CHANGE_SQL,
    "monthly_seasonality_share": analytics.MONTHLY_SEASONALITY_SHARE_SQL,
    "top_products_per_category": analytics.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "distinct_customers_per_month": analytics.DISTINCT_CUSTOMERS_PER_MONTH_SQL,
    "staging_column_profile": quality.STAGING_COLUMN_PROFILE_SQL,
    "dimension_conflicts": quality.DIMENSION_CONFLICTS_SQL,
    "staging_duplicate_rows": quality.STAGING_DUPLICATE_ROWS_SQL,
    "staging_key_check": quality.STAGING_KEY_CHECK_SQL,
    "star_key_check": quality.STAR_KEY_CHECK_SQL,
    "revenue_reconciliation": quality.REVENUE_RECONCILIATION_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    assert_same(getattr(q, name)(spark, folder), con, CASES[name], ordered=name in ORDERED)


def test_monthly_summary_matches_sql(spark, tables):
    folder, con = tables
    summary = monthly_sales_summary(q.staging(spark, folder))
    assert_same(summary, con, MONTHLY_SALES_SUMMARY_SQL)


def test_query_columns(spark, sf001):
    """Published marts carry the declared column names and types."""
    for m, cols in marts.MART_COLUMNS.items():
        df = getattr(q, f"mart_{m}")(spark, sf001)
        assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
            (n, {"bigint": "bigint", "int": "int", "string": "string", "double": "double"}[k]) for n, k in cols]
