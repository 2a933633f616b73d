"""Plan shape and invariance: no Python in any plan, no single-task exchange in
the star and mart builds, and the same answers under other partitionings and
session time zones."""

import contextlib
import io

import pytest

from starmart import queries as q

ALL_QUERIES = [
    "build_dim_date", "build_dim_customers", "build_dim_products", "build_fact_sales", "mart_sales_products",
    "mart_sales_customers", "mart_sales_time", "mart_sales_stores", "mart_sales_suppliers", "mart_product_quality",
    "revenue_by_category", "top_products_per_category", "customer_spend_segments", "distinct_customers_per_month",
    "staging_column_profile", "dimension_conflicts", "revenue_reconciliation", "csv_file_report", "seller_revenue",
]
WIDE_BUILDS = ["build_dim_customers", "build_dim_products", "build_fact_sales", "mart_sales_products",
               "mart_sales_customers", "mart_sales_time", "mart_sales_stores", "mart_sales_suppliers",
               "mart_product_quality", "seller_revenue", "revenue_by_pet_type"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name", WIDE_BUILDS)
def test_no_single_partition_exchange(spark, sf001, name):
    assert "SinglePartition" not in _plan(getattr(q, name)(spark, sf001))


def test_fact_scan_is_pruned(spark, sf001):
    plan = _plan(q.mart_sales_time(spark, sf001))
    assert "ReadSchema: struct<date_id:bigint,sale_total_price:decimal(10,2)>" in plan
    assert "PushedFilters: [IsNotNull(date_id)]" in plan


INVARIANT = ["mart_sales_products", "mart_sales_customers", "mart_sales_time", "build_dim_stores",
             "build_dim_date", "build_dim_customers", "revenue_by_category", "staging_duplicate_rows"]


@pytest.mark.parametrize("name", INVARIANT)
def test_same_answer_for_other_partitions_and_time_zone(spark, odd, name):
    def run():
        return sorted(map(repr, map(tuple, getattr(q, name)(spark, odd).collect())))

    base = run()
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert run() == base
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
