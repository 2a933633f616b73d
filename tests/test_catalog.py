"""Warehouse tables registered in the catalog read the data written at their locations."""

from starmart.plans import refresh
from starmart.sources.catalog import register_warehouse, table_location
from starmart.sources.tables import table_path


def test_register_and_query(spark, sf0001, scratch):
    names = register_warehouse(spark, scratch)
    assert "reports.sales_products" in names and "dwh.fact_sales" in names and "staging.mock_data" in names
    assert spark.table("reports.sales_time").count() == 0
    star = f"{scratch}/dwh"
    refresh.star_refresh(spark, table_path(sf0001, "mock_data"), star)
    refresh.marts_refresh(spark, star, f"{scratch}/reports")
    spark.catalog.refreshTable("reports.sales_time")
    assert table_location(scratch, "reports", "sales_time") == table_path(f"{scratch}/reports", "sales_time")
    n = spark.sql("SELECT count(*) AS n FROM reports.sales_time").first().n
    assert n == spark.read.parquet(table_path(f"{scratch}/reports", "sales_time")).count() > 0
    spark.catalog.refreshTable("dwh.fact_sales")
    assert spark.table("dwh.fact_sales").count() == spark.read.parquet(table_path(sf0001, "mock_data")).count()
    # A reset replaces staging and star definitions and keeps the marts.
    register_warehouse(spark, scratch, reset=True)
    spark.catalog.refreshTable("reports.sales_time")
    assert spark.table("reports.sales_time").count() == n
    for db in ("staging", "dwh", "reports"):
        for t in spark.catalog.listTables(db):
            spark.sql(f"DROP TABLE IF EXISTS {db}.{t.name}")
