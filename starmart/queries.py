"""Ready-to-run warehouse queries over tables stored in one folder.

Each function takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` dataset per table) and returns a lazy DataFrame.  Star
builders read the staging table ``mock_data``; marts and reports read the star
tables ``fact_sales`` and ``dim_*``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import analytics, arrivals, cohorts, companions, consensus, forecast, incremental, live_marts, marts, master_records, quality, refresh, reports, segments, star
from starmart.plans import sales_cube as cube
from starmart.schema import STORE_ATTRS, SUPPLIER_ATTRS
from starmart.session import fresh_folder
from starmart.sources import csv_drops, csv_records
from starmart.sources.tables import StarTables, read_staging, read_table, stream_path, table_path
from starmart.streaming import sales_time, staging_files


def staging(spark: SparkSession, folder: str) -> DataFrame:
    return read_staging(spark, table_path(folder, "mock_data"))


# Star builders (from staging)

def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension: one row per distinct sale date with its epoch-seconds key and calendar parts."""
    return star.build_dim_date(staging(spark, folder))


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension: one row per customer id, attributes from one whole staging row."""
    return star.build_dim_customers(staging(spark, folder))


def build_dim_pets(spark: SparkSession, folder: str) -> DataFrame:
    """Pet dimension: one pet per customer id, attributes from one whole staging row."""
    return star.build_dim_pets(staging(spark, folder))


def build_dim_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: one row per seller id, attributes from one whole staging row."""
    return star.build_dim_sellers(staging(spark, folder))


def build_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: one row per product id, attributes from one whole staging row."""
    return star.build_dim_products(staging(spark, folder))


def build_dim_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Store dimension: each distinct seven-attribute store, numbered densely in sort order."""
    return star.build_dim_stores(staging(spark, folder))


def build_dim_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier dimension: each distinct seven-attribute supplier, numbered densely in sort order."""
    return star.build_dim_suppliers(staging(spark, folder))


def build_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact: every staging row with a unique sale id and its six dimension keys."""
    return star.build_fact_sales(staging(spark, folder))


# Marts (from the star tables)

def sales_products_exact(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return marts.sales_products_exact(t.fact_sales, t.dim_products)


def product_quality_exact(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return marts.product_quality_exact(t.fact_sales, t.dim_products)


def sales_customers_exact(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return marts.sales_customers_exact(t.fact_sales, t.dim_customers)


def sales_time_exact(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return marts.sales_time_exact(t.fact_sales, t.dim_date)


def sales_stores_exact(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return marts.sales_stores_exact(t.fact_sales, t.dim_stores)


def sales_suppliers_exact(spark: SparkSession, folder: str) -> DataFrame:
    t = StarTables(spark, folder)
    return marts.sales_suppliers_exact(t.fact_sales, t.dim_suppliers)


def mart_sales_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: revenue, units, average rating and review count."""
    return marts.publish("sales_products", sales_products_exact(spark, folder))


def mart_product_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: rating and reviews beside units sold and revenue."""
    return marts.publish("product_quality", product_quality_exact(spark, folder))


def mart_sales_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: total spent and average sale."""
    return marts.publish("sales_customers", sales_customers_exact(spark, folder))


def mart_sales_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar month: revenue, number of sales and average sale."""
    return marts.publish("sales_time", sales_time_exact(spark, folder))


def mart_sales_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Per store: revenue and average sale."""
    return marts.publish("sales_stores", sales_stores_exact(spark, folder))


def mart_sales_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: revenue and units sold."""
    return marts.publish("sales_suppliers", sales_suppliers_exact(spark, folder))


# Reports (each over one mart)

def top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products selling the most units."""
    return reports.top_products_by_quantity(sales_products_exact(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product category, largest first."""
    return reports.revenue_by_category(sales_products_exact(spark, folder))


def product_ratings_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and review count of ten products (first by id)."""
    return reports.product_ratings_reviews(sales_products_exact(spark, folder))


def product_revenue_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's revenue with its category, largest first."""
    return reports.product_revenue_listing(sales_products_exact(spark, folder))


def top_customers_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers who spent most."""
    return reports.top_customers_by_spend(sales_customers_exact(spark, folder))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and their revenue per country, largest revenue first."""
    return reports.customers_by_country(sales_customers_exact(spark, folder))


def customer_avg_check(spark: SparkSession, folder: str) -> DataFrame:
    """Average sale of ten customers (first by id)."""
    return reports.customer_avg_check(sales_customers_exact(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and number of sales in calendar order."""
    return reports.monthly_sales_trend(sales_time_exact(spark, folder))


def yearly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per year in calendar order."""
    return reports.yearly_revenue(sales_time_exact(spark, folder))


def monthly_avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Average sale per month in calendar order."""
    return reports.monthly_avg_order_value(sales_time_exact(spark, folder))


def top_stores_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The five stores with the most revenue."""
    return reports.top_stores_by_revenue(sales_stores_exact(spark, folder))


def revenue_by_store_city(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty store cities with the most revenue."""
    return reports.revenue_by_store_city(sales_stores_exact(spark, folder))


def top_stores_by_avg_check(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stores with the highest average sale."""
    return reports.top_stores_by_avg_check(sales_stores_exact(spark, folder))


def top_suppliers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The five suppliers with the most revenue."""
    return reports.top_suppliers_by_revenue(sales_suppliers_exact(spark, folder))


def supplier_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """The ten suppliers with the highest revenue per unit sold."""
    return reports.supplier_avg_price(sales_suppliers_exact(spark, folder))


def suppliers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers and their revenue per country, largest revenue first."""
    return reports.suppliers_by_country(sales_suppliers_exact(spark, folder))


def highest_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-rated products."""
    return reports.highest_rated_products(product_quality_exact(spark, folder))


def lowest_rated_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five worst-rated products."""
    return reports.lowest_rated_products(product_quality_exact(spark, folder))


def rating_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's rating beside its units and revenue, best rated first."""
    return reports.rating_vs_sales(product_quality_exact(spark, folder))


def rating_vs_sales_points(spark: SparkSession, folder: str) -> DataFrame:
    """Rating, units and revenue of every product as points, best rated first."""
    return reports.rating_vs_sales_points(product_quality_exact(spark, folder))


def most_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most reviews."""
    return reports.most_reviewed_products(product_quality_exact(spark, folder))


# Analyses

def revenue_period_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue beside the previous calendar month's, with the change."""
    return analytics.revenue_period_change(sales_time_exact(spark, folder))


def yearly_revenue_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's revenue beside the previous year's, with the change in percent."""
    return analytics.yearly_revenue_change(sales_time_exact(spark, folder))


def monthly_seasonality_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's share of its year's revenue."""
    return analytics.monthly_seasonality_share(sales_time_exact(spark, folder))


def customer_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of customer spend."""
    return analytics.customer_spend_quantiles(sales_customers_exact(spark, folder))


def customer_spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's spend quartile from approximate boundaries."""
    return analytics.customer_spend_segments(sales_customers_exact(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue products of each category."""
    return analytics.top_products_per_category(sales_products_exact(spark, folder))


def distinct_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers and sales per month."""
    t = StarTables(spark, folder)
    return analytics.distinct_customers_per_month(t.fact_sales, t.dim_date)


def approx_distinct_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers per month from sketches."""
    t = StarTables(spark, folder)
    return analytics.approx_distinct_customers_per_month(t.fact_sales, t.dim_date)


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of product rating with units sold and with revenue."""
    return analytics.rating_sales_correlation(product_quality_exact(spark, folder))


def revenue_by_pet_type(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, sales, buyers and average sale per customer pet type."""
    return segments.revenue_by_pet_type(staging(spark, folder))


def seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units, sales and average sale per seller."""
    return segments.seller_revenue(staging(spark, folder))


def store_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Store names shared by several stores, with their cities and revenue."""
    return segments.store_name_collisions(sales_stores_exact(spark, folder))


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and sales per month and product category."""
    t = StarTables(spark, folder)
    return segments.monthly_category_revenue(t.fact_sales, t.dim_date, t.dim_products)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by year, product category and store country, with every subtotal."""
    t = StarTables(spark, folder)
    return cube.sales_cube(t.fact_sales, t.dim_date, t.dim_products, t.dim_stores)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers buy again, by the month of their first purchase."""
    t = StarTables(spark, folder)
    return cohorts.customer_cohort_retention(t.fact_sales, t.dim_date)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five products whose buyers overlap most with each product's own."""
    return companions.bought_together(StarTables(spark, folder).fact_sales, top=5)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's expected and actual units from July to December 2024, from the sales before."""
    t = StarTables(spark, folder)
    return forecast.product_demand_forecast(t.fact_sales, t.dim_date, year=2024, month=7)


# Data-quality checks

def store_supplier_master_ids(spark: SparkSession, folder: str) -> DataFrame:
    """For each store and supplier, the complete record that it is a copy of."""
    entities = [("store", build_dim_stores(spark, folder), "store_id", STORE_ATTRS),
                ("supplier", build_dim_suppliers(spark, folder), "supplier_id", SUPPLIER_ATTRS)]
    stores, suppliers = (
        master_records.master_ids(dim, key, attrs).select(F.lit(entity).alias("entity"), "member_id", "master_id")
        for entity, dim, key, attrs in entities)
    return stores.union(suppliers)


def csv_invalid_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every value and record for which a CSV drop file is rejected."""
    files = read_table(spark, folder, "mock_csv")
    return csv_drops.invalid_values(csv_drops.parse_drop_files(files, csv_drops.spread_for(files)))


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and distinct values of every staging column."""
    return quality.staging_column_profile(staging(spark, folder))


def dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Ids whose staging rows disagree on their dimension's attributes."""
    return quality.dimension_conflicts(staging(spark, folder))


def staging_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows in staging."""
    return quality.staging_duplicate_rows(staging(spark, folder))


def staging_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staging row ids that are NULL or repeated."""
    return quality.staging_key_check(staging(spark, folder))


def star_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated primary keys of the star tables."""
    t = StarTables(spark, folder)
    return quality.star_key_check({name: getattr(t, name) for name in quality.STAR_KEY_CHECK_TABLES})


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Fact revenue reaching each mart and what drops out on unmatched keys."""
    t = StarTables(spark, folder)
    dims = {name: getattr(t, name) for name in
            ["dim_products", "dim_customers", "dim_date", "dim_stores", "dim_suppliers"]}
    return quality.revenue_reconciliation(t.fact_sales, dims)


def late_rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted drop file: records dated a month or more before both neighbours."""
    files = read_table(spark, folder, "mock_csv")
    return csv_drops.late_rows(csv_drops.parse_drop_files(files, csv_drops.spread_for(files)))


# Loads and refreshes.  Each run writes into a new folder under the session's
# checkpoint folder and returns what it wrote.

def csv_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records per CSV drop file and whether the load accepts it."""
    files = read_table(spark, folder, "mock_csv")
    parsed = csv_drops.parse_drop_files(files, csv_drops.spread_for(files))
    return csv_drops.file_report(parsed)


def staging_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load CSV drop files into a new staging table; returns its rows."""
    out = fresh_folder(spark, "staging")
    refresh.load_staging(spark, read_table(spark, folder, "mock_csv"), out)
    return read_staging(spark, table_path(out, "mock_data"))


def star_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the star from staging into a new folder; returns table row counts."""
    return refresh.star_refresh(spark, table_path(folder, "mock_data"), fresh_folder(spark, "star"))


def marts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build and append the six marts into a new folder; returns rows and revenue per mart."""
    return refresh.marts_refresh(spark, folder, fresh_folder(spark, "marts"))


def warehouse_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """CSV drops to staging to star to marts in a new folder; returns row counts."""
    return refresh.warehouse_full_refresh(spark, read_table(spark, folder, "mock_csv"), fresh_folder(spark, "warehouse"))


def warehouse_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Add all CSV drops to a new star; returns what each accepted file added."""
    history = incremental.load_new_files(spark, read_table(spark, folder, "mock_csv"), fresh_folder(spark, "incremental"))
    return history.log.select("file_name", "fact_rows", *[entity[0] for entity in incremental.ENTITIES])


def star_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Load all CSV drops, one star version per accepted file; returns every version's table sizes."""
    history = incremental.load_new_files(spark, read_table(spark, folder, "mock_csv"), fresh_folder(spark, "versions"))
    return history.row_counts()


def marts_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load all CSV drops and keep the six marts current; returns what each file changed in each mart."""
    history = incremental.load_new_files(spark, read_table(spark, folder, "mock_csv"), fresh_folder(spark, "live-marts"))
    return live_marts.changes(history)


def dimension_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Write dimensions whose attributes are settled by majority; returns every settled attribute."""
    return consensus.write_consensus(staging(spark, folder), fresh_folder(spark, "consensus"))


def csv_missing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered CSV drops that never arrived, came late or were rejected."""
    files = read_table(spark, folder, "mock_csv")
    typed = csv_records.typed_records(csv_records.content_records(files))
    return arrivals.file_arrivals(files, csv_records.judged_files(files.select("file_name"), typed))


def sales_time_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary maintained by a stream over the staging table's files."""
    out = fresh_folder(spark, "sales-time")
    rows = sales_time.staging_stream(spark, stream_path(folder, "mock_data"))
    sales_time.start_sales_time_stream(rows, f"{out}/summary", f"{out}/checkpoint").awaitTermination()
    return sales_time.read_summary(spark, f"{out}/summary")


def staging_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table as a stream over the CSV drop files builds it."""
    out = fresh_folder(spark, "file-stream")
    schema = "file_name string, arrived_at timestamp, content string"
    files = spark.readStream.schema(schema).option("maxFileAge", staging_files.ANY_AGE).parquet(stream_path(folder, "mock_csv"))
    query = staging_files.start_staging_file_stream(
        files.select("file_name", "content"), f"{out}/staging", f"{out}/file_report", f"{out}/checkpoint")
    query.awaitTermination()
    return staging_files.read_streamed_staging(spark, f"{out}/staging")
