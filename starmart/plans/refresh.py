"""Refresh jobs: CSV drops → staging → star → marts.

* ``load_staging`` and ``load_folder`` type the records of drop files, write those of accepted files as
  the staging table and the per-file report beside it.
* ``star_refresh`` rebuilds the eight star tables from one staging snapshot
  and replaces the previous ones.  Every builder is deterministic, so a rerun,
  also after a stop part way, writes the same tables.
* ``marts_refresh`` builds the six marts and appends each, stored in the order
  of its key, creating the target when absent.
* ``warehouse_full_refresh`` runs the three in order; a failing stage raises
  and leaves the later stages unrun.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import marts, star
from starmart.schema import MART_SORT_KEYS, STAGING_NAMES
from starmart.session import fresh_folder
from starmart.sources import csv_records
from starmart.sources.csv_drops import spread_for
from starmart.sources.sinks import write_append, write_counted, write_overwrite, write_sorted
from starmart.sources.tables import StarTables, read_staging, table_if_any, table_path

STAR_TABLES = [
    "dim_date", "dim_customers", "dim_pets", "dim_sellers",
    "dim_stores", "dim_products", "dim_suppliers", "fact_sales",
]
MART_TABLES = list(MART_SORT_KEYS)
REJECTS_TABLE = "rejected_files"
USED_STARS = "used_stars"
CONCURRENT_WRITES = 4  # independent table writes submitted together, so small ones overlap


def in_parallel(tasks: dict[str, object]) -> dict[str, object]:
    """Run independent Spark actions from a few threads; Spark schedules their jobs side by side."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def load_staging(spark: SparkSession, files: DataFrame, folder: str, spread: int | None = None) -> tuple[int, int]:
    """Load drop files given as (file_name, content) rows; see ``load_records``."""
    spread = spread or spread_for(files)
    dealt = files.repartition(spread) if spread else files
    return load_records(spark, files.select("file_name"), csv_records.content_records(dealt), folder)


def load_folder(spark: SparkSession, path: str, folder: str, glob: str = "*.csv") -> tuple[int, int]:
    """Load the drop files in the folder ``path``, of any size; see ``load_records``."""
    return load_records(
        spark, csv_records.folder_names(spark, path, glob), csv_records.folder_records(spark, path, glob), folder)


def load_records(spark: SparkSession, names: DataFrame, records: DataFrame, folder: str) -> tuple[int, int]:
    """Write the staging table ``mock_data``, the per-file report and the rejected files with
    their reasons under ``folder``.

    Returns (staging rows, rejected files).  Every record is typed once and stored with what is wrong with
    it; the report adds that up per file, and the staging table takes the records of accepted files.
    """
    work = fresh_folder(spark, "typed-records")
    write_overwrite(csv_records.typed_records(records), work)
    typed = spark.read.parquet(work)
    write_overwrite(csv_records.judged_files(names, typed), f"{work}-files")
    judged = spark.read.parquet(f"{work}-files")
    write_overwrite(judged.drop("problem"), table_path(folder, "file_report"))
    rejected = write_counted(judged.filter(~F.col("accepted")).drop("accepted"), table_path(folder, REJECTS_TABLE))
    rows = typed.join(judged.filter("accepted").select("file_name"), "file_name", "left_semi")
    return write_counted(rows.select(*STAGING_NAMES), table_path(folder, "mock_data")), rejected


def build_star(staging: DataFrame) -> dict[str, DataFrame]:
    """The eight star tables from one staging snapshot.

    The store and supplier dimensions are built once and reused for the
    fact's keys, so the fact and its dimensions always agree.
    """
    stores = star.build_dim_stores(staging)
    suppliers = star.build_dim_suppliers(staging)
    return {
        "dim_date": star.build_dim_date(staging),
        "dim_customers": star.build_dim_customers(staging),
        "dim_pets": star.build_dim_pets(staging),
        "dim_sellers": star.build_dim_sellers(staging),
        "dim_stores": stores,
        "dim_products": star.build_dim_products(staging),
        "dim_suppliers": suppliers,
        "fact_sales": star.build_fact_sales(staging, stores, suppliers),
    }


def star_refresh(spark: SparkSession, staging_path: str, folder: str) -> DataFrame:
    """Rebuild and replace the star under ``folder``; returns (table_name, row_count)."""
    staging = read_staging(spark, staging_path)  # files are listed once: one snapshot
    tables = build_star(staging)
    written = in_parallel({
        name: (lambda df=df, name=name: write_counted(df, table_path(folder, name))) for name, df in tables.items()})
    counts = [(name, written[name]) for name in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def replace_star(spark: SparkSession, staging_path: str, root: str) -> DataFrame:
    """Rebuild the star beside the one in use under ``root`` and switch to it in one step.

    A rebuild that stops at any point leaves the star in use as it is.  Returns (table_name, row_count).
    """
    rebuilt = f"star-{uuid.uuid4().hex}"
    counts = star_refresh(spark, staging_path, f"{root}/{rebuilt}")
    switch_star(spark, root, rebuilt)
    return counts


def switch_star(spark: SparkSession, root: str, name: str) -> None:
    """Make the star ``name`` the one in use; earlier ones stay and can be switched back to."""
    used = star_names(spark, root)
    row = spark.createDataFrame([(len(used) + 1, name)], "number int, name string")
    write_append(row.coalesce(1), table_path(root, USED_STARS))


def star_names(spark: SparkSession, root: str) -> list[str]:
    """The stars that were in use under ``root``, the present one last."""
    used = table_if_any(spark, root, USED_STARS)
    return [row.name for row in used.orderBy("number").collect()] if used else []


def current_star(spark: SparkSession, root: str) -> str:
    """The folder of the star in use under ``root``."""
    return f"{root}/{star_names(spark, root)[-1]}"


def build_marts(star_folder: str, spark: SparkSession) -> dict[str, DataFrame]:
    """The six marts; the fact's totals per product are stored once and serve two of them."""
    t = StarTables(spark, star_folder)
    totals_path = fresh_folder(spark, "product-totals")
    write_overwrite(marts.fact_totals(t.fact_sales, "product_id"), totals_path)
    product_totals = spark.read.parquet(totals_path)
    return {
        "sales_products": marts.sales_products(product_totals, t.dim_products),
        "sales_customers": marts.sales_customers(t.fact_sales, t.dim_customers),
        "sales_time": marts.sales_time(t.fact_sales, t.dim_date),
        "sales_stores": marts.sales_stores(t.fact_sales, t.dim_stores),
        "sales_suppliers": marts.sales_suppliers(t.fact_sales, t.dim_suppliers),
        "product_quality": marts.product_quality(product_totals, t.dim_products),
    }


def _revenue_column(mart_name: str) -> str:
    return "total_spent" if mart_name == "sales_customers" else "total_revenue"


def marts_refresh(spark: SparkSession, star_folder: str, folder: str, mode: str = "append") -> DataFrame:
    """Append the six marts under ``folder``, each stored sorted by its key.

    Returns one row per mart with the rows written and the sum of its revenue
    column, measured while writing.  Money sums go through ``decimal`` so the
    total does not depend on the order rows are added in.
    """
    def publish(name: str, df: DataFrame) -> dict:
        revenue = F.col(_revenue_column(name)).cast("decimal(30,2)")
        return write_sorted(df, table_path(folder, name), MART_SORT_KEYS[name], mode,
                            [F.count(F.lit(1)).alias("row_count"), F.sum(revenue).alias("revenue_total")])

    written = in_parallel({name: (lambda n=name, d=df: publish(n, d))
                            for name, df in build_marts(star_folder, spark).items()})
    out = []
    for name in MART_TABLES:
        total = written[name].get("revenue_total")
        out.append((name, int(written[name].get("row_count", 0)), float(total) if total is not None else None))
    return spark.createDataFrame(out, "mart_name string, row_count bigint, revenue_total double")


def warehouse_full_refresh(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """CSV drops → staging → star → marts under ``folder``; returns (layer, table_name, row_count)."""
    staging_folder, star_folder, mart_folder = (f"{folder.rstrip('/')}/{x}" for x in ("staging", "star", "marts"))
    staged_rows, _ = load_staging(spark, files, staging_folder)
    star_counts = replace_star(spark, table_path(staging_folder, "mock_data"), star_folder).collect()
    mart_counts = marts_refresh(spark, current_star(spark, star_folder), mart_folder).collect()
    rows = [("staging", "mock_data", staged_rows)]
    rows += [("star", r["table_name"], r["row_count"]) for r in star_counts]
    rows += [("mart", r["mart_name"], r["row_count"]) for r in mart_counts]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
