"""Refresh jobs write what they report, and a rerun gives the same star."""

import math

import duckdb
import pytest

from starmart.plans import refresh
from starmart.sources.tables import table_path


def _snapshot(spark, folder, names):
    return {n: sorted(map(repr, spark.read.parquet(table_path(folder, n)).collect())) for n in names}


def test_star_refresh_is_repeatable(spark, sf0001, scratch):
    staging = table_path(sf0001, "mock_data")
    counts = {r.table_name: r.row_count for r in refresh.star_refresh(spark, staging, scratch).collect()}
    assert counts["fact_sales"] == spark.read.parquet(staging).count()
    first = _snapshot(spark, scratch, refresh.STAR_TABLES)
    refresh.star_refresh(spark, staging, scratch)
    assert _snapshot(spark, scratch, refresh.STAR_TABLES) == first


def test_stopped_rebuild_leaves_the_star_in_use(spark, sf0001, scratch, monkeypatch):
    staging = table_path(sf0001, "mock_data")
    refresh.replace_star(spark, staging, scratch)
    used = refresh.current_star(spark, scratch)
    rows = _snapshot(spark, used, ["dim_stores"])
    write = refresh.write_counted

    def stopped(df, path, *args):
        if "dim_products" in path:
            raise RuntimeError("stopped")
        return write(df, path, *args)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_counted", stopped)
        with pytest.raises(RuntimeError):
            refresh.replace_star(spark, staging, scratch)
    assert refresh.current_star(spark, scratch) == used and _snapshot(spark, used, ["dim_stores"]) == rows
    refresh.replace_star(spark, staging, scratch)
    assert refresh.current_star(spark, scratch) != used
    refresh.switch_star(spark, scratch, used.rsplit("/", 1)[1])
    assert refresh.current_star(spark, scratch) == used


def test_marts_refresh_appends_sorted(spark, sf0001, scratch):
    out = refresh.marts_refresh(spark, sf0001, scratch).collect()
    assert {r.mart_name for r in out} == set(refresh.MART_TABLES)
    con = duckdb.connect()
    for r in out:
        df = spark.read.parquet(table_path(scratch, r.mart_name))
        assert df.count() == r.row_count
        money = "total_spent" if r.mart_name == "sales_customers" else "total_revenue"
        total = con.execute(f"SELECT sum(CAST({money} AS DECIMAL(30,2))) FROM "
                            f"read_parquet('{table_path(scratch, r.mart_name)}/*.parquet')").fetchall()[0][0]
        assert math.isclose(r.revenue_total, float(total), rel_tol=0, abs_tol=1e-6)
    # Appending again repeats every row, as the publishing target does not deduplicate.
    refresh.marts_refresh(spark, sf0001, scratch)
    assert spark.read.parquet(table_path(scratch, "sales_time")).count() == 2 * {
        r.mart_name: r.row_count for r in out}["sales_time"]


def test_full_refresh(spark, sf0001, scratch):
    files = spark.read.parquet(table_path(sf0001, "mock_csv"))
    rows = refresh.warehouse_full_refresh(spark, files, scratch).collect()
    layers = [(r.layer, r.table_name) for r in rows]
    assert layers[0] == ("staging", "mock_data")
    assert [t for lay, t in layers if lay == "star"] == refresh.STAR_TABLES
    assert [t for lay, t in layers if lay == "mart"] == refresh.MART_TABLES
    staged = dict(((r.layer, r.table_name), r.row_count) for r in rows)
    assert staged[("star", "fact_sales")] == staged[("staging", "mock_data")]
    rejected = spark.read.parquet(table_path(f"{scratch}/staging", refresh.REJECTS_TABLE)).collect()
    assert rejected and all(r.problem.startswith("record ") for r in rejected)


def test_sinks(spark, sf0001, scratch):
    from starmart.sources.sinks import write_append, write_counted, write_overwrite

    df = spark.read.parquet(table_path(sf0001, "dim_stores"))
    n = df.count()
    write_append(df, f"{scratch}/t")
    write_append(df, f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2 * n
    write_overwrite(df.limit(1), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 1
    assert write_counted(df, f"{scratch}/u") == n == spark.read.parquet(f"{scratch}/u").count()
