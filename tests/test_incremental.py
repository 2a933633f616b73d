"""Incremental loads give the star of one load, in versions; and a reset leaves no earlier row."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import incremental, refresh
from starmart.plans.reset import reset_warehouse
from starmart.sources.csv_drops import load_drop_files
from starmart.sources.tables import read_staging, read_table, table_path


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _star(history, version=None):
    """Row count and content hash of every star table, in one job."""
    sums = []
    for name in incremental.TABLES:
        table = history.table(name, version)
        content = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
        sums.append(table.agg(F.count(F.lit(1)), content).select(F.lit(name), "*"))
    return {name: (count, content) for name, count, content in reduce(DataFrame.union, sums).collect()}


def _stopped(*args):
    raise RuntimeError("stopped")


def test_loads_in_parts_equal_one_load(spark, odd, scratch, monkeypatch):
    files = read_table(spark, odd, "mock_csv")
    names = [r.file_name for r in files.orderBy("arrived_at", "file_name").select("file_name").collect()]
    whole = incremental.load_new_files(spark, files, f"{scratch}/whole")
    first = incremental.load_new_files(spark, files.filter(F.col("file_name").isin(names[: len(names) // 2])), f"{scratch}/parts")
    before = _star(first)

    # A load that stops before its log is written is not seen, and the next one starts over.
    with monkeypatch.context() as patch:
        patch.setattr(incremental.star, "build_fact_sales", _stopped)
        with pytest.raises(RuntimeError):
            incremental.load_new_files(spark, files, f"{scratch}/parts")
    assert _star(incremental.History(spark, f"{scratch}/parts")) == before

    parts = incremental.load_new_files(spark, files, f"{scratch}/parts")
    assert _rows(parts.log.drop("load").select(whole.log.columns[:-1])) == _rows(whole.log.drop("load"))
    # Keys may differ between the two stars, everything else is the same, in every version.
    counts = _rows(whole.row_counts())
    assert _rows(parts.row_counts()) == counts and len(counts) == 8 * parts.highest
    for name in ("dim_date", "dim_customers", "dim_pets", "dim_sellers", "dim_products"):
        assert _rows(parts.table(name)) == _rows(whole.table(name))

    # Later loads change no earlier version, and the same files again add nothing.
    assert _star(parts, first.highest) == before
    after = _star(parts)
    again = incremental.load_new_files(spark, files, f"{scratch}/parts")
    assert again.highest == parts.highest and _star(again) == after

    staged, _ = load_drop_files(files)
    sums = parts.log.agg(*[F.sum(c).alias(c) for c in ["fact_rows", *[e[0] for e in incremental.ENTITIES]]]).first()
    facts = parts.table("fact_sales")
    assert sums.fact_rows == staged.count() == facts.select("sale_id").distinct().count()
    for counted, table, key, source in incremental.ENTITIES:
        assert sums[counted] == parts.table(table).count() == staged.select(*source).distinct().count()
        assert _rows(parts.table(table).select(*key)) == _rows(staged.select(*source).distinct())
    assert facts.join(parts.table("dim_stores"), "store_id").count() == sums.fact_rows

    # An earlier version is made current again: the later files count as new, and load on top of it.
    parts.restore(first.highest)
    restored = incremental.History(spark, f"{scratch}/parts")
    assert _star(restored) == before and _star(restored, parts.highest) == after
    reloaded = incremental.load_new_files(spark, files, f"{scratch}/parts")
    assert reloaded.highest > parts.highest
    sizes = {name: count for name, (count, _) in after.items()}
    assert {name: count for name, (count, _) in _star(reloaded).items()} == sizes
    last = {r.table_name: r.row_count for r in reloaded.row_counts().filter(F.col("version") == reloaded.highest).collect()}
    assert last == sizes
    with pytest.raises(ValueError):
        reloaded.restore(99)


def test_reset_empties_staging_and_star_only(spark, sf0001, scratch):
    staging = table_path(f"{scratch}/staging", "mock_data")
    read_staging(spark, table_path(sf0001, "mock_data")).write.parquet(staging)
    refresh.star_refresh(spark, staging, f"{scratch}/dwh")
    refresh.marts_refresh(spark, f"{scratch}/dwh", f"{scratch}/reports")
    first = {(r.layer, r.table_name): r for r in reset_warehouse(spark, scratch, "reset_test_").collect()}
    assert len(first) == 15
    for (layer, _), row in first.items():
        assert row.rows_before > 0 and row.rows_after == (row.rows_before if layer == "mart" else 0)
    again = reset_warehouse(spark, scratch, "reset_test_").collect()
    assert all(r.rows_before == r.rows_after == first[r.layer, r.table_name].rows_after for r in again)
    for namespace in ("staging", "dwh", "reports"):
        spark.sql(f"DROP DATABASE reset_test_{namespace} CASCADE")
