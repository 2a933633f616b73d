"""Marts kept current by added sums equal marts rebuilt from the star, after every file."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import incremental, live_marts
from starmart.sources.tables import read_table


@pytest.fixture(scope="module")
def history(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("live"))
    files = read_table(spark, odd, "mock_csv")
    earliest = files.orderBy("arrived_at", "file_name").first().file_name
    incremental.load_new_files(spark, files.filter(F.col("file_name") == earliest), folder)
    return incremental.load_new_files(spark, files, folder)


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def _rebuilt(history, name, version):
    dimension, _, _, build = live_marts.MARTS[name]
    return build(history.table("fact_sales", version), history.table(dimension, version))


def test_marts_and_changes_equal_rebuilt_marts(history):
    changes = {(r.file_name, r.mart_name): r for r in live_marts.changes(history).collect()}
    files = {r.version: r.file_name for r in history.log.collect()}
    assert len(changes) == len(files) * len(live_marts.MARTS) and len(files) > 1
    for name, (_, _, identity, _) in live_marts.MARTS.items():
        known = set()
        for version in sorted(files):
            rebuilt = _rebuilt(history, name, version)
            if version == max(files):
                assert _rows(live_marts.mart(history, name, version)) == _rows(rebuilt)
            rows = rebuilt.collect()
            keys = {tuple(r[c] for c in identity) for r in rows}
            change = changes[files[version], name]
            assert (change.new_rows, change.row_count) == (len(keys - known), len(rows))
            money = "total_spent" if name == "sales_customers" else "total_revenue"
            assert float(change.revenue_total) == pytest.approx(sum(r[money] or 0 for r in rows), abs=1e-4)
            known = keys


def test_updated_rows(history):
    """Rows that a file adds sales to and that an earlier file had already."""
    facts = history.table("fact_sales", keep_version=True).select("version", "product_id").distinct().collect()
    files = {r.version: r.file_name for r in history.log.collect()}
    for row in live_marts.changes(history).filter("mart_name = 'sales_products'").collect():
        version = next(v for v, name in files.items() if name == row.file_name)
        own, earlier = ({f.product_id for f in facts if test(f.version)} - {None} for test in (lambda v: v == version, lambda v: v < version))
        assert row.updated_rows == len(own & earlier)
