"""The demand forecast: its months and actual units, its error, and that it never looks ahead."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart import queries as q
from starmart.plans.forecast import product_demand_forecast
from starmart.sources.tables import StarTables


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forecast_beats_last_year(spark, data_root, name):
    folder = f"{data_root}/{name}"
    months = {d["date_id"]: (d["year_num"], d["month_num"]) for d in pq.read_table(f"{folder}/dim_date.parquet").to_pylist()}
    units, known = Counter(), set()
    for sale in pq.read_table(f"{folder}/fact_sales.parquet").to_pylist():
        product, month = sale["product_id"], months.get(sale["date_id"])
        if product is not None and sale["date_id"] is not None and month and None not in month:
            units[product, *month] += sale["sale_quantity"] or 0
            if month < (2024, 7):
                known.add(product)
    rows = q.product_demand_forecast(spark, folder).collect()
    assert sorted((r.product_id, r.year_num, r.month_num) for r in rows) == [(p, 2024, m) for p in sorted(known) for m in range(7, 13)]
    assert all(r.actual_units == units[r.product_id, 2024, r.month_num] and r.forecast_units >= 0 for r in rows)
    error = sum((r.forecast_units - r.actual_units) ** 2 for r in rows)
    assert error < sum((units[r.product_id, 2023, r.month_num] - r.actual_units) ** 2 for r in rows)


def test_forecast_ignores_later_sales(spark, sf0001):
    t = StarTables(spark, sf0001)
    known = t.dim_date.filter("year_num < 2024 OR year_num = 2024 AND month_num < 7")
    def forecasts(dates):
        rows = product_demand_forecast(t.fact_sales, dates, 2024, 7).collect()
        return {(r.product_id, r.month_num): round(r.forecast_units, 9) for r in rows}
    assert forecasts(known) == forecasts(t.dim_date)
    assert product_demand_forecast(t.fact_sales.filter(F.lit(False)), t.dim_date, 2024, 7).count() == 0
