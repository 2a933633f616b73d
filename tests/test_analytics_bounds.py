"""Approximate analyses checked against exact answers within their stated error."""

import math

import numpy as np
import pytest

from starmart import queries as q
from starmart.plans import analytics


@pytest.fixture(scope="module")
def spend(spark, sf001):
    rows = q.mart_sales_customers(spark, sf001).collect()
    return sorted(r.total_spent for r in rows if r.total_spent is not None)


def _below(values, x):
    return sum(1 for v in values if v < x)


def test_spend_quantiles_within_one_percent(spark, sf001, spend):
    n = len(spend)
    got = [(r.fraction, r.total_spent) for r in q.customer_spend_quantiles(spark, sf001).collect()]
    assert [f for f, _ in got] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for f, v in got:
        assert v in spend
        assert abs(_below(spend, v) - f * n) <= 0.01 * n + 1


def test_spend_segments(spark, sf001, spend):
    rows = q.customer_spend_segments(spark, sf001).collect()
    n = len(spend)
    assert len(rows) == n and len({r.customer_id for r in rows}) == n
    by_spend = {}
    for r in rows:
        assert 1 <= r.segment <= 4
        by_spend.setdefault(r.total_spent, set()).add(r.segment)
    assert all(len(s) == 1 for s in by_spend.values())
    # Segment k starts at boundary b_k: the smallest spend placed in it.
    for k in (2, 3, 4):
        b = min(r.total_spent for r in rows if r.segment >= k)
        assert abs(_below(spend, b) - (k - 1) * n / 4) <= 0.01 * n + 1


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    exact = {(r.year_num, r.month_num): r.customers for r in q.distinct_customers_per_month(spark, sf001).collect()}
    approx = {(r.year_num, r.month_num): r.customers
              for r in q.approx_distinct_customers_per_month(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_correlation_matches_numpy(spark, sf001):
    pq = [r for r in q.mart_product_quality(spark, sf001).collect()]
    pts = [(r.avg_rating, r.total_quantity_sold) for r in pq if r.avg_rating is not None and r.total_quantity_sold is not None]
    rev = [(r.avg_rating, r.total_revenue) for r in pq if r.avg_rating is not None and r.total_revenue is not None]
    got = q.rating_sales_correlation(spark, sf001).first()
    assert got.products == len(pts)
    assert math.isclose(got.corr_quantity, np.corrcoef(*zip(*pts))[0, 1], rel_tol=1e-9)
    assert math.isclose(got.corr_revenue, np.corrcoef(*zip(*rev))[0, 1], rel_tol=1e-9)


def test_correlation_of_one_product_is_null(spark):
    from starmart.plans.analytics import rating_sales_correlation

    one = spark.createDataFrame([(4.5, 10, 100.0)], "avg_rating double, total_quantity_sold bigint, total_revenue double")
    r = rating_sales_correlation(one).first()
    assert r.products == 1 and r.corr_quantity is None and r.corr_revenue is None


def test_correlation_without_variation_is_null(spark):
    schema = "avg_rating double, total_quantity_sold bigint, total_revenue double"
    for rows in ([(4.0, 1, 2.0), (4.0, 3, 5.0)], [(1.0, 2, 7.0), (4.0, 2, 7.0)]):
        row = analytics.rating_sales_correlation(spark.createDataFrame(rows, schema)).first()
        assert tuple(row) == (2, None, None)
