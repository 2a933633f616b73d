"""Companions against comparing all pairs of products, also with buyers of nearly everything."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import queries
from starmart.plans import companions


def best(sales, top):
    """Each product's highest overlaps, and the shared buyers and overlap of every pair."""
    buyers = defaultdict(set)
    for customer, product in sales:
        if customer is not None and product is not None:
            buyers[product].add(customer)
    pairs = {(p, q): (len(buyers[p] & buyers[q]), len(buyers[p] & buyers[q]) / len(buyers[p] | buyers[q])) for p in buyers for q in buyers if p != q}
    overlaps = {p: sorted((o for (a, _), (n, o) in pairs.items() if a == p and n), reverse=True)[:top] for p in buyers}
    return {p: o for p, o in overlaps.items() if o}, pairs


def check(rows, sales):
    overlaps, pairs = best(sales, 5)
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.product_id, r.companion_rank)):
        found[row.product_id].append(row.overlap)
        assert row.companion_rank == len(found[row.product_id])
        assert (row.shared_buyers, row.overlap) == pairs[row.product_id, row.companion_id]
    assert found == overlaps


@pytest.mark.parametrize("heavy", [0, 1, 6])
def test_equal_to_all_pairs(spark, monkeypatch, heavy):
    monkeypatch.setattr(companions, "PAIRS_AT_ONCE", 50)
    monkeypatch.setattr(companions, "SCORED_AT_ONCE", 70)
    draw = random.Random(heavy)
    sales = [(draw.randrange(60), int(draw.paretovariate(0.7)) % 50) for _ in range(250)]
    sales += [(100 + h, product) for h in range(heavy) for product in range(90) if draw.random() < 0.8]
    sales += [(None, 1), (1, None), (None, None), (777, 999), *sales[:20]]
    fact = spark.createDataFrame(sales, "customer_id bigint, product_id bigint").withColumn("buyers", F.lit(1))
    check(companions.bought_together(fact).collect(), sales)


def test_sample(spark, sf0001):
    sales = [tuple(r) for r in spark.read.parquet(f"{sf0001}/fact_sales.parquet").select("customer_id", "product_id").collect()]
    check(queries.products_bought_together(spark, sf0001).collect(), sales)


def test_no_sales(spark):
    assert companions.bought_together(spark.createDataFrame([], "customer_id bigint, product_id bigint")).collect() == []


def test_pairs_are_exchanged_once(spark):
    """Between counting pairs and choosing each product's best, only their sums need an exchange."""
    fact = spark.createDataFrame([(1, 1), (1, 2)], "customer_id bigint, product_id bigint")
    plan = companions.bought_together(fact)._jdf.queryExecution().executedPlan().toString().splitlines()
    tasks = [i for i, line in enumerate(plan) if "MapInArrow" in line]
    assert sum("Exchange" in line for line in plan[tasks[0]:tasks[-1]]) == 1


def test_sales_are_read_once(spark, sf0001):
    """Repeated purchases are removed once; every later step starts from what is left."""
    fact = spark.read.parquet(f"{sf0001}/fact_sales.parquet")
    assert not set(companions.bought_together(fact).inputFiles()) & set(fact.inputFiles())
