"""Marts equal plain join-then-aggregate SQL on random small stars.

The generated dimensions repeat keys with different attributes, carry NULL
keys and NULL attributes, and the facts carry NULL and unknown keys, NULL
prices and zero quantities; none of that is in the sample tables at once.
"""

from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.plans import marts
from tests.oracle import rows_of

keys = st.one_of(st.none(), st.integers(1, 6))
money = st.one_of(st.none(), st.decimals(min_value=0, max_value=999, places=2, allow_nan=False))
rating = st.one_of(st.none(), st.decimals(min_value=1, max_value=5, places=2, allow_nan=False))
names = st.one_of(st.none(), st.sampled_from(["a", "b", "B"]))

fact_rows = st.lists(st.tuples(keys, keys, st.one_of(st.none(), st.integers(0, 20)), money), min_size=0, max_size=25)
product_rows = st.lists(st.tuples(keys, names, names, rating, st.one_of(st.none(), st.integers(0, 900))), max_size=8)
customer_rows = st.lists(st.tuples(keys, names, names, names), max_size=8)

FACT = "sale_id bigint, date_id bigint, customer_id bigint, seller_id bigint, product_id bigint, store_id bigint, " \
       "supplier_id bigint, sale_quantity int, sale_total_price decimal(10,2)"
PRODUCTS = "product_id bigint, product_name string, product_category string, product_price decimal(10,2), " \
           "product_brand string, product_rating decimal(3,2), product_reviews int"
CUSTOMERS = "customer_id bigint, customer_first_name string, customer_last_name string, customer_age int, " \
            "customer_email string, customer_country string, customer_postal_code string"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=fact_rows, products=product_rows, customers=customer_rows)
def test_marts_equal_plain_sql(spark, facts, products, customers):
    fact = spark.createDataFrame(
        [(i, 0, c, 0, p, 1, 1, q, m) for i, (p, c, q, m) in enumerate(facts)], FACT)
    dim_products = spark.createDataFrame(
        [(k, n, cat, Decimal("1.00"), None, r, rv) for k, n, cat, r, rv in products], PRODUCTS)
    dim_customers = spark.createDataFrame(
        [(k, f, last, None, None, c, None) for k, f, last, c in customers], CUSTOMERS)
    con = duckdb.connect()
    for name, df in (("fact_sales", fact), ("dim_products", dim_products), ("dim_customers", dim_customers)):
        con.register(name, df.toArrow())
    for mart, got in (
        ("sales_products", marts.sales_products(fact, dim_products)),
        ("product_quality", marts.product_quality(fact, dim_products)),
        ("sales_customers", marts.sales_customers(fact, dim_customers)),
    ):
        exp = con.execute(marts.published_mart_sql(mart)).fetchall()
        assert sorted(map(repr, rows_of(got.collect()))) == sorted(map(repr, rows_of(exp))), mart
