"""Star builders: the edge rows by hand, and properties over the sample tables."""

import math

from pyspark.sql import functions as F

from starmart import queries as q
from starmart.plans import marts, refresh, reports
from starmart.schema import CUSTOMER_ATTRS, PET_ATTRS, PRODUCT_ATTRS, SELLER_ATTRS, STORE_ATTRS, SUPPLIER_ATTRS
from tests.edge_rows import edge_staging


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_edge_star_and_marts(spark):
    star = refresh.build_star(edge_staging(spark))
    fact = star["fact_sales"]
    assert sorted(r.sale_id for r in fact.collect()) == sorted(set(r.sale_id for r in fact.collect()))
    assert fact.count() == 6
    assert _rows(star["dim_date"], "date_id") == sorted([(None,), (1612051200,), (1612137600,), (2214086400,)],
                                                        key=repr)
    # Customer 1 appears as "Ann" once and as "Anna" twice: the usual spelling wins.
    assert _rows(star["dim_customers"], "customer_id", "customer_first_name") == sorted(
        [(None, "Cy"), (1, "Anna"), (2, "Bo")], key=repr)
    # Two rows of product 10 disagree; one whole row survives (the more frequent one).
    assert _rows(star["dim_products"], "product_id", "product_name", "product_reviews") == sorted(
        [(None, None, None), (10, "Lead", 7), (11, "Leash", 5)], key=repr)
    assert _rows(star["dim_stores"], "store_id", "store_name", "store_state") == sorted(
        [(1, None, None), (2, "Alpha", None), (3, "Alpha", "CA"), (4, "Beta", "CA")], key=repr)
    assert _rows(star["dim_suppliers"], "supplier_id", "supplier_name") == [(1, "North"), (2, "South")]
    assert _rows(fact.groupBy("store_id").count(), "store_id", "count") == [(1, 1), (2, 3), (3, 1), (4, 1)]

    sc = marts.sales_customers(fact, star["dim_customers"])
    assert _rows(sc, "customer_id", "total_spent", "avg_check") == [(1, 40.0, 13.333333), (2, 12.0, 6.0)]
    st = marts.sales_time(fact, star["dim_date"])
    assert _rows(st, "year_num", "month_num", "total_revenue", "total_orders", "avg_order_value") == sorted(
        [(2021, 1, 40.0, 3, 13.333333), (2021, 2, 5.0, 1, 5.0), (2040, 2, None, 1, None)], key=repr)
    ss = marts.sales_stores(fact, star["dim_stores"])
    assert _rows(ss, "store_id", "total_revenue", "avg_check") == sorted(
        [(1, 7.0, 7.0), (2, 40.0, 13.333333), (3, 5.0, 5.0), (4, None, None)], key=repr)
    su = marts.sales_suppliers_exact(fact, star["dim_suppliers"])
    assert [(r.supplier_id, float(r.total_revenue), r.total_quantity_sold) for r in su.orderBy("supplier_id").collect()] \
        == [(1, 47.0, 10), (2, 5.0, 0)]
    sp = marts.sales_products(fact, star["dim_products"])
    assert _rows(sp, "product_id", "total_revenue", "total_quantity", "avg_rating", "total_reviews") == [
        (10, 40.0, 5, 1.0, 7.0), (11, 5.0, 4, 3.0, 5.0)]
    # Zero units with positive revenue is +Infinity and ranks first.
    price = [(r.supplier_name, r.avg_price) for r in reports.supplier_avg_price(su).collect()]
    assert price[0][0] == "South" and math.isinf(price[0][1]) and price[1] == ("North", 4.7)


def _check_keyed_dim(staging, dim, id_col, key, attrs):
    assert dim.count() == staging.select(id_col).distinct().count()
    assert dim.groupBy(key).count().filter("count > 1").count() == 0
    # Each dimension row is one whole staging row's attributes, never a mix.
    src = staging.select(F.col(id_col).alias(key), *attrs).distinct()
    assert dim.join(src, [dim[c].eqNullSafe(src[c]) for c in [key, *attrs]], "left_anti").count() == 0


def test_keyed_dimensions_take_one_whole_row(spark, odd):
    staging = q.staging(spark, odd)
    for fn, id_col, key, attrs in [
        (q.build_dim_customers, "sale_customer_id", "customer_id", CUSTOMER_ATTRS),
        (q.build_dim_pets, "sale_customer_id", "customer_id", PET_ATTRS),
        (q.build_dim_sellers, "sale_seller_id", "seller_id", SELLER_ATTRS),
        (q.build_dim_products, "sale_product_id", "product_id", PRODUCT_ATTRS),
    ]:
        _check_keyed_dim(staging, fn(spark, odd), id_col, key, attrs)


def test_fact_keeps_every_row_and_keys_match_tuples(spark, odd):
    staging = q.staging(spark, odd)
    star = refresh.build_star(staging)
    fact = star["fact_sales"]
    assert fact.count() == staging.count()
    assert fact.select("sale_id").distinct().count() == fact.count()
    assert fact.filter(F.col("store_id").isNull() | F.col("supplier_id").isNull() | F.col("sale_id").isNull()).count() == 0
    # Revenue and quantity are copied unchanged.
    totals = fact.agg(F.sum("sale_total_price"), F.sum("sale_quantity")).first()
    assert tuple(totals) == tuple(staging.agg(F.sum("sale_total_price"), F.sum("sale_quantity")).first())
    for name, attrs in (("dim_stores", STORE_ATTRS), ("dim_suppliers", SUPPLIER_ATTRS)):
        assert star[name].count() == staging.select(*attrs).distinct().count()


def test_star_build_is_repeatable(spark, sf0001):
    staging = q.staging(spark, sf0001)
    first = {k: sorted(map(repr, v.collect())) for k, v in refresh.build_star(staging).items()}
    second = {k: sorted(map(repr, v.collect())) for k, v in refresh.build_star(staging).items()}
    assert first == second


def test_sale_ids_follow_file_rows(spark, sf0001):
    """Over one staging file, a sale id is the row's position in that file, however it is split."""
    staging = q.staging(spark, sf0001)
    fact = refresh.build_star(staging)["fact_sales"]
    n = staging.count()
    assert sorted(r.sale_id for r in fact.select("sale_id").collect()) == list(range(n))


def test_sale_ids_do_not_depend_on_splits(spark, sf001, scratch):
    from starmart.sources.tables import read_staging

    # Several files with small row groups, so that small split sizes really split them.
    q.staging(spark, sf001).repartition(3).write.option("parquet.block.size", 65536).parquet(f"{scratch}/st")

    def ids():
        fact = refresh.build_star(read_staging(spark, f"{scratch}/st"))["fact_sales"]
        return sorted(map(tuple, fact.select("sale_id", "date_id", "customer_id", "product_id", "store_id",
                                             "sale_total_price").collect()))

    before = ids()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        assert read_staging(spark, f"{scratch}/st").rdd.getNumPartitions() > 3
        assert ids() == before
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len({r[0] for r in before}) == len(before)


def test_dimensions_do_not_depend_on_row_order(spark, odd):
    staging = q.staging(spark, odd)
    shuffled = staging.orderBy(F.rand(7)).repartition(5)
    for name in ("build_dim_customers", "build_dim_pets", "build_dim_sellers", "build_dim_products",
                 "build_dim_stores", "build_dim_date"):
        build = getattr(refresh.star, name)
        assert sorted(map(repr, build(staging).collect())) == sorted(map(repr, build(shuffled).collect())), name


def _fact_exchanges(spark, folder, broadcast_bytes):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
        plan = q.build_fact_sales(spark, folder)._jdf.queryExecution().executedPlan().toString()
        return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_small_dimensions_leave_the_fact_in_place(spark, sf001, scratch):
    """Staging is larger than what may be broadcast, its stores, suppliers and files are not."""
    q.staging(spark, sf001).repartition(2).write.parquet(f"{scratch}/mock_data.parquet")
    assert _fact_exchanges(spark, scratch, "30k") == []


def test_large_dimensions_are_joined_without_their_texts(spark, sf001):
    exchanges = _fact_exchanges(spark, sf001, "-1")
    assert exchanges and not any("store_name" in line or "supplier_name" in line for line in exchanges)
