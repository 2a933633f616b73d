"""Data-quality checks on hand-made staging rows."""

from starmart.plans import quality
from starmart.schema import STAGING_NAMES, STAGING_SCHEMA


def _staging(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in STAGING_NAMES) for r in rows], STAGING_SCHEMA)


def test_conflicts_compare_tuples_exactly(spark):
    # Made-up rows: product 1 agrees (NULLs equal), 2 differs only by a NULL,
    # 3 by a trailing space, 4 by case; seller 9 agrees; NULL ids are not counted.
    rows = [
        dict(sale_product_id=1, product_name="Leash", product_brand=None),
        dict(sale_product_id=1, product_name="Leash", product_brand=None),
        dict(sale_product_id=2, product_name="Bowl", product_brand=None),
        dict(sale_product_id=2, product_name="Bowl", product_brand="Acme"),
        dict(sale_product_id=3, product_name="Bed"),
        dict(sale_product_id=3, product_name="Bed "),
        dict(sale_product_id=4, product_name="toy"),
        dict(sale_product_id=4, product_name="Toy"),
        dict(sale_product_id=None, product_name="x", sale_seller_id=9, seller_first_name="Al"),
        dict(sale_product_id=None, product_name="y", sale_seller_id=9, seller_first_name="Al"),
    ]
    got = {r.entity: (r.ids, r.conflicting_ids) for r in quality.dimension_conflicts(_staging(spark, rows)).collect()}
    assert got == {"product": (4, 3), "seller": (1, 0), "customer": (0, 0), "pet": (0, 0)}


def test_duplicates_and_key_check(spark):
    rows = [dict(id=1, product_name="a"), dict(id=1, product_name="a"), dict(id=2), dict(id=None), dict(id=None)]
    dup = quality.staging_duplicate_rows(_staging(spark, rows)).first()
    assert (dup.row_count, dup.distinct_rows, dup.repeated_rows) == (5, 3, 2)
    keys = sorted((r.id, r.row_count) for r in quality.staging_key_check(_staging(spark, rows)).collect()
                  if r.id is not None)
    nulls = [r.row_count for r in quality.staging_key_check(_staging(spark, rows)).collect() if r.id is None]
    assert keys == [(1, 2)] and nulls == [2]


def test_rows_are_compared_column_by_column(spark):
    """Made-up rows: the same characters in other columns, NULL beside an empty text, and case and spaces differ."""
    rows = [dict(customer_first_name="ab", customer_last_name="c"), dict(customer_first_name="a", customer_last_name="bc"),
            dict(customer_first_name="", customer_last_name="x"), dict(customer_last_name="x"), dict(customer_first_name="x"),
            dict(store_name="-"), dict(), dict(store_name="Ä"), dict(store_name="ä"), dict(store_name="ä "),
            dict(customer_age=1), dict(product_quantity=1), dict()]
    assert tuple(quality.staging_duplicate_rows(_staging(spark, rows)).first()) == (13, 12, 1)
    assert tuple(quality.staging_duplicate_rows(_staging(spark, [])).first()) == (0, 0, 0)


def test_duplicates_exchange_no_texts(spark):
    plan = quality.staging_duplicate_rows(_staging(spark, []))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("customer_first_name" in line for line in exchanges)


def test_profile_of_empty_staging(spark):
    rows = quality.staging_column_profile(_staging(spark, [])).collect()
    assert [r.column_name for r in rows] == STAGING_NAMES
    assert all((r.row_count, r.null_count, r.distinct_count) == (0, 0, 0) for r in rows)
