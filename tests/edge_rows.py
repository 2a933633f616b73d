"""Six hand-made staging rows covering the awkward cases.

Made up for the tests: conflicting attributes for one id, an exact
duplicate row, two products with one name, NULL keys, a NULL amount, a zero
quantity and a leap day after 2038.  Columns not given are NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starmart.schema import STAGING_NAMES, STAGING_SCHEMA

D = Decimal
EDGE = [
    dict(id=1, sale_customer_id=1, customer_first_name="Ann", sale_product_id=10, product_name="Leash",
         product_rating=D("4.50"), product_reviews=100, sale_date=dt.date(2021, 1, 31), sale_quantity=1,
         sale_total_price=D("20.00"), store_name="Alpha", supplier_name="North"),
    dict(id=2, sale_customer_id=1, customer_first_name="Anna", sale_product_id=10, product_name="Lead",
         product_rating=D("1.00"), product_reviews=7, sale_date=dt.date(2021, 1, 31), sale_quantity=2,
         sale_total_price=D("10.00"), store_name="Alpha", supplier_name="North"),
    dict(id=2, sale_customer_id=1, customer_first_name="Anna", sale_product_id=10, product_name="Lead",
         product_rating=D("1.00"), product_reviews=7, sale_date=dt.date(2021, 1, 31), sale_quantity=2,
         sale_total_price=D("10.00"), store_name="Alpha", supplier_name="North"),
    dict(id=3, sale_customer_id=2, customer_first_name="Bo", sale_product_id=11, product_name="Leash",
         product_rating=D("3.00"), product_reviews=5, sale_date=dt.date(2021, 2, 1), sale_quantity=0,
         sale_total_price=D("5.00"), store_name="Alpha", store_state="CA", supplier_name="South"),
    dict(id=4, sale_customer_id=None, customer_first_name="Cy", sale_product_id=11, product_name="Leash",
         product_rating=D("3.00"), product_reviews=5, sale_date=dt.date(2040, 2, 29), sale_quantity=4,
         sale_total_price=None, store_name="Beta", store_state="CA", supplier_name="North"),
    dict(id=5, sale_customer_id=2, customer_first_name="Bo", sale_quantity=1, sale_total_price=D("7.00"),
         supplier_name="North"),
]


def edge_staging(spark):
    rows = [tuple(r.get(c) for c in STAGING_NAMES) for r in EDGE]
    return spark.createDataFrame(rows, STAGING_SCHEMA)
