"""Revenue by pet type, seller and month-category against plain computations."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from starmart import queries as q
from starmart.plans import segments
from starmart.plans.segments import MONTHLY_CATEGORY_REVENUE_SQL, STORE_NAME_COLLISIONS_SQL
from starmart.schema import PET_ATTRS, SELLER_ATTRS
from tests.oracle import assert_same, duck


def _tuple_key(t):
    """Order tuples as Spark orders structs: field by field, NULL first."""
    return tuple((v is not None, v) for v in t)


def _avg6(total, n):
    return None if n == 0 else float((total / n).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def staging_rows(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, pq.read_table(f"{folder}/mock_data.parquet").to_pylist()


def _per_id(rows, id_col, attrs):
    out = defaultdict(lambda: {"tuples": [], "rev": Decimal(0), "priced": 0, "units": 0, "rows": 0, "any": False})
    for r in rows:
        if r[id_col] is None:
            continue
        e = out[r[id_col]]
        e["tuples"].append(tuple(r[a] for a in attrs))
        e["rows"] += 1
        if r["sale_total_price"] is not None:
            e["rev"] += r["sale_total_price"]
            e["priced"] += 1
            e["any"] = True
        if r["sale_quantity"] is not None:
            e["units"] += r["sale_quantity"]
    for e in out.values():
        counts = defaultdict(int)
        for t in e["tuples"]:
            counts[t] += 1
        # The most frequent tuple, ties going to the smallest.
        e["pick"] = min(counts, key=lambda t: (-counts[t], _tuple_key(t)))
    return out


def test_seller_revenue(spark, staging_rows):
    folder, rows = staging_rows
    per = _per_id(rows, "sale_seller_id", SELLER_ATTRS)
    got = {r.seller_id: tuple(r)[1:] for r in q.seller_revenue(spark, folder).collect()}
    assert set(got) == set(per)
    for sid, e in per.items():
        first, last, _, country, _ = e["pick"]
        rev = float(e["rev"]) if e["any"] else None
        assert got[sid] == (first, last, country, rev, e["units"], e["rows"], _avg6(e["rev"], e["priced"]))


def test_revenue_by_pet_type(spark, staging_rows):
    folder, rows = staging_rows
    per = _per_id(rows, "sale_customer_id", PET_ATTRS)
    by_type = defaultdict(lambda: [Decimal(0), 0, 0, 0, False])
    for e in per.values():
        t = by_type[e["pick"][0]]
        t[0] += e["rev"]
        t[1] += e["priced"]
        t[2] += e["rows"]
        t[3] += 1
        t[4] = t[4] or e["any"]
    got = {r.customer_pet_type: (r.total_revenue, r.sales, r.customers, r.avg_sale)
           for r in q.revenue_by_pet_type(spark, folder).collect()}
    exp = {k: (float(v[0]) if v[4] else None, v[2], v[3], _avg6(v[0], v[1])) for k, v in by_type.items()}
    assert got == exp


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_category_revenue(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same(q.monthly_category_revenue(spark, folder), duck(folder), MONTHLY_CATEGORY_REVENUE_SQL, ordered=True)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_store_name_collisions(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = assert_same(q.store_name_collisions(spark, folder), duck(folder), STORE_NAME_COLLISIONS_SQL, ordered=True)
    assert all(r[1] > 1 for r in got)


def test_unnamed_stores_do_not_collide(spark):
    stores = spark.createDataFrame([(None, "Riga", 1.0), (None, "Oslo", 2.0)], "store_name string, store_city string, total_revenue double")
    assert segments.store_name_collisions(stores).count() == 0
