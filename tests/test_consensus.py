"""Attributes settled by majority, against plain counting."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from starmart import queries as q
from starmart.plans import consensus
from starmart.schema import CUSTOMER_ATTRS, PRODUCT_ATTRS, SELLER_ATTRS


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_settled_attributes_equal_plain_counts(spark, data_root, name):
    folder = f"{data_root}/{name}"
    votes = defaultdict(Counter)
    for row in pq.read_table(f"{folder}/mock_data.parquet").to_pylist():
        for entity, attrs in (("customer", CUSTOMER_ATTRS), ("seller", SELLER_ATTRS), ("product", PRODUCT_ATTRS)):
            if row[f"sale_{entity}_id"] is not None:
                for attr in attrs:
                    votes[entity, row[f"sale_{entity}_id"], attr][None if row[attr] is None else str(row[attr])] += 1
    expected = set()
    for key, counts in votes.items():
        counts.pop(None, None)
        value = min(counts, key=lambda v: (-counts[v], v.encode()), default=None)
        expected.add((*key, value, counts[value], counts.total() - counts[value]))
    rows = [tuple(row) for row in q.dimension_consensus(spark, folder).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_dimensions_hold_the_settled_values(spark, sf0001, scratch):
    staging = q.staging(spark, sf0001)
    settled = consensus.write_consensus(staging, scratch)
    products = spark.read.parquet(f"{scratch}/dim_products.parquet")
    usual = q.build_dim_products(spark, sf0001)
    assert [(f.name, f.dataType) for f in products.schema] == [(f.name, f.dataType) for f in usual.schema]
    price = {r.entity_id: r.value for r in settled.filter("entity = 'product' AND column_name = 'product_price'").collect()}
    assert {r.product_id: None if r.product_price is None else str(r.product_price) for r in products.collect()} == price


def test_no_rows(spark, sf0001, scratch):
    assert consensus.write_consensus(q.staging(spark, sf0001).limit(0), scratch).count() == 0
