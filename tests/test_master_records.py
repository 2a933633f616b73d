"""Stores and suppliers mapped to their complete records, and faults of CSV drops."""

import pytest

from starmart import queries as q
from starmart.plans.master_records import master_ids
from starmart.sources.csv_drops import invalid_values, parse_drop_files


def _by_comparing_all(rows):
    """Master of each (id, attributes...) row, every record being compared with every other."""
    cleaned = {r[0]: tuple((v.strip(" ") or None) if v is not None else None for v in r[1:]) for r in rows}
    lowest = {}
    for member, record in sorted(cleaned.items()):
        lowest.setdefault(record, member)

    def covers(a, b):
        return sum(v is not None for v in a) > sum(v is not None for v in b) and all(y is None or x == y for x, y in zip(a, b))

    tops = [r for r in lowest if not any(covers(o, r) for o in lowest)]
    result = {}
    for member, record in cleaned.items():
        own = [t for t in tops if covers(t, record)]
        result[member] = lowest[own[0] if len(own) == 1 else record]
    return result


ROWS = [
    (1, "Paws", "Riga", "LV"), (2, " Paws ", "Riga", "LV"), (3, "Paws", None, "LV"), (4, "Paws", "", None),
    (5, "Paws", "Oslo", "NO"), (6, None, None, None), (7, "Fins", None, "NO"), (8, None, "Oslo", None),
    (9, "fins", "Bergen", "NO"), (10, "Fins", "Bergen", None), (11, " ", None, "LV"),
]


def test_master_ids(spark):
    dim = spark.createDataFrame(ROWS, "id bigint, name string, city string, country string")
    got = {r.member_id: r.master_id for r in master_ids(dim, "id", ["name", "city", "country"]).collect()}
    assert got == _by_comparing_all(ROWS)
    assert got[2] == got[3] == 1 and got[4] == 4
    assert master_ids(dim.limit(0), "id", ["name", "city", "country"]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_supplier_master_ids(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {(r.entity, r.member_id): r.master_id for r in q.store_supplier_master_ids(spark, folder).collect()}
    expected = {}
    for entity, dim in [("store", q.build_dim_stores(spark, folder)), ("supplier", q.build_dim_suppliers(spark, folder))]:
        expected |= {(entity, k): v for k, v in _by_comparing_all([tuple(r) for r in dim.collect()]).items()}
    assert got == expected


def test_invalid_values_name_each_fault(spark):
    # Drop files made up for the test.
    columns = [("id", "bigint"), ("name", "string"), ("price", "money")]
    files = spark.createDataFrame([
        ("good.csv", 'id,name,price\n1,"a",2.50\n'),
        ("bad.csv", 'id,name,price\nx,"a","3 ""pcs"""\n1,"two\nlines",2\n1,"a"\n2,"b",""\n'),
        ("open.csv", 'id,name,price\n1,"a",2\n2,"b'),
    ], "file_name string, content string")
    got = sorted(map(tuple, invalid_values(parse_drop_files(files, columns=columns), columns).collect()), key=repr)
    assert [r for r in got if r[0] == "bad.csv"] == [
        ("bad.csv", 1, "id", "x"), ("bad.csv", 1, "price", '3 "pcs"'), ("bad.csv", 3, None, None), ("bad.csv", 4, "price", "")]
    assert {r[0] for r in got} == {"bad.csv", "open.csv"}


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_listed_files_are_the_rejected_ones(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    listed = {r.file_name for r in q.csv_invalid_values(spark, folder).collect()}
    assert listed == {r.file_name for r in q.csv_file_report(spark, folder).filter("NOT accepted").collect()}
