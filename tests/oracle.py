"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ["mock_data", "mock_csv", "fact_sales", "dim_date", "dim_customers",
          "dim_products", "dim_stores", "dim_suppliers"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def assert_same(df, con, sql: str, ordered: bool = False):
    got = rows_of(df.collect())
    exp = rows_of(con.execute(sql).fetchall())
    if ordered:
        assert got == exp
    else:
        assert sorted(map(repr, got)) == sorted(map(repr, exp))
    return got
