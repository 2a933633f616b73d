"""Relational databases over JDBC: sliced parallel reads and typed appends.

A whole-table read through one connection is one task.  ``read_sliced``
splits the table into ranges of a numeric column, one predicate per task,
plus one slice for the rows whose column is NULL, so every row is read
exactly once and the slices run in parallel.  ``append`` creates the target
with declared column types when it is absent and adds rows in batches.

The caller supplies the URL, credentials and driver; nothing is hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import spark_type
from starmart.sources.tables import conform


def slice_bounds(lower: int, upper: int, slices: int) -> list[tuple[int | None, int | None]]:
    """Half-open ranges ``[lo, hi)`` that together cover every integer.

    The first range is open below and the last open above, so values outside
    ``[lower, upper]`` (rows added after the bounds were read) still land in
    exactly one slice.
    """
    slices = max(1, min(slices, upper - lower + 1))
    step = (upper - lower + 1) / slices
    cuts = [lower + round(step * i) for i in range(1, slices)]
    edges: list[int | None] = [None, *cuts, None]
    return list(zip(edges[:-1], edges[1:]))


def slice_predicates(column: str, lower: int, upper: int, slices: int) -> list[str]:
    """WHERE clauses, one per slice, plus ``column IS NULL``; disjoint and covering."""
    preds = []
    for lo, hi in slice_bounds(lower, upper, slices):
        parts = []
        if lo is not None:
            parts.append(f"{column} >= {lo}")
        if hi is not None:
            parts.append(f"{column} < {hi}")
        preds.append(" AND ".join(parts) if parts else f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    slices: int,
    properties: dict[str, str],
    columns: list[tuple[str, str]] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Every row of ``table`` once, read in parallel slices of ``column``.

    The bounds come from one ``MIN``/``MAX`` query that the database answers;
    ``columns`` (name, kind) types the result as declared.
    """
    props = {**properties, "fetchsize": str(fetch_size)}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        preds = slice_predicates(column, int(bounds["lo"]), int(bounds["hi"]), slices)
        df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return conform(df, columns) if columns else df


def column_types_ddl(columns: list[tuple[str, str]]) -> str:
    """``createTableColumnTypes`` text for the declared kinds (text keeps the driver's default)."""
    sql = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE", "date": "DATE",
           "money": "DECIMAL(10,2)", "rating": "DECIMAL(3,2)"}
    return ", ".join(f"{n} {sql[k]}" for n, k in columns if k in sql)


def append(df: DataFrame, url: str, table: str, properties: dict[str, str],
           columns: list[tuple[str, str]], batch_size: int = 10000) -> None:
    """Append ``df`` to ``table``, creating it with the declared column types if absent."""
    typed = df.select(*[df[n].cast(spark_type(k)).alias(n) for n, k in columns])
    props = {**properties, "batchsize": str(batch_size), "createTableColumnTypes": column_types_ddl(columns)}
    typed.write.jdbc(url, table, mode="append", properties=props)


def overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace ``table``'s rows and schema (the table is dropped and created again)."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties)
