"""Data-quality checks on staging and on the star.

They inspect the source before modelling (column profile, conflicting ids,
repeated rows, row-id repeats), check the star's primary keys, and reconcile
fact revenue with what each mart can see.  Each check is a grouped
aggregation with map-side partial aggregation, so a value held by a third of
all rows still reaches the shuffle as one row per map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.fingerprints import fingerprint
from starmart.operators.checks import key_summary, key_violations
from starmart.schema import CUSTOMER_ATTRS, PET_ATTRS, PRODUCT_ATTRS, SELLER_ATTRS, STAGING_NAMES, STAR_KEYS

# Entities whose staging rows may disagree: (entity, id column, attributes the dimension keeps).
CONFLICT_ENTITIES = [
    ("customer", "sale_customer_id", CUSTOMER_ATTRS),
    ("pet", "sale_customer_id", PET_ATTRS),
    ("seller", "sale_seller_id", SELLER_ATTRS),
    ("product", "sale_product_id", PRODUCT_ATTRS),
]

# Marts and the fact key and dimension each one joins on.
RECONCILED_MARTS = [
    ("sales_products", "product_id", "dim_products"),
    ("sales_customers", "customer_id", "dim_customers"),
    ("sales_time", "date_id", "dim_date"),
    ("sales_stores", "store_id", "dim_stores"),
    ("sales_suppliers", "supplier_id", "dim_suppliers"),
    ("product_quality", "product_id", "dim_products"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def staging_column_profile(staging: DataFrame) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every staging column.

    The table is unpivoted into (column, value-as-text) pairs; text keeps its
    exact characters, decimals a fixed scale and dates the day, so equal text
    means equal value.  Counting by (column, value) first removes repeats on
    the map side before anything is shuffled.
    """
    spark = staging.sparkSession
    as_text = staging.select(*[F.col(c).cast("string").alias(c) for c in STAGING_NAMES])
    pairs = as_text.unpivot([], STAGING_NAMES, "column_name", "value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("_n"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    names = spark.createDataFrame([(i, c) for i, c in enumerate(STAGING_NAMES)], "_pos int, column_name string")
    out = names.join(per_column, "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
    )


def _entity_conflicts(staging: DataFrame, entity: str, id_col: str, attrs: list[str]) -> DataFrame:
    # Distinct tuples are found by hashing, and only those are counted per id.
    per_id = (staging.filter(F.col(id_col).isNotNull()).select(id_col, *attrs).distinct()
              .groupBy(id_col).agg(F.count(F.lit(1)).alias("_tuples")))
    return per_id.agg(
        F.lit(entity).alias("entity"),
        F.count(F.lit(1)).cast("long").alias("ids"),
        F.count(F.when(F.col("_tuples") > 1, F.lit(1))).cast("long").alias("conflicting_ids"),
    )


def dimension_conflicts(staging: DataFrame) -> DataFrame:
    """Per entity: distinct non-NULL ids, and those whose rows hold more than one attribute tuple."""
    return _union([_entity_conflicts(staging, *e) for e in CONFLICT_ENTITIES]).orderBy("entity")


def staging_duplicate_rows(staging: DataFrame) -> DataFrame:
    """Rows, distinct rows over all columns (NULL equal to NULL) and the repeats between them.

    Rows are told apart by their fingerprints, so their texts are not exchanged.
    """
    per_row = staging.groupBy(fingerprint(STAGING_NAMES)).agg(F.count(F.lit(1)).alias("_n"))
    g = per_row.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
                    F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    return g.withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def staging_key_check(staging: DataFrame) -> DataFrame:
    """Each staging row id that is NULL or repeated, with its row count."""
    return key_violations(staging.select("id"), "id").select("id", F.col("row_count").cast("long"))


def star_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULL keys and repeated keys of each given star table."""
    return _union([key_summary(df, name, STAR_KEYS[name]) for name, df in tables.items()]).orderBy("table_name")


def _reconcile(fact: DataFrame, mart_names: list[str], key: str, dim: DataFrame) -> DataFrame:
    per_key = fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("sale_total_price").alias("_rev"))
    known = dim.filter(F.col(key).isNotNull()).select(key).distinct().withColumn("_known", F.lit(True))
    j = per_key.join(known, key, "left")
    hit = F.col("_known").isNotNull()
    money = "decimal(20,2)"
    names = F.explode(F.array(*[F.lit(m) for m in mart_names]))
    return j.agg(
        F.sum("_rev").cast(money).alias("fact_revenue"),
        F.sum(F.when(hit, F.col("_rev"))).cast(money).alias("mart_revenue"),
        F.coalesce(F.sum(F.when(~hit, F.col("_rows"))), F.lit(0)).cast("long").alias("unmatched_rows"),
        F.sum(F.when(~hit, F.col("_rev"))).cast(money).alias("unmatched_revenue"),
    ).select(names.alias("mart_name"), "fact_revenue", "mart_revenue", "unmatched_rows", "unmatched_revenue")


def revenue_reconciliation(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact revenue that reaches each mart and what drops out through NULL or unmatched keys.

    Marts joined on the same key and dimension share one computation.
    """
    shared: dict[tuple[str, str], list[str]] = {}
    for mart, key, dim in RECONCILED_MARTS:
        shared.setdefault((key, dim), []).append(mart)
    rows = [_reconcile(fact, marts, key, dims[dim]) for (key, dim), marts in shared.items()]
    return _union(rows).orderBy("mart_name")


# Equivalent SQL for DuckDB (staging registered as ``mock_data``; star tables under their names).

STAGING_DUPLICATE_ROWS_SQL = """
SELECT count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM mock_data)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mock_data)) AS repeated_rows
FROM mock_data"""

STAGING_KEY_CHECK_SQL = """
SELECT id, count(*) AS row_count FROM mock_data GROUP BY id HAVING id IS NULL OR count(*) > 1"""

STAGING_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM mock_data"
    for c in STAGING_NAMES
)


def _conflict_sql(entity: str, id_col: str, attrs: list[str]) -> str:
    cols = ", ".join(attrs)
    return (
        f"SELECT '{entity}' AS entity, count(*) AS ids, count(*) FILTER (WHERE n > 1) AS conflicting_ids "
        f"FROM (SELECT {id_col}, count(*) AS n FROM (SELECT DISTINCT {id_col}, {cols} FROM mock_data "
        f"WHERE {id_col} IS NOT NULL) GROUP BY {id_col})"
    )


DIMENSION_CONFLICTS_SQL = " UNION ALL ".join(_conflict_sql(*e) for e in CONFLICT_ENTITIES) + " ORDER BY entity"


def _key_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count, "
        f"count(*) - count({key}) AS null_keys, "
        f"(SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL "
        f"GROUP BY {key} HAVING count(*) > 1)) AS duplicate_keys FROM {table}"
    )


STAR_KEY_CHECK_TABLES = ["fact_sales", "dim_date", "dim_customers", "dim_products", "dim_stores", "dim_suppliers"]
STAR_KEY_CHECK_SQL = " UNION ALL ".join(_key_sql(t, STAR_KEYS[t]) for t in STAR_KEY_CHECK_TABLES)


def _reconcile_sql(mart: str, key: str, dim: str) -> str:
    hit = f"f.{key} IN (SELECT {key} FROM {dim} WHERE {key} IS NOT NULL)"
    return (
        f"SELECT '{mart}' AS mart_name, CAST(sum(f.sale_total_price) AS DECIMAL(20,2)) AS fact_revenue, "
        f"CAST(sum(f.sale_total_price) FILTER (WHERE {hit}) AS DECIMAL(20,2)) AS mart_revenue, "
        f"count(*) FILTER (WHERE NOT coalesce({hit}, false)) AS unmatched_rows, "
        f"CAST(sum(f.sale_total_price) FILTER (WHERE NOT coalesce({hit}, false)) AS DECIMAL(20,2)) "
        f"AS unmatched_revenue FROM fact_sales f"
    )


REVENUE_RECONCILIATION_SQL = " UNION ALL ".join(_reconcile_sql(*m) for m in RECONCILED_MARTS) + " ORDER BY mart_name"
