"""Map incomplete or badly spaced copies of a store or supplier to the record they belong to.

A record covers another if it has more attributes and agrees with all that the other has.  A record
covered by nothing is a master; one that a single master covers belongs to it, any other to itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import fresh_folder


def master_ids(dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """``member_id`` and ``master_id`` of every row of a dimension with one row per attribute tuple.

    No two records are compared.  Each record is reduced to every set of attributes that some record is
    limited to (at most 2 to the number of attributes), and covered records are found by equality.
    """
    spark = dim.sparkSession
    present = reduce(lambda a, b: a + b, [F.when(F.col(a).isNotNull(), 1 << i).otherwise(0) for i, a in enumerate(attrs)])
    cleaned = dim.select(F.col(key).alias("member_id"), *[F.nullif(F.trim(a), F.lit("")).alias(a) for a in attrs])
    members = cleaned.select("member_id", F.struct(*attrs).alias("record"), present.alias("present"))
    # Two equal records with different spacing count as one, under the lower id.
    path = fresh_folder(spark, "cleaned-records")
    members.groupBy("record", "present").agg(F.min("member_id").alias("own_id")).write.parquet(path)
    records = spark.read.parquet(path)
    patterns = [row.present for row in records.select("present").distinct().collect()]

    def reduced(rows: DataFrame) -> DataFrame:
        parts = [
            F.when(
                (F.col("present").bitwiseAND(F.lit(own)) == own) & (F.col("present") != own),
                F.struct(*[(F.col(f"record.{a}") if own >> i & 1 else F.lit(None).cast("string")).alias(a)
                           for i, a in enumerate(attrs)]))
            for own in patterns
        ]
        return rows.select("own_id", F.explode(F.array_compact(F.array(*parts))).alias("record"))

    if not patterns:
        return members.select("member_id", F.col("member_id").alias("master_id"))
    covered = reduced(records).select("record").distinct()
    masters = records.join(covered, "record", "left_anti")
    owners = (reduced(masters).groupBy("record").agg(F.count(F.lit(1)).alias("masters"), F.min("own_id").alias("master"))
              .filter("masters = 1").select("record", "master"))
    owned = records.join(owners, "record", "left").select("record", F.coalesce("master", "own_id").alias("master_id"))
    return members.join(owned, "record").select("member_id", "master_id")
